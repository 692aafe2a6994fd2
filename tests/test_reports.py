"""Delivery reports, dashboards, register orphans and quarantine on hand-built rows."""

from datetime import datetime

from aerolayer.plans.dashboards import top_carrier_cargo_by_year, top_carriers_by_distance, top_destination_cities
from aerolayer.plans.deliveries import file_row_reconciliation, late_rows_by_file, reordered_header_files
from aerolayer.plans.duplicates import check_unique_flight_id
from aerolayer.plans.processing import apply_scan_types, clean_flights
from aerolayer.plans.quarantine import rejected_rows
from aerolayer.plans.registers import orphan_airport_ids, orphan_carrier_ids
from aerolayer.plans.silver import conform_silver
from aerolayer.plans.staging import stage_flights
from rows import raw_frame, raw_row

HEADER = ["id_basica", "id_empresa"]


def _manifest(spark, rows):
    return spark.createDataFrame(
        rows, "id_arquivo bigint, nm_arquivo string, nr_ano_mes string, ts_recebido timestamp_ntz, ds_cabecalho array<string>"
    )


def test_reconciliation_counts_every_file_including_empty_and_unlisted(spark):
    raw = raw_frame(spark, [
        raw_row(id_basica="1", id_arquivo="10"),
        raw_row(id_basica="1", id_arquivo="10"),
        raw_row(id_basica=None, id_arquivo="10"),
        raw_row(id_basica="2", id_arquivo="10", dt_referencia="2019-02-30"),
        raw_row(id_basica="3", id_arquivo="77"),
        raw_row(id_basica="4", id_arquivo="x9"),
    ])
    manifest = _manifest(spark, [(10, "a", "2020-01", datetime(2020, 2, 1), HEADER), (11, "b", "2020-02", datetime(2020, 3, 1), HEADER)])
    got = {r[0]: tuple(r[1:]) for r in file_row_reconciliation(raw, manifest).collect()}
    assert got == {10: (True, 4, 3, 2), 11: (True, 0, 0, 0), 77: (False, 1, 1, 1), None: (False, 1, 1, 1)}


def test_late_rows_per_file_and_oldest_month(spark):
    raw = raw_frame(spark, [
        raw_row(id_arquivo="10", nr_ano_mes_referencia="2020-03"),
        raw_row(id_arquivo="10", nr_ano_mes_referencia="2019-11"),
        raw_row(id_arquivo="10", nr_ano_mes_referencia="2019-11"),
        raw_row(id_arquivo="10", nr_ano_mes_referencia="2020-01"),
        raw_row(id_arquivo="10", nr_ano_mes_referencia=None),
        raw_row(id_arquivo="11", nr_ano_mes_referencia="2020-04"),
    ])
    manifest = _manifest(spark, [(10, "a", "2020-03", datetime(2020, 4, 1), HEADER), (11, "b", "2020-04", datetime(2020, 5, 1), HEADER)])
    assert [tuple(r) for r in late_rows_by_file(raw, manifest).collect()] == [(10, "2020-03", 3, "2019-11")]


def test_reordered_headers_against_the_earliest_file(spark):
    manifest = _manifest(spark, [
        (3, "c", "2020-01", datetime(2020, 1, 1), ["id_empresa", "id_basica"]),
        (1, "a", "2020-01", datetime(2020, 1, 1), HEADER),
        (2, "b", "2020-01", datetime(2021, 1, 1), HEADER),
        (4, "d", "2020-01", datetime(2021, 1, 1), HEADER + ["extra"]),
    ])
    assert sorted(r[0] for r in reordered_header_files(manifest).collect()) == [3, 4]


def test_rejected_rows_give_the_first_reason(spark):
    raw = raw_frame(spark, [
        raw_row(id_basica=None, id_empresa=None, dt_referencia="bad"),
        raw_row(id_basica="2", id_empresa=None),
        raw_row(id_basica="3", dt_referencia="2020"),
        raw_row(id_basica="4", dt_referencia=""),
        raw_row(id_basica="5"),
    ])
    got = sorted(((r[0], r[2]) for r in rejected_rows(raw).collect()), key=str)
    assert got == sorted([(None, "missing_id_basica"), ("2", "missing_id_empresa"), ("3", "missing_date"), ("4", "missing_date")], key=str)


def test_orphans_and_repeated_ids(spark):
    raw = raw_frame(spark, [
        raw_row(id_basica="1", id_empresa="1001", id_aerodromo_origem="101", id_aerodromo_destino="999"),
        raw_row(id_basica="1", id_empresa="1001", id_aerodromo_origem="0", id_aerodromo_destino="999"),
        raw_row(id_basica="1", id_empresa="1001", id_aerodromo_origem="0", id_aerodromo_destino="999"),
        raw_row(id_basica="2", id_empresa="2002", id_aerodromo_origem=None),
    ])
    staged = stage_flights(conform_silver(clean_flights(apply_scan_types(raw))))
    airports = spark.createDataFrame([(101,), (102,)], "id_aerodromo bigint")
    carriers = spark.createDataFrame([(1001, "A"), (1001, "B")], "id_empresa bigint, nm_empresa string")
    assert sorted(tuple(r) for r in orphan_airport_ids(staged, airports).collect()) == [("destino", 999, 3)]
    assert [tuple(r) for r in orphan_carrier_ids(staged, carriers).collect()] == [(2002, 1)]
    assert [tuple(r) for r in check_unique_flight_id(staged).collect()] == [("1", 3, 2)]


def test_dashboards_weight_rank_and_keep_null_groups(spark):
    carrier_mart = spark.createDataFrame(
        [("A", 2020, 100.0, 1, 10.0), ("A", 2021, 200.0, 3, 5.0), ("B", 2020, 150.0, 2, 1.0), (None, 2020, 300.0, 1, 50.0)],
        "nm_empresa string, ano int, media_distancia_km double, registros long, total_carga_kg double",
    )
    distance = [tuple(r) for r in top_carriers_by_distance(carrier_mart, k=2).collect()]
    assert distance == [(None, 300.0), ("A", 175.0)]
    cargo = sorted((tuple(r) for r in top_carrier_cargo_by_year(carrier_mart, k=2).collect()), key=str)
    assert cargo == sorted([(None, 2020, 50.0), ("A", 2020, 10.0), ("A", 2021, 5.0)], key=str)
    route_mart = spark.createDataFrame([("X", 5), ("Y", 5), (None, 9), ("X", 1)], "nm_municipio_destino string, total_passageiros long")
    assert [tuple(r) for r in top_destination_cities(route_mart, k=2).collect()] == [(None, 9), ("X", 6)]


def test_route_distance_outliers_against_a_direct_haversine(spark):
    import math

    from aerolayer.plans.registers import route_distance_outliers

    raw = raw_frame(spark, [
        raw_row(id_basica="1", id_aerodromo_origem="101", id_aerodromo_destino="102", km_distancia="111"),
        raw_row(id_basica="2", id_aerodromo_origem="101", id_aerodromo_destino="102", km_distancia="112"),
        raw_row(id_basica="3", id_aerodromo_origem="102", id_aerodromo_destino="101", km_distancia="300"),
        raw_row(id_basica="4", id_aerodromo_origem="101", id_aerodromo_destino="103", km_distancia="5000"),
        raw_row(id_basica="5", id_aerodromo_origem="0", id_aerodromo_destino="102", km_distancia="1"),
        *[raw_row(id_basica=str(k), id_aerodromo_origem="101", id_aerodromo_destino="102", km_distancia=None) for k in range(6, 10)],
    ])
    staged = stage_flights(conform_silver(clean_flights(apply_scan_types(raw))), ("km_distancia",))
    # Made-up coordinates: 102 lies one degree of latitude north of 101; 103 has none.
    airports = spark.createDataFrame(
        [(101, -10.0, -50.0), (102, -9.0, -50.0), (103, None, None)],
        "id_aerodromo bigint, nr_latitude double, nr_longitude double",
    )
    one_degree = 2 * 6371.0088 * math.asin(math.sqrt(math.sin(math.radians(1) / 2) ** 2))
    got = [tuple(r) for r in route_distance_outliers(staged, airports).collect()]
    assert len(got) == 1
    origin, dest, n, mean, geo, gap = got[0]
    assert (origin, dest, n, mean) == (102, 101, 1, 300.0)
    assert geo == round(one_degree, 2)
    assert math.isclose(gap, round((300 - one_degree) / one_degree * 100, 2), abs_tol=0.011)
