"""Data-quality checks on small hand-built frames."""

from aerolayer.operators.quality import accepted_values_violations, missing_parent_rows


def test_accepted_values_reports_each_bad_value_once_with_its_count(spark):
    df = spark.createDataFrame([(5,), (5,), (None,), (1,)], "trimestre int")
    got = [tuple(r) for r in accepted_values_violations(df, {"trimestre": (1, 2, 3, 4)}).collect()]
    assert got == [("trimestre", "5", 2)]


def test_relationships_ignore_null_keys(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r[0] for r in missing_parent_rows(child, "k", parent, "k").collect()) == [9, 9]


def test_carrier_names_against_register_periods(spark):
    from datetime import date

    from aerolayer.plans.registers import carrier_name_mismatches

    staged = spark.createDataFrame(
        [
            (1, "ALFA", date(2020, 1, 1)),
            (1, "alfa ", date(2020, 1, 2)),
            (1, "ALFA", date(2021, 6, 1)),
            (1, "BETA", date(2022, 1, 1)),
            (1, None, date(2022, 1, 1)),
            (1, "ALFA", date(2019, 1, 1)),
            (2, "GAMA", date(2020, 1, 1)),
        ],
        "id_empresa int, nm_empresa string, dt_referencia date",
    )
    # Made-up register: carrier 1 renamed from ALFA to BETA on 2021-01-01; carrier 2 unknown.
    register = spark.createDataFrame(
        [(1, "ALFA", date(2020, 1, 1), date(2020, 12, 31)), (1, "BETA", date(2021, 1, 1), None)],
        "id_empresa bigint, nm_empresa string, dt_inicio_vigencia date, dt_fim_vigencia date",
    )
    got = sorted(((r[1], r[2], r[3], r[4]) for r in carrier_name_mismatches(staged, register).collect()), key=str)
    assert got == sorted([
        ("alfa ", "ALFA", "grafia", 1),
        ("ALFA", "BETA", "nome_diferente", 1),
        (None, "BETA", "nome_diferente", 1),
        ("ALFA", None, "fora_de_vigencia", 1),
    ], key=str)
