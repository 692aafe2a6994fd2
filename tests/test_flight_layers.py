"""Cleaning, silver, staging, marts and star schema on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from aerolayer.plans.marts import carrier_quarter_mart, route_year_mart
from aerolayer.plans.processing import apply_scan_types, clean_flights
from aerolayer.plans.silver import conform_silver
from aerolayer.plans.staging import stage_flights
from rows import raw_frame, raw_row


def staged_of(spark, rows):
    return stage_flights(conform_silver(clean_flights(apply_scan_types(raw_frame(spark, rows)))))


def test_cleaning_keeps_text_and_drops_rows_without_keys(spark):
    rows = [
        raw_row(id_basica="1", nm_empresa="ALFA ", nr_decolagem="2,9", dt_referencia="2019-02-30"),
        raw_row(id_basica=None),
        raw_row(id_basica="3", id_empresa=None),
        raw_row(id_basica="4", nr_dia_referencia="", dt_referencia=""),
    ]
    cleaned = clean_flights(apply_scan_types(raw_frame(spark, rows)))
    out = {r["id_basica"]: r for r in cleaned.collect()}
    assert set(out) == {"1", "4"}
    assert out["1"]["nm_empresa"] == "ALFA " and out["1"]["nr_decolagem"] == 2
    assert out["1"]["dt_referencia"] is None and out["4"]["dt_referencia"] is None
    assert out["4"]["nr_dia_referencia"] is None
    assert out["1"]["nm_chave"] == out["1"]["nr_chave"] == "k"
    assert len(cleaned.columns) == 64


def test_cleaning_fails_on_a_bad_number(spark):
    cleaned = clean_flights(apply_scan_types(raw_frame(spark, [raw_row(kg_peso="12kg")])))
    with pytest.raises(Exception):
        cleaned.collect()


def test_silver_reads_passengers_without_comma_repair(spark):
    rows = [raw_row(id_basica=str(i), nr_passag_pagos=p, nr_ano_referencia=y)
            for i, (p, y) in enumerate([("12.5", "2020"), ("-3", "n/d"), ("12,5", "2020"), ("n/a", "2020")])]
    silver = conform_silver(clean_flights(apply_scan_types(raw_frame(spark, rows))))
    got = {r["id_basica"]: (r["nr_passag_pagos"], r["nr_ano_referencia"]) for r in silver.collect()}
    assert got == {"0": (12.5, 2020), "1": (-3.0, None), "2": (None, 2020), "3": (None, 2020)}


def test_staging_defaults_rounds_and_labels(spark):
    rows = [
        raw_row(id_basica="1", nr_passag_pagos="2.5", nr_trimestre_referencia="5", km_distancia=None),
        raw_row(id_basica="2", nr_passag_pagos="3.5", nr_decolagem=None),
        raw_row(id_basica="3", nr_passag_pagos="n/a", nr_trimestre_referencia=None),
        raw_row(id_basica="4", dt_referencia="not-a-date"),
    ]
    staged = {r["id_basica"]: r for r in staged_of(spark, rows).collect()}
    assert set(staged) == {"1", "2", "3"}
    assert staged["1"]["passageiros"] == 2 and staged["1"]["periodo_sazonal"] is None
    assert staged["1"]["distancia_km"] == 0.0
    assert staged["2"]["passageiros"] == 4 and staged["2"]["quantidade_voos"] == 0
    assert staged["2"]["periodo_sazonal"] == "Q1 - Verão/Carnaval"
    assert staged["3"]["passageiros"] == 0 and staged["3"]["trimestre"] is None


def test_carrier_mart_groups_names_exactly_and_computes_load_factor(spark):
    rows = [
        raw_row(id_basica="1", nm_empresa="ALFA", nr_passag_pagos="1", nr_assentos_ofertados="3,0", km_distancia="100"),
        raw_row(id_basica="2", nm_empresa="ALFA", nr_passag_pagos="0", nr_assentos_ofertados="0,0", km_distancia=None),
        raw_row(id_basica="3", nm_empresa="Alfa", nr_passag_pagos="5", nr_assentos_ofertados="0,0"),
        raw_row(id_basica="4", nm_empresa="Alfa", nr_passag_pagos="3", nr_assentos_ofertados="2,0", id_aerodromo_origem="0"),
    ]
    mart = {r["nm_empresa"]: r for r in carrier_quarter_mart(staged_of(spark, rows)).collect()}
    assert mart["ALFA"]["registros"] == 2 and mart["ALFA"]["media_distancia_km"] == 50.0
    assert mart["ALFA"]["taxa_ocupacao_pct"] == 33.33
    assert mart["Alfa"]["taxa_ocupacao_pct"] == 400.0
    assert sum(r["registros"] for r in mart.values()) == 4


def test_route_mart_skips_unknown_airports_and_keeps_direction(spark):
    rows = [
        raw_row(id_basica="1"),
        raw_row(id_basica="2", id_aerodromo_origem="102", id_aerodromo_destino="101",
                nm_municipio_origem="CIDADE B", nm_municipio_destino="CIDADE A"),
        raw_row(id_basica="3", id_aerodromo_origem="0"),
        raw_row(id_basica="4", id_aerodromo_destino=None),
    ]
    mart = route_year_mart(staged_of(spark, rows))
    assert mart.count() == 2
    assert mart.agg(F.sum("registros")).first()[0] == 2
