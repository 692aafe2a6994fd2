"""Flights that break a check are set aside, and dashboards come from the others alone."""

from datetime import datetime

from aerolayer.plans import clean_release
from aerolayer.plans.clean_release import SET_ASIDE_NAME, published_panels, release_clean_flights
from aerolayer.plans.processing import apply_scan_types, clean_flights
from aerolayer.plans.silver import SILVER_NAME, conform_silver
from aerolayer.sources.workspace import Workspace
from rows import raw_frame, raw_row


def _silver(spark, rows):
    return conform_silver(clean_flights(apply_scan_types(raw_frame(spark, rows))))


def test_every_flight_is_released_or_set_aside(workspace_session, monkeypatch):
    spark, ws = workspace_session, Workspace.from_session(workspace_session)
    rows = [
        raw_row(id_basica="1"), raw_row(id_basica="1"), raw_row(id_basica="2", id_aerodromo_origem="0"),
        raw_row(id_basica="3", nm_empresa=None), raw_row(id_basica="4", nr_passag_pagos="-3"),
        raw_row(id_basica="5", nr_trimestre_referencia="5"), raw_row(id_basica="6", dt_referencia="2019-02-30"),
        # No departures on the way back; the NULL region must not save the second flight.
        raw_row(id_basica="7", id_aerodromo_origem="102", id_aerodromo_destino="101", nr_decolagem="0"),
        raw_row(id_basica="8", id_aerodromo_destino="109", nm_regiao_destino=None, km_distancia="0"),
    ]
    result = release_clean_flights(spark, _silver(spark, rows), ws, datetime(2024, 1, 1))
    assert result.passed and result.summary.count() == 31
    assert sorted(r.id_basica for r in spark.table(SILVER_NAME).collect()) == ["1", "1", "2"]
    assert {r.id_basica: r.verificacao for r in spark.table(SET_ASIDE_NAME).collect()} == {
        "3": "not_null:nm_empresa", "4": "negative_passengers", "5": "accepted_values:trimestre",
        "6": "not_null:dt_referencia", "7": "valid_routes", "8": "valid_routes",
    }
    panels = sorted(map(tuple, published_panels(spark).collect()))
    assert panels == [
        ("top_carrier_cargo_by_year", "ALFA LINHAS", 2020, 3001.5),
        ("top_carriers_by_distance", "ALFA LINHAS", None, 500.0),
        ("top_destination_cities", "CIDADE B", None, 200.0),
    ]
    # With nothing set aside the checks fail, and the dashboards stay as they are.
    monkeypatch.setattr(clean_release, "with_broken_check", lambda silver: silver.selectExpr("*", "CAST(NULL AS STRING) AS verificacao"))
    assert not release_clean_flights(spark, _silver(spark, rows), ws, datetime(2024, 1, 2)).passed
    assert sorted(map(tuple, published_panels(spark).collect())) == panels
