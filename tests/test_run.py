"""The full-refresh run: layers written in order, checks stored, one verdict per run."""

import os
from datetime import datetime

import pytest

from aerolayer.plans.end_to_end import RUNS_NAME, SUMMARY_NAME, QualityGateFailed, released_table, run_flights_end_to_end
from aerolayer.sources.files import read_parquet_table
from aerolayer.sources.workspace import Workspace
from frames import data_dir


def test_rerun_rewrites_tables_and_appends_one_profile_row(workspace_session):
    spark = workspace_session
    ws = Workspace.from_session(spark)
    raw = read_parquet_table(spark, os.path.join(data_dir(), "sf0.001"), "voos_brutos")
    first = run_flights_end_to_end(spark, raw, ws, datetime(2024, 1, 1))
    marts_first = sorted(map(tuple, spark.table("gold.mart_voos_por_empresa").collect()), key=str)
    second = run_flights_end_to_end(spark, raw, ws, datetime(2024, 1, 2))
    marts_second = sorted(map(tuple, spark.table("gold.mart_voos_por_empresa").collect()), key=str)
    assert marts_first == marts_second
    assert spark.read.parquet(ws.profile_history).count() == 2
    assert spark.table(SUMMARY_NAME).count() == 31
    runs = spark.table(RUNS_NAME).orderBy("run_ts").collect()
    assert [r["checks"] for r in runs] == [31, 31]
    assert first.passed is False and second.passed is False
    assert spark.table("staging.stg_voos").count() == spark.table("silver.anac_voos").where(
        "id_empresa IS NOT NULL AND id_basica IS NOT NULL AND dt_referencia IS NOT NULL").count()
    for chart in ("flights_per_month", "flights_per_year", "top_carriers", "top_countries", "top_routes"):
        assert spark.read.parquet(ws.chart(chart)).count() > 0


def test_a_new_session_adds_its_run_to_the_log(workspace_session):
    spark = workspace_session
    ws = Workspace.from_session(spark)
    raw = read_parquet_table(spark, os.path.join(data_dir(), "sf0.001"), "voos_brutos")
    run_flights_end_to_end(spark, raw, ws, datetime(2024, 1, 1))
    for name in (RUNS_NAME, SUMMARY_NAME):  # a new session starts with an empty catalog over the same folders
        spark.sql(f"DROP TABLE {name}")
    run_flights_end_to_end(spark, raw, ws, datetime(2024, 1, 2))
    assert spark.table(RUNS_NAME).count() == 2
    with pytest.raises(QualityGateFailed):
        released_table(spark, ws, "gold.mart_voos_por_empresa")
