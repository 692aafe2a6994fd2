"""The single-pass profile: counts, NULLs, means and sample deviations."""

import math
import os
import tempfile
from datetime import datetime

import duckdb

from aerolayer.plans.processing import apply_scan_types, cleaned_flights, profile_cleaned_flights
from frames import data_dir
from rows import raw_frame, raw_row

RUN = datetime(2024, 5, 6, 7, 8, 9)


def test_profile_of_no_rows_and_one_row(spark):
    empty = spark.createDataFrame([], "a int, b double, c string")
    rows = {r["column_name"]: r for r in profile_cleaned_flights(empty, RUN).collect()}
    assert {k: (r["total_rows"], r["null_count"], r["mean"], r["stddev"]) for k, r in rows.items()} == {
        "a": (0, 0, None, None), "b": (0, 0, None, None), "c": (0, 0, None, None)}
    one = spark.createDataFrame([(1, 2.5, None)], "a int, b double, c string")
    rows = {r["column_name"]: r for r in profile_cleaned_flights(one, RUN).collect()}
    assert (rows["b"]["mean"], rows["b"]["stddev"]) == (2.5, None)
    assert rows["c"]["null_count"] == 1 and rows["c"]["mean"] is None
    assert rows["a"]["run_ts"] == RUN and str(rows["a"]["run_date"]) == "2024-05-06"


def test_profile_appends_one_history_row_per_run(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, 2.0), (3, None)], "a int, b double")
    profile_cleaned_flights(df, RUN, folder + "/history").collect()
    profile_cleaned_flights(df, RUN, folder + "/history").collect()
    history = spark.read.parquet(folder + "/history")
    assert history.count() == 2
    assert {"total_rows", "a_nulls", "b_nulls", "a_mean", "b_stddev", "run_ts", "run_date"} <= set(history.columns)


def test_profile_matches_duckdb_statistics(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    cleaned = cleaned_flights(spark, folder)
    got = {r["column_name"]: r for r in profile_cleaned_flights(cleaned, RUN).collect()}
    assert len(got) == 64
    con = duckdb.connect()
    con.execute(f"CREATE VIEW voos_brutos AS SELECT * FROM read_parquet('{folder}/voos_brutos.parquet')")
    total = con.execute("SELECT COUNT(*) FROM voos_brutos WHERE id_basica IS NOT NULL AND id_empresa IS NOT NULL").fetchone()[0]
    for name, sql in [("km_distancia", "CAST(replace(km_distancia, ',', '.') AS DOUBLE)"), ("nr_ask", "CAST(nr_ask AS DOUBLE)")]:
        nulls, mean, std = con.execute(
            f"SELECT COUNT(*) FILTER (WHERE v IS NULL), avg(v), stddev_samp(v) FROM (SELECT {sql} AS v FROM voos_brutos "
            "WHERE id_basica IS NOT NULL AND id_empresa IS NOT NULL)").fetchone()
        row = got[name]
        assert row["total_rows"] == total and row["null_count"] == nulls
        assert math.isclose(row["mean"], mean, rel_tol=1e-9) and math.isclose(row["stddev"], std, rel_tol=1e-9)
    assert got["nm_empresa"]["mean"] is None


def test_profile_observed_while_writing_equals_profile_of_the_store(workspace_session):
    from aerolayer.plans.processing import process_raw_flights, read_cleaned
    from aerolayer.sources.files import read_parquet_table

    spark = workspace_session
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_parquet_table(spark, os.path.join(data_dir(), "odd"), "voos_brutos")
    process_raw_flights(raw, folder + "/store", folder + "/history", folder + "/charts", RUN)
    history = spark.read.parquet(folder + "/history").first().asDict()
    recomputed = {r["column_name"]: r for r in profile_cleaned_flights(read_cleaned(spark, folder + "/store"), RUN).collect()}
    assert history["total_rows"] == recomputed["id_basica"]["total_rows"]
    for name, row in recomputed.items():
        assert history[f"{name}_nulls"] == row["null_count"]
        if row["mean"] is not None:
            assert math.isclose(history[f"{name}_mean"], row["mean"], rel_tol=1e-12)
            assert math.isclose(history[f"{name}_stddev"], row["stddev"], rel_tol=1e-9)
    assert history["run_ts"] == RUN


def test_typing_wide_rows_keeps_generated_methods_small_enough_to_compile(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    for own, then in ((None, "8000"), ("20000", "20000")):
        spark.conf.unset(limit) if own is None else spark.conf.set(limit, own)
        apply_scan_types(raw_frame(spark, [raw_row()]))
        assert spark.conf.get(limit) == then
    spark.conf.unset(limit)
