"""Delimited scans, the partitioned store and table swaps."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerolayer.plans.layout import SILVER_COLUMNS
from aerolayer.plans.processing import apply_scan_types, clean_flights, read_cleaned
from aerolayer.plans.silver import SILVER_NAME, create_silver_table, load_silver_from_store, load_silver_full_refresh
from aerolayer.sources.files import scan_delimited_folder, write_date_partitioned, write_delimited_files
from aerolayer.sources.workspace import Workspace
from rows import raw_frame, raw_row


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_scan_keeps_quotes_empties_and_spaces(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.csv", 'a,b,c\n"x""y,z",,""\n  pad ,"1489,90",\t\n')
    rows = [tuple(r) for r in scan_delimited_folder(spark, folder, ["a", "b", "c"]).collect()]
    assert sorted(rows, key=str) == sorted([('x"y,z', None, ""), ("  pad ", "1489,90", "\t")], key=str)


def test_scan_fails_on_a_reordered_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.csv", "a,b,c\n1,2,3\n")
    _write(os.path.join(folder, "later"), "b.csv", "a,c,b\n1,3,2\n")
    with pytest.raises(Exception):
        scan_delimited_folder(spark, folder, ["a", "b", "c"]).collect()


def test_written_files_read_back_identically(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("1", 'q"uote, comma', ""), ("2", None, " x "), ("1", "line\nbreak", None)], "f string, a string, b string")
    write_delimited_files(df, folder, "f")
    back = scan_delimited_folder(spark, folder, ["f", "a", "b"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_partitioned_store_round_trip_keeps_undated_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [raw_row(id_basica="1"), raw_row(id_basica="2", dt_referencia="not-a-date"), raw_row(id_basica="2", dt_referencia="not-a-date")]
    cleaned = clean_flights(apply_scan_types(raw_frame(spark, rows)))
    write_date_partitioned(cleaned, folder + "/store")
    back = read_cleaned(spark, folder + "/store")
    assert back.count() == 3 and back.where(F.col("dt_referencia").isNull()).count() == 2
    assert back.schema == cleaned.schema
    assert any(name.startswith("dt_referencia=__HIVE_DEFAULT_PARTITION__") for name in os.listdir(folder + "/store"))


def test_full_refresh_is_repeatable_and_keeps_old_rows_without_input(workspace_session):
    spark = workspace_session
    ws = Workspace.from_session(spark)
    create_silver_table(spark, ws)
    assert spark.table(SILVER_NAME).count() == 0 and spark.table(SILVER_NAME).columns == list(SILVER_COLUMNS)
    cleaned = clean_flights(apply_scan_types(raw_frame(spark, [raw_row(id_basica="1"), raw_row(id_basica="1")])))
    first = sorted(map(tuple, load_silver_full_refresh(spark, cleaned, ws).collect()), key=str)
    second = sorted(map(tuple, load_silver_full_refresh(spark, cleaned, ws).collect()), key=str)
    assert first == second and len(first) == 2
    empty_store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert load_silver_from_store(spark, empty_store, ws).count() == 2
    assert load_silver_from_store(spark, empty_store + "/missing", ws).count() == 2


def test_failed_refresh_leaves_the_table_unchanged(workspace_session):
    spark = workspace_session
    ws = Workspace.from_session(spark)
    good = clean_flights(apply_scan_types(raw_frame(spark, [raw_row(id_basica="1")])))
    load_silver_full_refresh(spark, good, ws)
    bad = clean_flights(apply_scan_types(raw_frame(spark, [raw_row(id_basica="2", id_empresa="x1")])))
    with pytest.raises(Exception):
        load_silver_full_refresh(spark, bad, ws)
    assert [r[0] for r in spark.table(SILVER_NAME).collect()] == ["1"]
