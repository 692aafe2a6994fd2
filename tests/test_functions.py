"""Scalar column functions: number and date parsing, labels, exact rounding."""

import pytest
from pyspark.sql import functions as F

from aerolayer.functions.calendar import date_key, label_by_value
from aerolayer.functions.exact import exact_rounded_mean, round_half_away_div
from aerolayer.functions.parsing import (
    decimal_comma_to_double,
    decimal_comma_to_truncated_int,
    is_blank,
    iso_date_or_null,
    joined_label,
    lenient_double,
    lenient_int,
    strict_int,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_decimal_comma_reads_comma_and_dot(spark):
    df = one_column(spark, ["1,5", "1.5", None, "70000,5", "180,0", "3623", "1489,90"])
    got = [r[0] for r in df.select(decimal_comma_to_double("x")).collect()]
    assert got == [1.5, 1.5, None, 70000.5, 180.0, 3623.0, 1489.9]


def test_decimal_comma_rejects_thousands_separator(spark):
    df = one_column(spark, ["1.234,5"])
    with pytest.raises(Exception):
        df.select(decimal_comma_to_double("x")).collect()


def test_departures_truncate_toward_zero(spark):
    df = one_column(spark, ["1", "1,0", "2,9", None, "0"])
    assert [r[0] for r in df.select(decimal_comma_to_truncated_int("x")).collect()] == [1, 1, 2, None, 0]


def test_strict_int_fails_on_text(spark):
    assert [r[0] for r in one_column(spark, ["0", "12", None]).select(strict_int("x")).collect()] == [0, 12, None]
    with pytest.raises(Exception):
        one_column(spark, ["12a"]).select(strict_int("x")).collect()


def test_lenient_casts(spark):
    df = one_column(spark, ["2019", "n/d", "12.5", "-3", "12,5", "n/a", None])
    rows = df.select(lenient_int("x"), lenient_double("x")).collect()
    assert [r[0] for r in rows] == [2019, None, None, -3, None, None, None]
    assert [r[1] for r in rows] == [2019.0, None, 12.5, -3.0, None, None, None]


def test_iso_dates_only(spark):
    df = one_column(spark, ["2020-02-29", "2020-02-30", "2020", "", "not-a-date", None, "2019-3-05", "2019-03-15 "])
    got = [r[0] for r in df.select(iso_date_or_null("x")).collect()]
    assert str(got[0]) == "2020-02-29"
    assert got[1:] == [None] * 7


def test_blank_text(spark):
    df = one_column(spark, [None, "", "  ", "\t", "NORTE", " SUL "])
    assert [r[0] for r in df.select(is_blank("x")).collect()] == [True, True, True, False, False, False]


def test_route_label_is_null_when_a_city_is(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("A", None)], "a string, b string")
    assert [r[0] for r in df.select(joined_label("a", "b")).collect()] == ["A -> B", None, None]


def test_season_labels(spark):
    labels = {1: "Q1 - Verão/Carnaval", 2: "Q2 - Outono", 3: "Q3 - Inverno/Férias", 4: "Q4 - Primavera/Natal"}
    df = one_column(spark, [1, 4, 0, 5, None], "int")
    got = [r[0] for r in df.select(label_by_value("x", labels)).collect()]
    assert got == ["Q1 - Verão/Carnaval", "Q4 - Primavera/Natal", None, None, None]


def test_date_key(spark):
    df = spark.createDataFrame([("2019-03-15",)], "d string").select(F.to_date("d").alias("d"))
    assert df.select(date_key("d")).first()[0] == 20190315


def test_rounded_mean_counts_zero_filled_rows_and_rounds_half_away(spark):
    df = spark.createDataFrame([("a", 100.0), ("a", 0.0), ("b", 1.005), ("c", -1.005)], "k string, v double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(exact_rounded_mean("v")).collect()}
    assert got == {"a": 50.0, "b": 1.01, "c": -1.01}


@pytest.mark.parametrize(
    "num,den,expected",
    [(100, 3, 33.33), (500, 0, None), (300, 2, 150.0), (1, 8, 0.13), (-1, 8, -0.13), (2, 3, 0.67)],
)
def test_round_half_away_div(spark, num, den, expected):
    df = spark.createDataFrame([(num, float(den))], "n long, d double")
    assert df.select(round_half_away_div(F.col("n"), F.col("d").cast("decimal(24,6)"), 2)).first()[0] == expected


def test_bround_rounds_half_to_even(spark):
    df = one_column(spark, [2.5, 3.5, -2.5, 2.7], "double")
    assert [r[0] for r in df.select(F.bround("x", 0).cast("int")).collect()] == [2, 4, -2, 3]


def test_strict_readers_fail_without_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for frame in (one_column(spark, ["12a"]).select(strict_int("x")), one_column(spark, ["1.234,5"]).select(decimal_comma_to_double("x"))):
            with pytest.raises(Exception, match="not a valid"):
                frame.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
