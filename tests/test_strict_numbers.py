"""Texts that are not numbers, and values that exact sums cannot hold."""

import pytest
from pyspark.sql import functions as F

from aerolayer.functions.exact import exact_sum
from aerolayer.functions.parsing import decimal_comma_to_double, decimal_comma_to_truncated_int, lenient_double, strict_int
from aerolayer.plans.processing import process_raw_flights
from rows import raw_frame, raw_row


@pytest.mark.parametrize("text", ["", "12d", "1.5f", "NaN", "Infinity", "1 2"])
@pytest.mark.parametrize("reader", [decimal_comma_to_double, decimal_comma_to_truncated_int, strict_int])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_that_is_not_a_number_fails(spark, reader, text, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not a valid"):
            spark.createDataFrame([(text,)], "x string").select(reader("x")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_lenient_reader_turns_nan_into_null(spark):
    row = spark.createDataFrame([("NaN", "2.5")], "x string, y string").select(lenient_double("x"), lenient_double("y")).first()
    assert tuple(row) == (None, 2.5)


def test_exact_sum_keeps_every_digit_or_names_the_column(spark):
    assert spark.createDataFrame([(0.000004,), (0.1,), (None,)], "km double").agg(exact_sum("km").cast("double")).first()[0] == 0.100004
    with pytest.raises(Exception, match="km: no exact decimal"):
        spark.createDataFrame([(0.0000004,)], "km double").agg(exact_sum("km")).collect()


def test_differing_header_fails_before_anything_is_written(spark, tmp_path):
    raw = raw_frame(spark, [raw_row()])
    for changed in (raw.drop("nr_voo"), raw.withColumn("extra", F.lit("x"))):
        with pytest.raises(ValueError, match="header differs"):
            process_raw_flights(changed, f"{tmp_path}/a", f"{tmp_path}/b", f"{tmp_path}/c", None)
    assert not list(tmp_path.iterdir())
