"""Single-pass data profile: row count, NULLs per column, mean and deviation.

All statistics come from one ``agg`` over the input, so the data is scanned
once whatever its width; Spark computes partial aggregates in every task and
merges them, so no row leaves its executor.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolayer.functions.exact import as_exact_decimal


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer and floating-point columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _mean(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # A decimal mean does not depend on the order partitions are merged in.
        return F.avg(as_exact_decimal(name)).cast("double")
    return F.avg(F.col(name)).cast("double")


def run_stamp(run_ts: datetime) -> tuple[Column, Column]:
    """Constant ``run_ts`` (timestamp without zone) and ``run_date`` columns."""
    ts = F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return ts.alias("run_ts"), F.to_date(ts).alias("run_date")


def profile_exprs(df: DataFrame, numeric: list[str] | None = None) -> list[Column]:
    """Aggregates of the profile: ``total_rows``, ``{c}_nulls`` per column, and
    ``{n}_mean`` and ``{n}_stddev`` (sample) per numeric column."""
    numeric = numeric_columns(df) if numeric is None else numeric
    exprs = [F.count(F.lit(1)).alias("total_rows")]
    exprs += [F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in df.columns]
    exprs += [_mean(df, c).alias(f"{c}_mean") for c in numeric]
    exprs += [F.stddev_samp(F.col(c)).cast("double").alias(f"{c}_stddev") for c in numeric]
    return exprs


def profile_wide(df: DataFrame, run_ts: datetime, numeric: list[str] | None = None) -> DataFrame:
    """One row: the profile aggregates, ``run_ts`` and ``run_date``."""
    ts, date = run_stamp(run_ts)
    return df.agg(*profile_exprs(df, numeric)).select("*", ts, date)


def observed_profile(df: DataFrame, observation: Observation, run_ts: datetime, numeric: list[str] | None = None) -> DataFrame:
    """The wide profile row from an ``Observation`` of ``profile_exprs``.

    Call after the action that carried the observation has finished; the one
    row of values is turned back into a DataFrame with the profile's schema.
    """
    spark = df.sparkSession
    schema = df.agg(*profile_exprs(df, numeric)).schema
    values = observation.get
    row = spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)
    ts, date = run_stamp(run_ts)
    return row.select("*", ts, date)


def profile_long(wide: DataFrame, columns: list[str], numeric: list[str]) -> DataFrame:
    """Turn a wide profile row into one row per profiled column."""
    no_stat = F.lit(None).cast("double")
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("total_rows").alias("total_rows"),
            F.col(f"{c}_nulls").alias("null_count"),
            (F.col(f"{c}_mean") if c in numeric else no_stat).alias("mean"),
            (F.col(f"{c}_stddev") if c in numeric else no_stat).alias("stddev"),
            F.col("run_ts").alias("run_ts"),
            F.col("run_date").alias("run_date"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def append_history(row: DataFrame, folder: str) -> None:
    """Append profile rows to the history folder; earlier rows stay."""
    row.coalesce(1).write.mode("append").parquet(folder)
