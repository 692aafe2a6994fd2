"""Ranking operators: top-k over groups and the leader of each partition.

Top-k is expressed as ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by one small merge (no global sort).  The
leader per partition uses ``row_number() == 1``, planned with a group limit
so each task keeps only one candidate per partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, keys: list[str] | tuple[str, ...] | str, count_name: str = "len") -> DataFrame:
    """Number of rows per key value; NULL is a group like any other."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def top_k(df: DataFrame, value: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``value``; ties by ``key`` ascending, NULL last."""
    return df.orderBy(F.desc(value), F.asc_nulls_last(key)).limit(k)


def top_k_by_count(df: DataFrame, key: str, k: int = 10, count_name: str = "len") -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their row counts."""
    return top_k(count_rows(df, key, count_name), count_name, key, k)


def top_k_by_sum(df: DataFrame, key: str, measure: str, k: int = 10, total_name: str | None = None) -> DataFrame:
    """The ``k`` values of ``key`` with the largest sum of ``measure``."""
    total_name = total_name or measure
    totals = df.groupBy(key).agg(F.sum(measure).alias(total_name))
    return top_k(totals, total_name, key, k)


def first_per_group(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """Exactly one row per ``partition_by`` value: the first under ``order_by``."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")
