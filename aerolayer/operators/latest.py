"""Latest value per key: the value of the row that sorts last under an ordering.

Expressed with ``max_by`` inside a ``groupBy``, so Spark keeps one candidate
per key in every task and merges candidates after the shuffle; a key that
holds a large share of all rows never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_value(value: str, order_by: list[str]) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``(order_by..., value)``.

    Rows whose value is NULL are ignored; the result is NULL only when every
    value of the group is NULL.
    """
    present = F.col(value).isNotNull()
    ordering = F.struct(*[F.col(c) for c in order_by], F.col(value).alias("_value"))
    return F.max_by(F.when(present, F.col(value)), F.when(present, ordering))


def latest_value_per_key(df: DataFrame, key: str, value: str, order_by: list[str]) -> DataFrame:
    """One row per non-NULL ``key`` with its latest non-NULL ``value``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(latest_value(value, order_by).alias(value))
