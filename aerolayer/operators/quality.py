"""Declarative data-quality checks.

A check is a query for violating rows and passes when it returns none.
Counting checks of one table are evaluated together in a single ``agg``,
so a table is scanned once however many columns are checked.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def null_count_exprs(columns: Iterable[str], prefix: str = "") -> list[Column]:
    """One ``count_if(c IS NULL)`` per column, named ``prefix + c``."""
    return [F.count_if(F.col(c).isNull()).alias(prefix + c) for c in columns]


def accepted_values_violations(df: DataFrame, allowed: Mapping[str, Sequence]) -> DataFrame:
    """One row per (column_name, value) outside its allowed set, with its row count ``n``.

    NULL always passes.  Values are reported as text.  All columns are checked
    in one scan: each row is unpivoted into (column, value) pairs, filtered and
    counted with a partial aggregate.
    """
    pairs = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"),
            (F.col(c).isNotNull() & ~F.col(c).isin(list(values))).alias("bad"),
        )
        for c, values in allowed.items()
    ])
    exploded = df.select(F.inline(pairs))
    return exploded.where("bad").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def missing_parent_rows(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no non-NULL match in the parent."""
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_parent_key")).distinct()
    present = child.where(F.col(child_key).isNotNull())
    return present.join(keys, present[child_key] == keys["_parent_key"], "left_anti")


def summary_rows(one_row: DataFrame, checks: Sequence[tuple[str, str, str | None, str]]) -> DataFrame:
    """Unpivot a one-row frame of failure counts into summary rows.

    ``checks`` lists (model, check_name, column_name, count column) tuples.
    Output: model, check_name, column_name, failures, passed.
    """
    rows = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(check).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            F.col(source).cast("long").alias("failures"),
            (F.col(source) == 0).alias("passed"),
        )
        for model, check, column, source in checks
    ]
    return one_row.select(F.inline(F.array(*rows)))
