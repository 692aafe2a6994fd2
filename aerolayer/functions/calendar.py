"""Calendar helpers: season labels and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_by_value(c: Column | str, labels: dict[int, str]) -> Column:
    """Map each listed value to its label; any other value, or NULL, gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for value, label in labels.items():
        expr = F.when(col == F.lit(value), F.lit(label)) if expr is None else expr.when(col == F.lit(value), F.lit(label))
    return expr


def date_key(c: Column | str) -> Column:
    """``yyyymmdd`` integer key of a date (20190315 for 2019-03-15)."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
