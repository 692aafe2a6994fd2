"""Generic cleaning operators: typing by column name, required keys, defaults."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark generate code for wide rows in parts that the JVM compiles.

    Typing some thirty columns in one step makes a Java method of more than
    8000 bytes, which HotSpot never compiles and so runs many times slower.  A
    limit that the session has set itself is left as it is.
    """
    if spark.conf.get(METHOD_LIMIT) == "65535":
        spark.conf.set(METHOD_LIMIT, "8000")


def cast_by_name(df: DataFrame, readers: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """Replace each named column present in ``df`` by ``reader(name)``, in place.

    Columns are matched by name, never by position; absent names are skipped
    and other columns pass through unchanged.
    """
    present = {name: reader(name) for name, reader in readers.items() if name in df.columns}
    return df.withColumns(present)


def copy_columns(df: DataFrame, copies: Iterable[tuple[str, str]]) -> DataFrame:
    """Add a copy of each ``source`` column under ``target``; the source stays.  Absent sources are skipped."""
    return df.withColumns({target: F.col(source) for source, target in copies if source in df.columns})


def drop_rows_missing(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is NULL."""
    return df.dropna(how="any", subset=list(keys))


def keep_rows_having(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keep rows where every one of ``keys`` is non-NULL (as a filter)."""
    condition = None
    for key in keys:
        term = F.col(key).isNotNull()
        condition = term if condition is None else condition & term
    return df if condition is None else df.where(condition)


def zero_if_null(c: str, alias: str | None = None) -> Column:
    """``COALESCE(c, 0)`` under ``alias`` (default: the column's own name)."""
    return F.coalesce(F.col(c), F.lit(0)).alias(alias or c)
