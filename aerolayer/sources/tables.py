"""Catalog tables: namespaces, typed tables and all-or-nothing content swaps."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Back-quote each part of a dotted catalog name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace when missing; an existing one is left as it is."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{where}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: tuple[str, ...] = (),
    location: str | None = None,
    sub_folders: bool = False,
) -> None:
    """Create a Parquet table with this schema when it does not exist.

    With a ``location``, rows already stored there belong to the table.  With
    ``sub_folders``, so do the files of every folder below, whatever its name.
    """
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    options = " OPTIONS (recursiveFileLookup 'true')" if sub_folders else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({_ddl(schema)}) USING parquet{options}{parts}{where}")


def point_table_at(spark: SparkSession, name: str, location: str) -> None:
    """Switch a table to the files of another folder, with one catalog update."""
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def new_version_path(versions_root: str) -> str:
    """A fresh, never-used folder for the next version of a table."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{versions_root}/v-{stamp}-{uuid.uuid4().hex[:12]}"


def swap_table_contents(spark: SparkSession, name: str, rows: DataFrame, versions_root: str) -> str:
    """Replace a non-partitioned table's whole contents in one step.

    The rows are first written to a new version folder; only when that write
    has committed does the table switch to it, with one catalog update.  A
    failure while writing leaves the table exactly as it was, never partial
    or empty.  Earlier version folders are kept for readers still using them.
    """
    target = spark.table(name)
    ordered = rows.select(*[rows[c].cast(f.dataType).alias(c) for c, f in zip(target.columns, target.schema.fields)])
    location = new_version_path(versions_root)
    ordered.write.mode("errorifexists").parquet(location)
    point_table_at(spark, name, location)
    return location


def overwrite_partitions(rows: DataFrame, name: str) -> None:
    """Replace only the partitions of ``name`` that ``rows`` holds values for.

    Columns are matched to the table by name; partitions that ``rows`` does
    not touch are neither read nor rewritten.
    """
    spark = rows.sparkSession
    table_cols = spark.table(name).columns
    ordered = rows.select(*table_cols)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ordered.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
