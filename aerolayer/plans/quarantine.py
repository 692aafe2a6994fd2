"""Quarantine of raw flight lines that never reach staging, with the first reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolayer.functions.parsing import iso_date_or_null
from aerolayer.plans.layout import QUARANTINE_NAMESPACE, REJECTED_TABLE
from aerolayer.sources.files import read_parquet_table
from aerolayer.sources.tables import ensure_namespace, ensure_table, swap_table_contents
from aerolayer.sources.workspace import Workspace

REJECTED_NAME = f"{QUARANTINE_NAMESPACE}.{REJECTED_TABLE}"
REJECTED_SCHEMA = T.StructType([
    T.StructField("id_basica", T.StringType()),
    T.StructField("id_arquivo", T.StringType()),
    T.StructField("motivo", T.StringType()),
])


def rejection_reason() -> F.Column:
    """The first reason a raw line is dropped before staging, or NULL when it is kept."""
    return (
        F.when(F.col("id_basica").isNull(), F.lit("missing_id_basica"))
        .when(F.col("id_empresa").isNull(), F.lit("missing_id_empresa"))
        .when(iso_date_or_null("dt_referencia").isNull(), F.lit("missing_date"))
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw lines that do not reach staging: id_basica, id_arquivo, motivo."""
    return raw.select("id_basica", "id_arquivo", rejection_reason().alias("motivo")).where(F.col("motivo").isNotNull())


def quarantine_rejected_rows(spark: SparkSession, raw: DataFrame, ws: Workspace) -> DataFrame:
    """Replace the quarantine table's contents with this run's rejected lines."""
    ensure_namespace(spark, QUARANTINE_NAMESPACE, ws.namespace_location(QUARANTINE_NAMESPACE))
    ensure_table(spark, REJECTED_NAME, REJECTED_SCHEMA)
    swap_table_contents(spark, REJECTED_NAME, rejected_rows(raw), ws.table_versions(QUARANTINE_NAMESPACE, REJECTED_TABLE))
    return spark.table(REJECTED_NAME)


def rejected_rows_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the landed lines that never reach staging."""
    return quarantine_rejected_rows(spark, read_parquet_table(spark, sf_dir, "voos_brutos"), Workspace.from_session(spark))


# Reference SQL (DuckDB over ``voos_brutos``).
REJECTED_ROWS_SQL = """
SELECT id_basica, id_arquivo,
  CASE WHEN id_basica IS NULL THEN 'missing_id_basica'
       WHEN id_empresa IS NULL THEN 'missing_id_empresa'
       ELSE 'missing_date' END AS motivo
FROM voos_brutos
WHERE id_basica IS NULL OR id_empresa IS NULL
   OR NOT COALESCE(regexp_full_match(dt_referencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
   OR TRY_CAST(dt_referencia AS DATE) IS NULL
"""
