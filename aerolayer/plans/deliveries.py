"""Reports over delivered files: row reconciliation, late lines and headers.

Line-level work is aggregated per file before any join with the manifest,
so joins see at most one row per (file, month) instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.functions.parsing import iso_date_or_null
from aerolayer.plans.processing import CLEANED_FLIGHTS_SQL
from aerolayer.sources.files import read_parquet_table


def kept_by_cleaning() -> F.Column:
    """A raw line survives cleaning when it has a record id and a carrier id."""
    return F.col("id_basica").isNotNull() & F.col("id_empresa").isNotNull()


def reaches_staging() -> F.Column:
    """A raw line reaches staging when it also carries a valid flight date."""
    return kept_by_cleaning() & iso_date_or_null("dt_referencia").isNotNull()


def file_row_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file id: in the manifest or not, lines landed, kept by cleaning, reaching staging."""
    per_file = raw.groupBy(F.col("id_arquivo").try_cast("bigint").alias("id_arquivo")).agg(
        F.count(F.lit(1)).alias("linhas_brutas"),
        F.count_if(kept_by_cleaning()).alias("linhas_limpas"),
        F.count_if(reaches_staging()).alias("linhas_staging"),
    )
    listed = manifest.select(F.col("id_arquivo").cast("bigint").alias("id_arquivo"), F.lit(True).alias("no_manifesto"))
    joined = listed.join(per_file, "id_arquivo", "full_outer")
    return joined.select(
        "id_arquivo",
        F.coalesce("no_manifesto", F.lit(False)).alias("no_manifesto"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("linhas_brutas", "linhas_limpas", "linhas_staging")],
    )


def late_rows_by_file(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest file: lines whose flight month precedes the file's month, and the oldest one."""
    months = raw.where(F.col("nr_ano_mes_referencia").isNotNull()).groupBy("id_arquivo", "nr_ano_mes_referencia").agg(
        F.count(F.lit(1)).alias("linhas")
    )
    files = manifest.select(
        F.col("id_arquivo").cast("bigint").alias("_id"),
        F.col("id_arquivo").cast("string").alias("_id_text"),
        "nr_ano_mes",
    )
    joined = months.join(files, months["id_arquivo"] == files["_id_text"], "inner")
    late = joined.where(F.col("nr_ano_mes_referencia") < F.col("nr_ano_mes"))
    return late.groupBy(F.col("_id").alias("id_arquivo"), "nr_ano_mes").agg(
        F.sum("linhas").cast("long").alias("linhas_atrasadas"),
        F.min("nr_ano_mes_referencia").alias("mes_mais_antigo"),
    )


def reference_header(manifest: DataFrame) -> list[str]:
    """Header of the earliest-arrived file (ties: smaller id).

    One global aggregate; only the winning header (a short list of names)
    comes back to the driver.
    """
    row = manifest.agg(F.min_by("ds_cabecalho", F.struct("ts_recebido", "id_arquivo")).alias("h")).first()
    return list(row["h"]) if row is not None and row["h"] is not None else []


def reordered_header_files(manifest: DataFrame) -> DataFrame:
    """Files whose header differs from the earliest file's in any name, length or order."""
    header = reference_header(manifest)
    expected = F.array(*[F.lit(name) for name in header]) if header else F.array().cast("array<string>")
    return manifest.where(~F.col("ds_cabecalho").eqNullSafe(expected)).select(
        F.col("id_arquivo").cast("bigint").alias("id_arquivo"), "nm_arquivo", F.col("ts_recebido").cast("timestamp_ntz").alias("ts_recebido")
    )


def file_row_reconciliation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-file line counts of the landed tables."""
    return file_row_reconciliation(read_parquet_table(spark, sf_dir, "voos_brutos"), read_parquet_table(spark, sf_dir, "arquivos_recebidos"))


def late_rows_by_file_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Late lines per delivered file of the landed tables."""
    return late_rows_by_file(read_parquet_table(spark, sf_dir, "voos_brutos"), read_parquet_table(spark, sf_dir, "arquivos_recebidos"))


def reordered_header_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered files whose header differs from the earliest file's."""
    return reordered_header_files(read_parquet_table(spark, sf_dir, "arquivos_recebidos"))


# Reference SQL (DuckDB over the landed tables).
FILE_ROW_RECONCILIATION_SQL = f"""
WITH per_file AS (
  SELECT TRY_CAST(id_arquivo AS BIGINT) AS id_arquivo, COUNT(*) AS linhas_brutas FROM voos_brutos GROUP BY 1
), cleaned AS (
  SELECT TRY_CAST(id_arquivo AS BIGINT) AS id_arquivo, COUNT(*) AS linhas_limpas FROM ({CLEANED_FLIGHTS_SQL}) c GROUP BY 1
), staged AS (
  SELECT TRY_CAST(c.id_arquivo AS BIGINT) AS id_arquivo, COUNT(*) AS linhas_staging
  FROM ({CLEANED_FLIGHTS_SQL}) c WHERE c.dt_referencia IS NOT NULL GROUP BY 1
), ids AS (
  SELECT id_arquivo, true AS no_manifesto FROM arquivos_recebidos
  UNION ALL
  SELECT id_arquivo, false FROM per_file
  WHERE id_arquivo IS NULL OR id_arquivo NOT IN (SELECT id_arquivo FROM arquivos_recebidos)
)
SELECT i.id_arquivo, i.no_manifesto,
  CAST(COALESCE(p.linhas_brutas, 0) AS BIGINT) AS linhas_brutas,
  CAST(COALESCE(c.linhas_limpas, 0) AS BIGINT) AS linhas_limpas,
  CAST(COALESCE(s.linhas_staging, 0) AS BIGINT) AS linhas_staging
FROM ids i
LEFT JOIN per_file p ON p.id_arquivo IS NOT DISTINCT FROM i.id_arquivo
LEFT JOIN cleaned c ON c.id_arquivo IS NOT DISTINCT FROM i.id_arquivo
LEFT JOIN staged s ON s.id_arquivo IS NOT DISTINCT FROM i.id_arquivo
"""

LATE_ROWS_BY_FILE_SQL = """
SELECT a.id_arquivo, a.nr_ano_mes, COUNT(*) AS linhas_atrasadas, MIN(v.nr_ano_mes_referencia) AS mes_mais_antigo
FROM voos_brutos v JOIN arquivos_recebidos a ON v.id_arquivo = CAST(a.id_arquivo AS VARCHAR)
WHERE v.nr_ano_mes_referencia IS NOT NULL AND v.nr_ano_mes_referencia < a.nr_ano_mes
GROUP BY a.id_arquivo, a.nr_ano_mes
"""

REORDERED_HEADER_FILES_SQL = """
WITH first_file AS (
  SELECT ds_cabecalho FROM arquivos_recebidos ORDER BY ts_recebido, id_arquivo LIMIT 1
)
SELECT a.id_arquivo, a.nm_arquivo, a.ts_recebido
FROM arquivos_recebidos a, first_file f
WHERE a.ds_cabecalho IS DISTINCT FROM f.ds_cabecalho
"""
