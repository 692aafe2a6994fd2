"""Repair of quarantined flight lines from what else their files say.

A missing carrier id is looked up by the carrier's name in the register, where
exactly one id has borne that name; a missing or impossible date is put
together from the line's calendar columns.  Values that are valid stay as they
are.  Recovered lines are staged like any other and stored as a table; the rest
stays in quarantine with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.functions.parsing import iso_date_or_null, lenient_int
from aerolayer.plans.layout import QUARANTINE_NAMESPACE, REJECTED_TABLE
from aerolayer.plans.processing import apply_scan_types, clean_flights
from aerolayer.plans.quarantine import REJECTED_NAME, REJECTED_SCHEMA, rejection_reason
from aerolayer.plans.silver import conform_silver
from aerolayer.plans.staging import STAGED_FLIGHTS_SQL, stage_flights
from aerolayer.sources.files import read_parquet_table
from aerolayer.sources.tables import ensure_namespace, ensure_table, swap_table_contents
from aerolayer.sources.workspace import Workspace

RECOVERED_TABLE = "voos_recuperados"


def carrier_name_key(name: str) -> Column:
    """A carrier name without case and outer spaces."""
    return F.lower(F.trim(name))


def calendar_date() -> Column:
    """The day of the month that the calendar columns name, as text, or NULL when there is no such day."""
    day = lenient_int("nr_dia_referencia")
    text = F.concat_ws("-", "nr_ano_mes_referencia", F.lpad(day.cast("string"), 2, "0"))
    return F.when(iso_date_or_null(text).isNotNull(), text)


def repaired_lines(raw: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rejected raw lines with their first reason as ``motivo``, repaired where that is possible."""
    names = carriers.groupBy(carrier_name_key("nm_empresa").alias("_name")).agg(
        F.min("id_empresa").alias("_id"), F.max("id_empresa").alias("_other")
    )
    unique = names.where("_id = _other").select("_name", F.col("_id").cast("string").alias("_id"))
    rejected = raw.withColumn("motivo", rejection_reason()).where(F.col("motivo").isNotNull())
    met = rejected.join(unique, F.col("id_empresa").isNull() & (carrier_name_key("nm_empresa") == F.col("_name")), "left")
    valid = iso_date_or_null("dt_referencia").isNotNull()
    return met.withColumns({
        "id_empresa": F.coalesce("id_empresa", "_id"),
        "dt_referencia": F.when(valid, F.col("dt_referencia")).otherwise(calendar_date()),
    }).select(*raw.columns, "motivo")


def recover_quarantined(spark: SparkSession, raw: DataFrame, carriers: DataFrame, ws: Workspace) -> DataFrame:
    """Store and return the staged rows of repaired lines; quarantine keeps only the others."""
    lines = repaired_lines(raw, carriers)
    recovered = stage_flights(conform_silver(clean_flights(apply_scan_types(lines)), ("motivo",)), ("motivo",))
    left = lines.where(rejection_reason().isNotNull()).select("id_basica", "id_arquivo", "motivo")
    ensure_namespace(spark, QUARANTINE_NAMESPACE, ws.namespace_location(QUARANTINE_NAMESPACE))
    name = f"{QUARANTINE_NAMESPACE}.{RECOVERED_TABLE}"
    for table, rows, schema in ((name, recovered, recovered.schema), (REJECTED_NAME, left, REJECTED_SCHEMA)):
        ensure_table(spark, table, schema)
        swap_table_contents(spark, table, rows, ws.table_versions(*table.split(".")))
    return spark.table(name)


def recover_quarantined_flights_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the landed lines that never reach staging."""
    raw, carriers = (read_parquet_table(spark, sf_dir, t) for t in ("voos_brutos", "empresas_aereas"))
    return recover_quarantined(spark, raw, carriers, Workspace.from_session(spark))


_ISO_DAY = "COALESCE(regexp_full_match(v.dt_referencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v.dt_referencia AS DATE) IS NOT NULL, false)"
_NAMED_DAY = "v.nr_ano_mes_referencia || '-' || lpad(CAST(TRY_CAST(v.nr_dia_referencia AS INTEGER) AS VARCHAR), 2, '0')"

def _repaired_sql(lines: str) -> str:
    return f"""(
  SELECT v.* REPLACE (
      COALESCE(v.id_empresa, names.id) AS id_empresa,
      CASE WHEN {_ISO_DAY} THEN v.dt_referencia ELSE {_NAMED_DAY} END AS dt_referencia
    )
  FROM voos_brutos v LEFT JOIN (
    SELECT lower(trim(nm_empresa, ' ')) AS name, CAST(min(id_empresa) AS VARCHAR) AS id
    FROM empresas_aereas GROUP BY 1 HAVING min(id_empresa) = max(id_empresa)
  ) names ON v.id_empresa IS NULL AND lower(trim(v.nm_empresa, ' ')) = names.name
  WHERE {lines}
) repaired"""


# Reference SQL (DuckDB over ``voos_brutos`` and ``empresas_aereas``): the staging rules over the repaired lines of each reason.
RECOVERED_FLIGHTS_SQL = "\nUNION ALL\n".join(
    f"SELECT *, '{reason}' AS motivo FROM ({STAGED_FLIGHTS_SQL.replace('FROM voos_brutos', 'FROM ' + _repaired_sql(lines))}) s"
    for reason, lines in (
        ("missing_id_empresa", "v.id_empresa IS NULL"),
        ("missing_date", f"v.id_empresa IS NOT NULL AND NOT {_ISO_DAY}"),
    )
)
