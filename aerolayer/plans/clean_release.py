"""Release dashboards from flights that pass every data check.

Flights that break a check are stored apart, in ``quarantine.voos_reprovados``,
with the check they break.  Silver, staging and both marts are rebuilt from the
others.  Each silver row ends in exactly one of the two tables.  The published
dashboards change only once all checks on the rebuilt tables pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolayer.plans import dashboards
from aerolayer.plans.checks import ACCEPTED_VALUES, Layers, invalid_route_condition
from aerolayer.plans.end_to_end import RunResult, publish_dashboards, run_checks
from aerolayer.plans.layout import GOLD_NAMESPACE, QUARANTINE_NAMESPACE, SILVER_NAMESPACE, SILVER_SCHEMA, SILVER_TABLE
from aerolayer.plans.marts import (
    CARRIER_MART_NAME,
    CARRIER_MART_SCHEMA,
    ROUTE_KEYS,
    ROUTE_MART_NAME,
    ROUTE_MART_SCHEMA,
    ROUTE_YEAR_MART_SQL,
    carrier_quarter_mart,
    publish_mart,
    route_year_mart,
)
from aerolayer.plans.processing import default_run_stamp
from aerolayer.plans.silver import SILVER_NAME, create_silver_table, silver_flights
from aerolayer.plans.staging import STAGED_FLIGHTS_SQL, publish_staging_view, stage_flights, stored_flights
from aerolayer.sources.tables import ensure_namespace, ensure_table, swap_table_contents
from aerolayer.sources.workspace import Workspace

SET_ASIDE_NAME = f"{QUARANTINE_NAMESPACE}.voos_reprovados"
SET_ASIDE_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("verificacao", T.StringType())])

#: Silver columns that a released flight must have.
NEEDED = (
    "id_basica", "id_empresa", "dt_referencia", "id_aerodromo_origem", "id_aerodromo_destino", "nm_empresa",
    "nr_ano_referencia", "nr_trimestre_referencia", "nr_mes_referencia",
)
#: Each dashboard with its name and measure columns, and whether it has a year.
PANELS = {
    "top_carriers_by_distance": ("nm_empresa", "media_distancia_km", False),
    "top_destination_cities": ("nm_municipio_destino", "total_passageiros", False),
    "top_carrier_cargo_by_year": ("nm_empresa", "total_carga_kg", True),
}


def broken_row_check() -> Column:
    """The first check that a silver row breaks by itself, such as ``not_null:nm_empresa``, or NULL."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NEEDED]
    outside = [
        F.when(~F.col(f"nr_{c}_referencia").isin(*ACCEPTED_VALUES[c]), F.lit(f"accepted_values:{c}"))
        for c in ("trimestre", "mes")
    ]
    negative = F.when(F.bround("nr_passag_pagos", 0) < 0, F.lit("negative_passengers"))
    return F.coalesce(*missing, *outside, negative)


def with_broken_check(silver: DataFrame) -> DataFrame:
    """Silver rows with ``verificacao``, the check they break; NULL for those that may be released.

    A route and year without departures or distance takes all its flights along.
    It is judged on the flights that break no check by themselves.
    """
    judged = stored_flights(silver.sparkSession, silver.withColumn("verificacao", broken_row_check()), "judged")
    mart = route_year_mart(stage_flights(judged.where("verificacao IS NULL")))
    invalid = mart.where(invalid_route_condition()).select(*[F.col(c).alias(f"_{c}") for c in ROUTE_KEYS])
    same = F.col("verificacao").isNull()
    for c in ROUTE_KEYS:
        same &= F.col("nr_ano_referencia" if c == "ano" else c).eqNullSafe(F.col(f"_{c}"))
    found = judged.join(invalid, same, "left")
    invalid_route = F.when(F.col("_ano").isNotNull(), F.lit("valid_routes"))
    return found.select(*SILVER_SCHEMA.names, F.coalesce("verificacao", invalid_route).alias("verificacao"))


def release_clean_flights(spark: SparkSession, silver: DataFrame, ws: Workspace, run_ts: datetime) -> RunResult:
    """Set flights aside, rebuild all layers from the rest, check them and publish the dashboards."""
    judged = stored_flights(spark, with_broken_check(silver), "judged")
    ensure_namespace(spark, QUARANTINE_NAMESPACE, ws.namespace_location(QUARANTINE_NAMESPACE))
    ensure_table(spark, SET_ASIDE_NAME, SET_ASIDE_SCHEMA)
    versions = ws.table_versions(*SET_ASIDE_NAME.split("."))
    swap_table_contents(spark, SET_ASIDE_NAME, judged.where("verificacao IS NOT NULL"), versions)
    create_silver_table(spark, ws)
    kept = judged.where("verificacao IS NULL").drop("verificacao")
    swap_table_contents(spark, SILVER_NAME, kept, ws.table_versions(SILVER_NAMESPACE, SILVER_TABLE))
    staged = publish_staging_view(spark, ws)
    carrier = publish_mart(spark, ws, CARRIER_MART_NAME, CARRIER_MART_SCHEMA, carrier_quarter_mart(staged))
    route = publish_mart(spark, ws, ROUTE_MART_NAME, ROUTE_MART_SCHEMA, route_year_mart(staged))
    result = run_checks(spark, ws, Layers(spark.table(SILVER_NAME), staged, carrier, route), run_ts)
    if result.passed:
        publish_dashboards(spark, ws)
    return result


def published_panels(spark: SparkSession) -> DataFrame:
    """The rows of the three published dashboards: ``painel``, ``nome``, ``ano`` and ``valor``."""
    rows = [
        spark.table(f"{GOLD_NAMESPACE}.painel_{panel}").select(
            F.lit(panel).alias("painel"), F.col(name).alias("nome"),
            (F.col("ano") if yearly else F.lit(None)).cast("int").alias("ano"), F.col(value).cast("double").alias("valor"),
        )
        for panel, (name, value, yearly) in PANELS.items()
    ]
    return rows[0].union(rows[1]).union(rows[2])


def publish_clean_dashboards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dashboards over the landed table's flights that pass all checks."""
    release_clean_flights(spark, silver_flights(spark, sf_dir), Workspace.from_session(spark), default_run_stamp())
    return published_panels(spark)


# Reference SQL (DuckDB over ``voos_brutos``): staged flights that break no check, and the dashboards over them.
SOUND_FLIGHTS_SQL = f"""
SELECT * FROM ({STAGED_FLIGHTS_SQL}) s
WHERE id_aerodromo_origem IS NOT NULL AND id_aerodromo_destino IS NOT NULL AND nm_empresa IS NOT NULL
  AND ano IS NOT NULL AND trimestre BETWEEN 1 AND 4 AND mes BETWEEN 1 AND 12 AND passageiros >= 0
"""
RELEASED_FLIGHTS_SQL = f"""
SELECT f.* FROM ({SOUND_FLIGHTS_SQL}) f ANTI JOIN (
  SELECT * FROM ({ROUTE_YEAR_MART_SQL.replace(STAGED_FLIGHTS_SQL, SOUND_FLIGHTS_SQL)}) r
  WHERE total_voos <= 0 OR distancia_media_km <= 0
) bad ON {' AND '.join(f'f.{c} IS NOT DISTINCT FROM bad.{c}' for c in ROUTE_KEYS)}
"""


def _panel_sql(panel: str, sql: str) -> str:
    name, value, yearly = PANELS[panel]
    year = "ano" if yearly else "CAST(NULL AS INTEGER)"
    rows = sql.replace(STAGED_FLIGHTS_SQL, RELEASED_FLIGHTS_SQL)
    return f"SELECT '{panel}' AS painel, {name} AS nome, {year} AS ano, CAST({value} AS DOUBLE) AS valor FROM ({rows}) p"


CLEAN_DASHBOARDS_SQL = "\nUNION ALL\n".join([
    _panel_sql("top_carriers_by_distance", dashboards.TOP_CARRIERS_BY_DISTANCE_SQL),
    _panel_sql("top_destination_cities", dashboards.TOP_DESTINATION_CITIES_SQL),
    _panel_sql("top_carrier_cargo_by_year", dashboards.TOP_CARRIER_CARGO_BY_YEAR_SQL),
])
