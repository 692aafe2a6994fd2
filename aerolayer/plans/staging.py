"""Staged flights: required fields present, measures defaulted to zero,
passengers rounded half to even, and a season label per quarter.

Staging is a view over the silver table, so it costs nothing until read and
Spark pushes its filter and projection into the silver scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.functions.calendar import label_by_value
from aerolayer.operators.cleaning import keep_rows_having, zero_if_null
from aerolayer.plans.layout import SEASON_BY_QUARTER, STAGING_NAMESPACE, STAGING_VIEW
from aerolayer.plans.silver import SILVER_FLIGHTS_SQL, SILVER_NAME, silver_flights
from aerolayer.sources.tables import ensure_namespace, quote
from aerolayer.sources.workspace import Workspace

STAGING_NAME = f"{STAGING_NAMESPACE}.{STAGING_VIEW}"

# The silver columns staging passes through unchanged.
PASSTHROUGH_COLUMNS: tuple[str, ...] = (
    "id_basica", "id_empresa", "nm_empresa", "sg_empresa_iata", "nm_pais",
    "id_aerodromo_origem", "nm_aerodromo_origem", "nm_municipio_origem", "sg_uf_origem", "nm_regiao_origem",
    "id_aerodromo_destino", "nm_aerodromo_destino", "nm_municipio_destino", "sg_uf_destino", "nm_regiao_destino",
    "dt_referencia",
)
REQUIRED_COLUMNS: tuple[str, ...] = ("id_empresa", "id_basica", "dt_referencia")


def season_label(quarter: str = "nr_trimestre_referencia"):
    """Season label of a quarter; NULL for anything other than 1 to 4."""
    return label_by_value(quarter, SEASON_BY_QUARTER)


def stage_flights(silver: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows (26 columns) from silver rows; ``extra`` columns are passed through last."""
    kept = keep_rows_having(silver, REQUIRED_COLUMNS)
    return kept.select(
        *PASSTHROUGH_COLUMNS,
        F.col("nr_ano_referencia").alias("ano"),
        F.col("nr_trimestre_referencia").alias("trimestre"),
        F.col("nr_mes_referencia").alias("mes"),
        zero_if_null("nr_decolagem", "quantidade_voos"),
        F.coalesce(F.bround("nr_passag_pagos", 0).cast("int"), F.lit(0)).alias("passageiros"),
        zero_if_null("kg_carga_paga", "carga_kg"),
        zero_if_null("nr_horas_voadas", "horas_voadas"),
        zero_if_null("km_distancia", "distancia_km"),
        zero_if_null("nr_assentos_ofertados", "assentos_ofertados"),
        season_label().alias("periodo_sazonal"),
        *extra,
    )


def _season_case_sql(quarter: str) -> str:
    whens = " ".join(f"WHEN {quarter} = {q} THEN '{label}'" for q, label in SEASON_BY_QUARTER.items())
    return f"CASE {whens} ELSE NULL END"


def staging_view_sql(silver_table: str) -> str:
    """Spark SQL defining the staging view over a silver table."""
    passthrough = ", ".join(PASSTHROUGH_COLUMNS)
    return f"""
SELECT {passthrough},
  nr_ano_referencia AS ano, nr_trimestre_referencia AS trimestre, nr_mes_referencia AS mes,
  COALESCE(nr_decolagem, 0) AS quantidade_voos,
  COALESCE(CAST(bround(nr_passag_pagos, 0) AS INT), 0) AS passageiros,
  COALESCE(kg_carga_paga, 0) AS carga_kg,
  COALESCE(nr_horas_voadas, 0) AS horas_voadas,
  COALESCE(km_distancia, 0) AS distancia_km,
  COALESCE(nr_assentos_ofertados, 0) AS assentos_ofertados,
  {_season_case_sql('nr_trimestre_referencia')} AS periodo_sazonal
FROM {quote(silver_table)}
WHERE id_empresa IS NOT NULL AND id_basica IS NOT NULL AND dt_referencia IS NOT NULL
"""


def publish_staging_view(spark: SparkSession, ws: Workspace, silver_table: str = SILVER_NAME) -> DataFrame:
    """Publish (or replace) view ``staging.stg_voos`` over the silver table."""
    ensure_namespace(spark, STAGING_NAMESPACE, ws.namespace_location(STAGING_NAMESPACE))
    spark.sql(f"CREATE OR REPLACE VIEW {quote(STAGING_NAME)} AS {staging_view_sql(silver_table)}")
    return spark.table(STAGING_NAME)


def staged_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged rows of the landed table, computed lazily (nothing is written)."""
    return stage_flights(silver_flights(spark, sf_dir))


def stored_flights(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Typed rows written once to the workspace, for jobs that read them several times."""
    folder = Workspace.from_session(spark).path("state", f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_flights_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh silver from the landed table and publish the staging view over it."""
    from aerolayer.plans.processing import cleaned_flights
    from aerolayer.plans.silver import load_silver_full_refresh

    ws = Workspace.from_session(spark)
    load_silver_full_refresh(spark, cleaned_flights(spark, sf_dir), ws)
    return publish_staging_view(spark, ws)


# Reference SQL (DuckDB over ``voos_brutos``): the staged rows.
STAGED_FLIGHTS_SQL = f"""
SELECT
  id_basica, id_empresa, nm_empresa, sg_empresa_iata, nm_pais,
  id_aerodromo_origem, nm_aerodromo_origem, nm_municipio_origem, sg_uf_origem, nm_regiao_origem,
  id_aerodromo_destino, nm_aerodromo_destino, nm_municipio_destino, sg_uf_destino, nm_regiao_destino,
  dt_referencia,
  nr_ano_referencia AS ano, nr_trimestre_referencia AS trimestre, nr_mes_referencia AS mes,
  COALESCE(nr_decolagem, 0) AS quantidade_voos,
  COALESCE(CAST(round_even(nr_passag_pagos, 0) AS INTEGER), 0) AS passageiros,
  COALESCE(kg_carga_paga, 0) AS carga_kg,
  COALESCE(nr_horas_voadas, 0) AS horas_voadas,
  COALESCE(km_distancia, 0) AS distancia_km,
  COALESCE(nr_assentos_ofertados, 0) AS assentos_ofertados,
  {_season_case_sql('nr_trimestre_referencia')} AS periodo_sazonal
FROM ({SILVER_FLIGHTS_SQL}) silver
WHERE id_empresa IS NOT NULL AND id_basica IS NOT NULL AND dt_referencia IS NOT NULL
"""
