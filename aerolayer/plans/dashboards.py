"""Dashboard questions answered from the gold marts.

The marts are already small (one row per carrier-quarter or route-year), so
these are cheap re-aggregations.  The top-10 carrier list of the cargo
question is bounded by construction and is broadcast for the semi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.functions.exact import as_exact_decimal
from aerolayer.operators.ranking import top_k
from aerolayer.plans.marts import CARRIER_QUARTER_MART_SQL, ROUTE_YEAR_MART_SQL, carrier_quarter_mart, route_year_mart
from aerolayer.plans.staging import staged_flights, stored_flights


def top_carriers_by_distance(carrier_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carrier names with the longest mean distance, each carrier-quarter
    mean weighted by its record count (not rounded)."""
    weighted = carrier_mart.groupBy("nm_empresa").agg(
        (F.sum(as_exact_decimal("media_distancia_km") * F.col("registros")) / F.sum("registros"))
        .cast("double")
        .alias("media_distancia_km")
    )
    return top_k(weighted, "media_distancia_km", "nm_empresa", k)


def top_destination_cities(route_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` destination cities with the most passengers on valid routes."""
    totals = route_mart.groupBy("nm_municipio_destino").agg(
        F.sum("total_passageiros").cast("long").alias("total_passageiros")
    )
    return top_k(totals, "total_passageiros", "nm_municipio_destino", k)


def top_carrier_cargo_by_year(carrier_mart: DataFrame, k: int = 10) -> DataFrame:
    """Yearly cargo of the ``k`` carrier names with the most cargo overall."""
    cargo = as_exact_decimal("total_carga_kg")
    overall = carrier_mart.groupBy("nm_empresa").agg(F.sum(cargo).alias("_total"))
    leaders = top_k(overall, "_total", "nm_empresa", k).select(F.col("nm_empresa").alias("_name"))
    kept = carrier_mart.join(F.broadcast(leaders), carrier_mart["nm_empresa"].eqNullSafe(leaders["_name"]), "left_semi")
    return kept.groupBy("nm_empresa", "ano").agg(F.sum(cargo).cast("double").alias("total_carga_kg"))


def top_carriers_by_distance_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 carrier names with the longest weighted mean distance, over the landed table."""
    return top_carriers_by_distance(carrier_quarter_mart(staged_flights(spark, sf_dir)))


def top_destination_cities_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 destination cities with the most passengers on valid routes, over the landed table."""
    return top_destination_cities(route_year_mart(staged_flights(spark, sf_dir)))


def top_carrier_cargo_by_year_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly cargo of the 10 carrier names with the most cargo, over the landed table."""
    mart = carrier_quarter_mart(staged_flights(spark, sf_dir))
    return top_carrier_cargo_by_year(stored_flights(spark, mart, "carrier-mart"))


# Reference SQL (DuckDB over ``voos_brutos``) for the dashboard questions.
TOP_CARRIERS_BY_DISTANCE_SQL = f"""
SELECT nm_empresa,
  CAST(SUM(CAST(media_distancia_km AS DECIMAL(24,6)) * registros) AS DOUBLE) / CAST(SUM(registros) AS DOUBLE) AS media_distancia_km
FROM ({CARRIER_QUARTER_MART_SQL}) m
GROUP BY nm_empresa ORDER BY media_distancia_km DESC, nm_empresa ASC NULLS LAST LIMIT 10
"""

TOP_DESTINATION_CITIES_SQL = f"""
SELECT nm_municipio_destino, CAST(SUM(total_passageiros) AS BIGINT) AS total_passageiros
FROM ({ROUTE_YEAR_MART_SQL}) m
GROUP BY nm_municipio_destino ORDER BY total_passageiros DESC, nm_municipio_destino ASC NULLS LAST LIMIT 10
"""

TOP_CARRIER_CARGO_BY_YEAR_SQL = f"""
WITH mart AS ({CARRIER_QUARTER_MART_SQL}),
leaders AS (
  SELECT nm_empresa FROM mart GROUP BY nm_empresa
  ORDER BY SUM(CAST(total_carga_kg AS DECIMAL(24,6))) DESC, nm_empresa ASC NULLS LAST LIMIT 10
)
SELECT m.nm_empresa, m.ano, CAST(SUM(CAST(m.total_carga_kg AS DECIMAL(24,6))) AS DOUBLE) AS total_carga_kg
FROM mart m WHERE m.nm_empresa IN (SELECT nm_empresa FROM leaders WHERE nm_empresa IS NOT NULL)
   OR (m.nm_empresa IS NULL AND EXISTS (SELECT 1 FROM leaders WHERE nm_empresa IS NULL))
GROUP BY m.nm_empresa, m.ano
"""
