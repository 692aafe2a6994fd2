"""Published yearly carrier totals against those without repeated and superseded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.operators.arrivals import with_arrival
from aerolayer.plans.incremental import LATEST_FLIGHT_VERSIONS_SQL, latest_versions
from aerolayer.plans.processing import cleaned_flights
from aerolayer.plans.silver import SILVER_FLIGHTS_SQL, conform_silver
from aerolayer.plans.staging import STAGED_FLIGHTS_SQL, stage_flights
from aerolayer.sources.files import read_parquet_table


def restated_totals(published: DataFrame, corrected: DataFrame, keys: tuple[str, ...] = ("id_empresa", "ano")) -> DataFrame:
    """Rows and passengers per group in two versions of the staged flights.

    Each version is added up by itself first, so the versions meet as one row
    per group and not per flight.  Groups of the published version only.
    """
    def totals(staged: DataFrame, name: str, other: str) -> DataFrame:
        return staged.groupBy(*keys).agg(
            F.count("*").alias(f"registros_{name}"), F.sum("passageiros").alias(f"passageiros_{name}"),
            F.lit(0).cast("long").alias(f"registros_{other}"), F.lit(0).cast("long").alias(f"passageiros_{other}"),
        )

    both = totals(published, "publicados", "corrigidos").unionByName(totals(corrected, "corrigidos", "publicados"))
    columns = ("registros_publicados", "registros_corrigidos", "passageiros_publicados", "passageiros_corrigidos")
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns]).where("registros_publicados > 0")


def restated_carrier_totals_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far repeated and corrected lines inflate the landed table's yearly carrier totals."""
    lines = with_arrival(cleaned_flights(spark, sf_dir), read_parquet_table(spark, sf_dir, "arquivos_recebidos"))
    return restated_totals(stage_flights(conform_silver(lines)), stage_flights(latest_versions(lines)))


def _totals_sql(rows: str) -> str:
    return f"SELECT id_empresa, ano, COUNT(*) AS n, SUM(passageiros) AS p FROM ({rows}) s GROUP BY ALL"


# Reference SQL (DuckDB over ``voos_brutos`` and ``arquivos_recebidos``).
RESTATED_CARRIER_TOTALS_SQL = f"""
SELECT a.id_empresa, a.ano, a.n AS registros_publicados, COALESCE(b.n, 0) AS registros_corrigidos,
  CAST(a.p AS BIGINT) AS passageiros_publicados, CAST(COALESCE(b.p, 0) AS BIGINT) AS passageiros_corrigidos
FROM ({_totals_sql(STAGED_FLIGHTS_SQL)}) a
LEFT JOIN ({_totals_sql(STAGED_FLIGHTS_SQL.replace(SILVER_FLIGHTS_SQL, LATEST_FLIGHT_VERSIONS_SQL))}) b
  ON a.id_empresa = b.id_empresa AND a.ano IS NOT DISTINCT FROM b.ano
"""
