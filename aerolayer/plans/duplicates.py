"""Duplicate flight ids: exact repeats among staged rows and an at-scale estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.functions.parsing import joined_label, lenient_int
from aerolayer.operators.ranking import top_k
from aerolayer.plans.processing import CLEANED_FLIGHTS_SQL, cleaned_flights
from aerolayer.plans.staging import STAGED_FLIGHTS_SQL, staged_flights

# Relative standard error of the distinct-id estimate; 0.5% keeps results
# within 2% (four standard errors).
DISTINCT_RSD = 0.005
# City pairs that the route sketch tracks; counts are exact while no more occur.
ROUTES_TRACKED = 10_000


def check_unique_flight_id(staged: DataFrame) -> DataFrame:
    """Ids held by two or more staged rows: rows (``registros``) and distinct rows (``versoes``).

    Identical rows are first collapsed with their multiplicity (NULL equals
    NULL in grouping), then counted per id; both steps combine rows inside
    each task before shuffling.
    """
    versions = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("id_basica").agg(
        F.sum("_n").cast("long").alias("registros"), F.count(F.lit(1)).alias("versoes")
    )
    return per_id.where(F.col("registros") > 1)


def approx_distinct_flights_per_year(cleaned: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per reference year: exact records and estimated distinct non-NULL flight ids."""
    years = cleaned.select(lenient_int("nr_ano_referencia").alias("ano"), "id_basica")
    return years.groupBy("ano").agg(
        F.count(F.lit(1)).alias("registros"),
        F.approx_count_distinct("id_basica", rsd).cast("long").alias("voos_distintos"),
    )


def approx_top_routes(cleaned: DataFrame, k: int = 10, tracked: int = ROUTES_TRACKED) -> DataFrame:
    """Estimated top ``k`` directed city pairs, from a sketch that tracks so many at most."""
    routes = cleaned.select(joined_label("nm_municipio_origem", "nm_municipio_destino").alias("rota"))
    found = routes.select(F.explode(F.expr(f"approx_top_k(rota, {k}, {tracked})")).alias("found"))
    estimates = found.select(F.col("found.item").alias("rota"), F.col("found.count").alias("len"))
    return top_k(estimates, "len", "rota", k)


def check_unique_flight_id_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flight ids held by more than one staged row."""
    return check_unique_flight_id(staged_flights(spark, sf_dir))


def approx_distinct_flights_per_year_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records and estimated distinct flight ids per year."""
    return approx_distinct_flights_per_year(cleaned_flights(spark, sf_dir))


def approx_top_routes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated 10 most frequent directed city pairs."""
    return approx_top_routes(cleaned_flights(spark, sf_dir))


# Reference SQL (DuckDB over ``voos_brutos``): exact repeats of flight ids.
DUPLICATE_FLIGHT_IDS_SQL = f"""
WITH versions AS (SELECT *, COUNT(*) AS n FROM ({STAGED_FLIGHTS_SQL}) s GROUP BY ALL)
SELECT id_basica, CAST(SUM(n) AS BIGINT) AS registros, COUNT(*) AS versoes
FROM versions GROUP BY id_basica HAVING SUM(n) > 1
"""

# Exact counts the estimates are tested against (not an exact expected output).
EXACT_DISTINCT_FLIGHTS_PER_YEAR_SQL = f"""
SELECT TRY_CAST(nr_ano_referencia AS INTEGER) AS ano, COUNT(*) AS registros, COUNT(DISTINCT id_basica) AS voos_distintos
FROM ({CLEANED_FLIGHTS_SQL}) c GROUP BY 1
"""
EXACT_ROUTE_COUNTS_SQL = f"""
SELECT nm_municipio_origem || ' -> ' || nm_municipio_destino AS rota, COUNT(*) AS len
FROM ({CLEANED_FLIGHTS_SQL}) c GROUP BY 1
"""
