"""Chart datasets over the cleaned flight rows.

Each is a small aggregate that counts records (not departures); rows with a
bad or missing date are included.  The top-10 lists break ties on the value
itself, ascending with NULL last, so they are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.functions.parsing import joined_label, lenient_int
from aerolayer.operators.ranking import count_rows, top_k, top_k_by_count
from aerolayer.plans.processing import CLEANED_FLIGHTS_SQL, cleaned_flights


def flights_per_month(cleaned: DataFrame) -> DataFrame:
    """Records per month number across all years, month ascending with NULL first."""
    return count_rows(cleaned, "nr_mes_referencia").orderBy(F.asc_nulls_first("nr_mes_referencia"))


def flights_per_year(cleaned: DataFrame) -> DataFrame:
    """Records per reference year; year text that is not an integer is the NULL group."""
    years = cleaned.select(lenient_int("nr_ano_referencia").alias("nr_ano_referencia"))
    return count_rows(years, "nr_ano_referencia").orderBy(F.asc_nulls_first("nr_ano_referencia"))


def top_carriers(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carrier names with the most records, names exactly as written."""
    return top_k_by_count(cleaned, "nm_empresa", k)


def top_countries(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carrier countries with the most records."""
    return top_k_by_count(cleaned, "nm_pais", k)


def route_labels(cleaned: DataFrame) -> DataFrame:
    """``rota`` = origin city -> destination city; NULL when either city is NULL."""
    return cleaned.select(joined_label("nm_municipio_origem", "nm_municipio_destino").alias("rota"))


def top_routes(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent directed city pairs."""
    return top_k_by_count(route_labels(cleaned), "rota", k)


CHARTS = {
    "flights_per_month": flights_per_month,
    "flights_per_year": flights_per_year,
    "top_carriers": top_carriers,
    "top_countries": top_countries,
    "top_routes": top_routes,
}


def chart_counts(cleaned: DataFrame) -> DataFrame:
    """Record counts for all five charts in one pass over the cleaned rows.

    One grouping set per chart key; ``grouping(key) == 0`` marks the rows of
    that key's chart.  Spark expands each row once per set and combines the
    counts inside each task, so only partial counts are shuffled.
    """
    keys = cleaned.select(
        F.col("nr_mes_referencia"),
        lenient_int("nr_ano_referencia").alias("nr_ano_referencia"),
        "nm_empresa",
        "nm_pais",
        joined_label("nm_municipio_origem", "nm_municipio_destino").alias("rota"),
    )
    names = keys.columns
    return keys.groupingSets([[c] for c in names], *names).agg(
        F.count(F.lit(1)).alias("len"), *[F.grouping(c).alias(f"_g_{c}") for c in names]
    )


def charts_from_counts(counts: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The five chart datasets from ``chart_counts``."""
    def of(key: str) -> DataFrame:
        return counts.where(F.col(f"_g_{key}") == 0).select(key, "len")

    return {
        "flights_per_month": of("nr_mes_referencia").orderBy(F.asc_nulls_first("nr_mes_referencia")),
        "flights_per_year": of("nr_ano_referencia").orderBy(F.asc_nulls_first("nr_ano_referencia")),
        "top_carriers": top_k(of("nm_empresa"), "len", "nm_empresa", k),
        "top_countries": top_k(of("nm_pais"), "len", "nm_pais", k),
        "top_routes": top_k(of("rota"), "len", "rota", k),
    }


def write_all(cleaned: DataFrame, folder: str) -> None:
    """Write the five chart datasets as small Parquet folders under ``folder``.

    The cleaned rows are scanned once; the small grouped counts are
    checkpointed and each chart is cut from them.
    """
    counts = chart_counts(cleaned).checkpoint(eager=True)
    for name, chart in charts_from_counts(counts).items():
        chart.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _cleaned(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaned_flights(spark, sf_dir)


def flights_per_month_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chart data over the landed table: records per month number."""
    return flights_per_month(_cleaned(spark, sf_dir))


def flights_per_year_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chart data over the landed table: records per reference year."""
    return flights_per_year(_cleaned(spark, sf_dir))


def top_carriers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chart data over the landed table: the 10 busiest carrier names."""
    return top_carriers(_cleaned(spark, sf_dir))


def top_countries_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chart data over the landed table: the 10 busiest carrier countries."""
    return top_countries(_cleaned(spark, sf_dir))


def top_routes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chart data over the landed table: the 10 most frequent city pairs."""
    return top_routes(_cleaned(spark, sf_dir))


# Reference SQL (DuckDB over ``voos_brutos``) for each chart dataset.
FLIGHTS_PER_MONTH_SQL = f"""
SELECT nr_mes_referencia, COUNT(*) AS len FROM ({CLEANED_FLIGHTS_SQL}) c
GROUP BY nr_mes_referencia ORDER BY nr_mes_referencia NULLS FIRST
"""
FLIGHTS_PER_YEAR_SQL = f"""
SELECT TRY_CAST(nr_ano_referencia AS INTEGER) AS nr_ano_referencia, COUNT(*) AS len FROM ({CLEANED_FLIGHTS_SQL}) c
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
TOP_CARRIERS_SQL = f"""
SELECT nm_empresa, COUNT(*) AS len FROM ({CLEANED_FLIGHTS_SQL}) c
GROUP BY nm_empresa ORDER BY len DESC, nm_empresa ASC NULLS LAST LIMIT 10
"""
TOP_COUNTRIES_SQL = f"""
SELECT nm_pais, COUNT(*) AS len FROM ({CLEANED_FLIGHTS_SQL}) c
GROUP BY nm_pais ORDER BY len DESC, nm_pais ASC NULLS LAST LIMIT 10
"""
TOP_ROUTES_SQL = f"""
SELECT nm_municipio_origem || ' -> ' || nm_municipio_destino AS rota, COUNT(*) AS len FROM ({CLEANED_FLIGHTS_SQL}) c
GROUP BY 1 ORDER BY len DESC, rota ASC NULLS LAST LIMIT 10
"""
