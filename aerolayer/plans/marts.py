"""Gold marts: flights per carrier and quarter, and per directed route and year.

Both are single ``groupBy`` aggregations.  Spark combines rows inside each
task before the shuffle, so a carrier holding a large share of all rows
sends only one partial row per task.  Float measures are summed as decimals
and means and the load factor are rounded exactly, halves away from zero,
so results do not depend on how partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolayer.functions.exact import exact_sum, round_half_away_div
from aerolayer.plans.layout import (
    CARRIER_MART_TABLE,
    DESTINATION_COLUMNS,
    GOLD_NAMESPACE,
    ORIGIN_COLUMNS,
    ROUTE_MART_TABLE,
)
from aerolayer.plans.staging import STAGED_FLIGHTS_SQL, staged_flights
from aerolayer.sources.tables import ensure_namespace, ensure_table, swap_table_contents
from aerolayer.sources.workspace import Workspace

CARRIER_KEYS: tuple[str, ...] = (
    "id_empresa", "nm_empresa", "sg_empresa_iata", "nm_pais", "ano", "trimestre", "periodo_sazonal",
)
ROUTE_KEYS: tuple[str, ...] = ORIGIN_COLUMNS + DESTINATION_COLUMNS + ("ano",)

CARRIER_MART_NAME = f"{GOLD_NAMESPACE}.{CARRIER_MART_TABLE}"
ROUTE_MART_NAME = f"{GOLD_NAMESPACE}.{ROUTE_MART_TABLE}"

CARRIER_MART_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in ("id_empresa", "ano", "trimestre") else T.StringType()) for c in CARRIER_KEYS]
    + [
        T.StructField("registros", T.LongType()),
        T.StructField("total_voos", T.LongType()),
        T.StructField("total_passageiros", T.LongType()),
        T.StructField("total_carga_kg", T.DoubleType()),
        T.StructField("total_horas_voadas", T.DoubleType()),
        T.StructField("media_distancia_km", T.DoubleType()),
        T.StructField("total_assentos_ofertados", T.DoubleType()),
        T.StructField("taxa_ocupacao_pct", T.DoubleType()),
    ]
)
ROUTE_MART_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c.startswith("id_") or c == "ano" else T.StringType()) for c in ROUTE_KEYS]
    + [
        T.StructField("registros", T.LongType()),
        T.StructField("total_voos", T.LongType()),
        T.StructField("total_passageiros", T.LongType()),
        T.StructField("distancia_media_km", T.DoubleType()),
        T.StructField("total_carga_kg", T.DoubleType()),
    ]
)


def load_factor_pct(passengers: F.Column, seats: F.Column) -> F.Column:
    """100 x passengers / seats, exact and rounded to 2 places; 0 when seats <= 0."""
    return F.when(seats > 0, round_half_away_div(passengers * F.lit(100), seats, 2)).otherwise(F.lit(0.0))


def carrier_partials(staged: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Decomposable carrier-mart sums per group (and per ``extra_keys``).

    Counts and integer sums are longs; float measures are exact decimal sums.
    Partials of disjoint row sets add up to the partials of their union.
    """
    return staged.groupBy(*CARRIER_KEYS, *extra_keys).agg(
        F.count(F.lit(1)).alias("registros"),
        F.sum("quantidade_voos").cast("long").alias("total_voos"),
        F.sum("passageiros").cast("long").alias("total_passageiros"),
        exact_sum("carga_kg").alias("sum_carga"),
        exact_sum("horas_voadas").alias("sum_horas"),
        exact_sum("distancia_km").alias("sum_distancia"),
        exact_sum("assentos_ofertados").alias("sum_assentos"),
    )


def _as_before(partials: DataFrame, names: tuple[str, ...]) -> list[F.Column]:
    """Added-up columns in the types that they had as partial sums."""
    return [F.col(name).cast(partials.schema[name].dataType).alias(name) for name in names]


def carrier_mart_from_partials(partials: DataFrame, with_sums: bool = False) -> DataFrame:
    """The carrier mart from partial sums of any grouping finer than the mart's.

    ``with_sums`` adds the exact sums that the rows were made from, which may
    take the place of the partial sums later.
    """
    exact = ("sum_carga", "sum_horas", "sum_distancia", "sum_assentos")
    sums = partials.groupBy(*CARRIER_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("registros", "total_voos", "total_passageiros", *exact)],
    )
    return sums.select(
        *CARRIER_KEYS,
        F.col("registros").cast("long").alias("registros"),
        F.col("total_voos").cast("long").alias("total_voos"),
        F.col("total_passageiros").cast("long").alias("total_passageiros"),
        F.col("sum_carga").cast("double").alias("total_carga_kg"),
        F.col("sum_horas").cast("double").alias("total_horas_voadas"),
        round_half_away_div(F.col("sum_distancia"), F.col("registros"), 2).alias("media_distancia_km"),
        F.col("sum_assentos").cast("double").alias("total_assentos_ofertados"),
        load_factor_pct(F.col("total_passageiros"), F.col("sum_assentos")).alias("taxa_ocupacao_pct"),
        *_as_before(partials, exact if with_sums else ()),
    )


def carrier_quarter_mart(staged: DataFrame) -> DataFrame:
    """One row per carrier id, name, codes, country, year, quarter and season."""
    return carrier_mart_from_partials(carrier_partials(staged))


def valid_routes(staged: DataFrame) -> DataFrame:
    """Staged rows whose origin and destination airport ids are both known (non-NULL, not 0)."""
    return staged.where((F.col("id_aerodromo_origem") != 0) & (F.col("id_aerodromo_destino") != 0))


def route_partials(staged: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Decomposable route-mart sums per route-year (and per ``extra_keys``), valid routes only."""
    return valid_routes(staged).groupBy(*ROUTE_KEYS, *extra_keys).agg(
        F.count(F.lit(1)).alias("registros"),
        F.sum("quantidade_voos").cast("long").alias("total_voos"),
        F.sum("passageiros").cast("long").alias("total_passageiros"),
        exact_sum("distancia_km").alias("sum_distancia"),
        exact_sum("carga_kg").alias("sum_carga"),
    )


def route_mart_from_partials(partials: DataFrame, with_sums: bool = False) -> DataFrame:
    """The route mart from partial sums of any grouping finer than the mart's.

    ``with_sums`` adds the exact sums that the rows were made from, which may
    take the place of the partial sums later.
    """
    exact = ("sum_distancia", "sum_carga")
    sums = partials.groupBy(*ROUTE_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("registros", "total_voos", "total_passageiros", *exact)]
    )
    return sums.select(
        *ROUTE_KEYS,
        F.col("registros").cast("long").alias("registros"),
        F.col("total_voos").cast("long").alias("total_voos"),
        F.col("total_passageiros").cast("long").alias("total_passageiros"),
        round_half_away_div(F.col("sum_distancia"), F.col("registros"), 2).alias("distancia_media_km"),
        F.col("sum_carga").cast("double").alias("total_carga_kg"),
        *_as_before(partials, exact if with_sums else ()),
    )


def route_year_mart(staged: DataFrame) -> DataFrame:
    """One row per directed airport pair (five columns per side) and year."""
    return route_mart_from_partials(route_partials(staged))


def publish_mart(spark: SparkSession, ws: Workspace, name: str, schema: T.StructType, rows: DataFrame) -> DataFrame:
    """Replace the contents of gold table ``name`` with ``rows`` in one step."""
    ensure_namespace(spark, GOLD_NAMESPACE, ws.namespace_location(GOLD_NAMESPACE))
    ensure_table(spark, name, schema)
    namespace, table = name.split(".")
    swap_table_contents(spark, name, rows, ws.table_versions(namespace, table))
    return spark.table(name)


def carrier_quarter_mart_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the carrier mart from the landed table and publish it as ``gold.mart_voos_por_empresa``."""
    ws = Workspace.from_session(spark)
    return publish_mart(spark, ws, CARRIER_MART_NAME, CARRIER_MART_SCHEMA, carrier_quarter_mart(staged_flights(spark, sf_dir)))


def route_year_mart_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the route mart from the landed table and publish it as ``gold.mart_voos_por_rota``."""
    ws = Workspace.from_session(spark)
    return publish_mart(spark, ws, ROUTE_MART_NAME, ROUTE_MART_SCHEMA, route_year_mart(staged_flights(spark, sf_dir)))


def _rounded_div_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """DuckDB expression: numerator / denominator rounded half away from zero, exactly.

    Both operands carry at most six decimal places; the denominator is positive.
    """
    n = f"CAST(({numerator}) * {10 ** (6 + places)} AS HUGEINT)"
    d = f"CAST(({denominator}) * 1000000 AS HUGEINT)"
    q = f"((2 * abs({n}) + {d}) // (2 * {d}))"
    return f"(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END) / {10 ** places}.0"


# Reference SQL (DuckDB over ``voos_brutos``): the carrier mart.
CARRIER_QUARTER_MART_SQL = f"""
WITH sums AS (
  SELECT id_empresa, nm_empresa, sg_empresa_iata, nm_pais, ano, trimestre, periodo_sazonal,
    COUNT(*) AS registros,
    CAST(SUM(quantidade_voos) AS BIGINT) AS total_voos,
    CAST(SUM(passageiros) AS BIGINT) AS total_passageiros,
    SUM(CAST(carga_kg AS DECIMAL(24,6))) AS carga,
    SUM(CAST(horas_voadas AS DECIMAL(24,6))) AS horas,
    SUM(CAST(distancia_km AS DECIMAL(24,6))) AS distancia,
    SUM(CAST(assentos_ofertados AS DECIMAL(24,6))) AS assentos
  FROM ({STAGED_FLIGHTS_SQL}) staged
  GROUP BY ALL
)
SELECT id_empresa, nm_empresa, sg_empresa_iata, nm_pais, ano, trimestre, periodo_sazonal,
  registros, total_voos, total_passageiros,
  CAST(carga AS DOUBLE) AS total_carga_kg,
  CAST(horas AS DOUBLE) AS total_horas_voadas,
  {_rounded_div_sql('distancia', 'registros')} AS media_distancia_km,
  CAST(assentos AS DOUBLE) AS total_assentos_ofertados,
  CASE WHEN assentos > 0 THEN {_rounded_div_sql('total_passageiros * 100', 'assentos')} ELSE 0.0 END AS taxa_ocupacao_pct
FROM sums
"""

# Reference SQL (DuckDB over ``voos_brutos``): the route mart.
ROUTE_YEAR_MART_SQL = f"""
WITH sums AS (
  SELECT {', '.join(ROUTE_KEYS)},
    COUNT(*) AS registros,
    CAST(SUM(quantidade_voos) AS BIGINT) AS total_voos,
    CAST(SUM(passageiros) AS BIGINT) AS total_passageiros,
    SUM(CAST(distancia_km AS DECIMAL(24,6))) AS distancia,
    SUM(CAST(carga_kg AS DECIMAL(24,6))) AS carga
  FROM ({STAGED_FLIGHTS_SQL}) staged
  WHERE id_aerodromo_origem <> 0 AND id_aerodromo_destino <> 0
  GROUP BY ALL
)
SELECT {', '.join(ROUTE_KEYS)}, registros, total_voos, total_passageiros,
  {_rounded_div_sql('distancia', 'registros')} AS distancia_media_km,
  CAST(carga AS DOUBLE) AS total_carga_kg
FROM sums
"""
