"""Monthly history: when each route was served, and how each carrier's traffic develops.

A row's month is that of its flight date.  Both jobs shuffle one partial row per
key and month, so their windows run over the calendar of one route or carrier
and not over its flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolayer.plans.marts import valid_routes
from aerolayer.plans.staging import STAGED_FLIGHTS_SQL, staged_flights

ROUTE = ("id_aerodromo_origem", "id_aerodromo_destino")


def _months_apart(later, earlier):
    """Whole months between two first days of a month."""
    return F.months_between(later, earlier).cast("long")


def route_service_periods(staged: DataFrame) -> DataFrame:
    """Unbroken periods of monthly service of each directed airport pair.

    A route is served in a month whose departures add up to more than 0.
    ``meses_sem_voos`` counts the months since the route's previous period and
    is NULL for its first.
    """
    month = F.trunc("dt_referencia", "month").alias("mes")
    served = valid_routes(staged).groupBy(*ROUTE, month).agg(
        F.sum("quantidade_voos").alias("voos"), F.sum("passageiros").alias("passageiros")
    ).where("voos > 0")
    in_order = Window.partitionBy(*ROUTE).orderBy("mes")
    # Within a period the month and its place in the route's history grow together.
    began = F.add_months("mes", -F.row_number().over(in_order))
    periods = served.withColumn("_periodo", began).groupBy(*ROUTE, "_periodo").agg(
        F.min("mes").alias("mes_inicio"), F.max("mes").alias("mes_fim"), F.count("*").alias("meses"),
        F.sum("voos").alias("total_voos"), F.sum("passageiros").alias("total_passageiros"),
    )
    previous = F.lag("mes_fim").over(Window.partitionBy(*ROUTE).orderBy("mes_inicio"))
    return periods.withColumn("meses_sem_voos", _months_apart(F.col("mes_inicio"), previous) - 1).drop("_periodo")


def carrier_traffic_trend(staged: DataFrame) -> DataFrame:
    """Passengers of each carrier id and month, with the twelve-month total and the change in a year.

    Months without flights between a carrier's first and last are included with
    0 passengers.  The change is a percentage, and NULL where the month a year
    earlier is missing or had no passengers.
    """
    sums = staged.groupBy("id_empresa", F.trunc("dt_referencia", "month").alias("mes")).agg(
        F.sum("passageiros").alias("soma")
    )
    carrier = Window.partitionBy("id_empresa")
    following = F.lead("mes").over(carrier.orderBy("mes"))
    until = F.coalesce(F.add_months(following, -1), "mes")
    months = sums.withColumn("ate", until).select(
        "id_empresa", F.explode(F.sequence("mes", "ate", F.expr("INTERVAL 1 MONTH"))).alias("mes_inicio"),
        F.when(F.col("mes_inicio") == F.col("mes"), F.col("soma")).otherwise(0).alias("passageiros"),
    )
    in_order = carrier.orderBy("mes_inicio")
    year = F.sum("passageiros").over(in_order.rowsBetween(-11, 0))
    before = F.col("passageiros_ano_anterior")
    return months.withColumns({
        "passageiros_12m": F.when(F.row_number().over(in_order) >= 12, year),
        "passageiros_ano_anterior": F.lag("passageiros", 12).over(in_order),
    }).withColumn("variacao_pct", F.when(before > 0, 100.0 * (F.col("passageiros") - before) / before))


def route_service_periods_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Periods of service of every route of the landed table."""
    return route_service_periods(staged_flights(spark, sf_dir))


def carrier_traffic_trend_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly traffic of every carrier of the landed table."""
    return carrier_traffic_trend(staged_flights(spark, sf_dir))


# Reference SQL (DuckDB over ``voos_brutos``): a month starts a period when the month before it is not served.
ROUTE_SERVICE_PERIODS_SQL = f"""
WITH served AS (
  SELECT {', '.join(ROUTE)}, CAST(date_trunc('month', dt_referencia) AS DATE) AS m,
    SUM(quantidade_voos) AS v, SUM(passageiros) AS p
  FROM ({STAGED_FLIGHTS_SQL}) s WHERE id_aerodromo_origem <> 0 AND id_aerodromo_destino <> 0
  GROUP BY ALL HAVING SUM(quantidade_voos) > 0
), gaps AS (
  SELECT *, date_diff('month', LAG(m) OVER w, m) - 1 AS gap FROM served WINDOW w AS (PARTITION BY {', '.join(ROUTE)} ORDER BY m)
), numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE gap IS NULL OR gap > 0) OVER (PARTITION BY {', '.join(ROUTE)} ORDER BY m) AS k FROM gaps
)
SELECT {', '.join(ROUTE)}, MIN(m) AS mes_inicio, MAX(m) AS mes_fim, COUNT(*) AS meses,
  CAST(SUM(v) AS BIGINT) AS total_voos, CAST(SUM(p) AS BIGINT) AS total_passageiros, arg_min(gap, m) FILTER (WHERE gap > 0) AS meses_sem_voos
FROM numbered GROUP BY {', '.join(ROUTE)}, k
"""

# Reference SQL: every month of a carrier looks up its own past.
CARRIER_TRAFFIC_TREND_SQL = f"""
WITH sums AS MATERIALIZED (
  SELECT id_empresa, CAST(date_trunc('month', dt_referencia) AS DATE) AS m, SUM(passageiros) AS p
  FROM ({STAGED_FLIGHTS_SQL}) s GROUP BY ALL
), spans AS (SELECT id_empresa, MIN(m) AS a, MAX(m) AS b FROM sums GROUP BY id_empresa
), months AS MATERIALIZED (
  SELECT c.id_empresa, c.m, c.a, CAST(COALESCE(s.p, 0) AS BIGINT) AS p
  FROM (SELECT id_empresa, a, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS m FROM spans) c
  LEFT JOIN sums s ON s.id_empresa = c.id_empresa AND s.m = c.m
)
SELECT t.id_empresa, t.m AS mes_inicio, t.p AS passageiros,
  CASE WHEN t.m >= t.a + INTERVAL 11 MONTH THEN (
    SELECT CAST(SUM(o.p) AS BIGINT) FROM months o
    WHERE o.id_empresa = t.id_empresa AND o.m <= t.m AND o.m > t.m - INTERVAL 12 MONTH) END AS passageiros_12m,
  y.p AS passageiros_ano_anterior,
  CASE WHEN y.p > 0 THEN 100.0::DOUBLE * (t.p - y.p) / y.p END AS variacao_pct
FROM months t LEFT JOIN months y ON y.id_empresa = t.id_empresa AND y.m = t.m - INTERVAL 12 MONTH
"""
