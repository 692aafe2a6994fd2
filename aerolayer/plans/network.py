"""The network of flown routes: airports ranked as hubs, and competition on each route.

Only routes between two known airports count (``valid_routes``).  Everything
after the first aggregation works on one row per route, not per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.plans.marts import valid_routes
from aerolayer.plans.staging import STAGED_FLIGHTS_SQL, staged_flights

ORIGIN, DESTINATION = "id_aerodromo_origem", "id_aerodromo_destino"
DAMPING = 0.85
#: Passes between two looks at the ranks, and the relative change at which they have settled.
PASSES, SETTLED = 5, 1e-11


def route_weights(staged: DataFrame) -> DataFrame:
    """Departures per directed airport pair, where there are any: ``origem``, ``destino``, ``voos``."""
    flights = valid_routes(staged).groupBy(F.col(ORIGIN).alias("origem"), F.col(DESTINATION).alias("destino"))
    return flights.agg(F.sum("quantidade_voos").alias("voos")).where(F.col("voos") > 0)


def hub_rank(weights: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of each airport, ``importancia``, over links weighted by departures.

    An airport passes its rank on to its destinations in proportion to the
    departures.  What airports without departures hold is spread evenly, like
    the part that the damping takes; both are the same amount for every
    airport.  So it is enough to solve ``x = 1 + damping * inflow(x)`` by
    repetition and to scale the result to a sum of 1.

    Ranks are checkpointed every few passes, scaled so that their sum fits this
    equation, which is what repetition alone reaches last, and compared until no
    airport's rank changes any more.
    """
    totals = weights.groupBy("origem").agg(F.sum("voos").alias("todos"))
    shares = weights.join(totals, "origem").select("origem", "destino", (damping * F.col("voos") / F.col("todos")).alias("parte"))
    links = shares.checkpoint()
    ends = [F.struct(F.col(c).alias("id_aerodromo"), F.lit(part).alias("passa")) for c, part in (("origem", damping), ("destino", 0.0))]
    airports = links.select(F.inline(F.array(*ends))).groupBy("id_aerodromo").agg(F.max("passa").alias("passa")).checkpoint()
    own = airports.select("id_aerodromo", F.lit(1.0).alias("x"))
    ranks = own
    while True:
        passed = ranks
        for _ in range(PASSES):
            inflow = links.join(passed, links["origem"] == passed["id_aerodromo"]).select(
                F.col("destino").alias("id_aerodromo"), (F.col("parte") * F.col("x")).alias("x")
            )
            passed = own.union(inflow).groupBy("id_aerodromo").agg(F.sum("x").alias("x"))
        before = ranks.withColumnRenamed("x", "antes")
        passed = passed.join(before, "id_aerodromo").join(airports, "id_aerodromo").checkpoint()
        count, kept, total = passed.agg(F.count("*"), F.sum(F.col("x") * (1 - F.col("passa"))), F.sum("x")).first()
        if not count:
            return passed.select("id_aerodromo", F.col("x").alias("importancia"))
        scale = count / kept
        change = passed.agg(F.max(F.abs(F.col("x") * scale / F.col("antes") - 1))).first()[0]
        if change < SETTLED:
            return passed.select("id_aerodromo", (F.col("x") / total).alias("importancia"))
        ranks = passed.select("id_aerodromo", (F.col("x") * scale).alias("x"))


def route_competition(staged: DataFrame) -> DataFrame:
    """Per directed airport pair and year: carriers, leader, its share and the concentration.

    A carrier counts when its passengers add up to more than 0; shares are
    percentages of these carriers' passengers, and the concentration is the sum
    of their squares (10,000 for a single carrier).  Ties lead to the smaller id.
    """
    route = [ORIGIN, DESTINATION, "ano"]
    carriers = valid_routes(staged).groupBy(*route, "id_empresa").agg(F.sum("passageiros").alias("p")).where(F.col("p") > 0)
    leader = F.max_by("id_empresa", F.struct("p", -F.col("id_empresa")))
    people = F.col("p").cast("double")
    sums = carriers.groupBy(*route).agg(
        F.count("*").alias("empresas"), leader.alias("id_empresa_lider"), F.max("p").alias("_maior"),
        F.sum("p").alias("_todos"), F.sum(people * people).alias("_quadrados"),
    )
    return sums.select(
        *route, "empresas", "id_empresa_lider",
        (100.0 * F.col("_maior") / F.col("_todos")).alias("participacao_lider_pct"),
        (10_000.0 * F.col("_quadrados") / F.col("_todos") / F.col("_todos")).alias("concentracao"),
    )


def airport_hub_rank_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance of every airport in the landed table's network of routes."""
    return hub_rank(route_weights(staged_flights(spark, sf_dir)))


def route_competition_by_year_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Competition on every route and year of the landed table."""
    return route_competition(staged_flights(spark, sf_dir))


# Reference SQL (DuckDB over ``voos_brutos``): competition per route and year.
ROUTE_COMPETITION_SQL = f"""
WITH carriers AS (
  SELECT {ORIGIN}, {DESTINATION}, ano, id_empresa, SUM(passageiros) AS p
  FROM ({STAGED_FLIGHTS_SQL}) s WHERE {ORIGIN} <> 0 AND {DESTINATION} <> 0
  GROUP BY ALL HAVING SUM(passageiros) > 0
), shares AS (
  SELECT *, 100.0 * p / SUM(p) OVER w AS share, ROW_NUMBER() OVER (w ORDER BY p DESC, id_empresa) AS place
  FROM carriers WINDOW w AS (PARTITION BY {ORIGIN}, {DESTINATION}, ano)
)
SELECT {ORIGIN}, {DESTINATION}, ano, COUNT(*) AS empresas,
  MAX(id_empresa) FILTER (WHERE place = 1) AS id_empresa_lider,
  MAX(share) FILTER (WHERE place = 1) AS participacao_lider_pct,
  SUM(share * share) AS concentracao
FROM shares GROUP BY ALL
"""

# Reference SQL: the hub ranks by 400 repetitions from an even start.
AIRPORT_HUB_RANK_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
  SELECT {ORIGIN} AS o, {DESTINATION} AS d, SUM(quantidade_voos) AS w
  FROM ({STAGED_FLIGHTS_SQL}) s WHERE {ORIGIN} <> 0 AND {DESTINATION} <> 0
  GROUP BY ALL HAVING SUM(quantidade_voos) > 0
), shares AS MATERIALIZED (
  SELECT o, d, w / SUM(w) OVER (PARTITION BY o) AS part FROM links
), airports AS MATERIALIZED (
  SELECT DISTINCT a, (SELECT COUNT(DISTINCT x) FROM (SELECT o AS x FROM links UNION ALL SELECT d FROM links)) AS n
  FROM (SELECT o AS a FROM links UNION ALL SELECT d FROM links)
), ranks(pass, a, r) AS (
  SELECT 0, a, 1.0::DOUBLE / n FROM airports
  UNION ALL
  (WITH flow AS (
     SELECT s.d, SUM(r.r * s.part) AS x FROM ranks r JOIN shares s ON r.a = s.o GROUP BY s.d
   ), lost AS (
     SELECT COALESCE(SUM(r.r), 0) AS x FROM ranks r WHERE r.a NOT IN (SELECT o FROM shares)
   )
   SELECT (SELECT MAX(pass) FROM ranks) + 1, p.a,
     0.15 / p.n + 0.85 * (COALESCE(flow.x, 0) + (SELECT x FROM lost) / p.n)
   FROM airports p LEFT JOIN flow ON flow.d = p.a WHERE (SELECT MAX(pass) FROM ranks) < 400)
)
SELECT a AS id_aerodromo, r AS importancia FROM ranks WHERE pass = 400
"""
