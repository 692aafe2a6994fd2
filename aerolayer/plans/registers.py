"""Staged ids that the airport and carrier registers do not know.

Staged rows are counted per id first; only those per-id counts meet the
register in an anti-join, so the join size is bounded by the number of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.operators.latest import latest_value
from aerolayer.plans.silver import silver_flights
from aerolayer.plans.staging import STAGED_FLIGHTS_SQL, stage_flights, staged_flights
from aerolayer.plans.star import DIM_AIRPORT_SQL, airport_appearances
from aerolayer.sources.files import read_parquet_table


def orphan_airport_ids(staged: DataFrame, airports: DataFrame) -> DataFrame:
    """(lado, id_aerodromo, registros) for non-NULL, non-zero ids absent from the register."""
    sides = F.array(
        F.struct(F.lit("origem").alias("lado"), F.col("id_aerodromo_origem").alias("id_aerodromo")),
        F.struct(F.lit("destino").alias("lado"), F.col("id_aerodromo_destino").alias("id_aerodromo")),
    )
    used = staged.select(F.inline(sides)).where(F.col("id_aerodromo").isNotNull() & (F.col("id_aerodromo") != 0))
    counts = used.groupBy("lado", "id_aerodromo").agg(F.count(F.lit(1)).alias("registros"))
    known = airports.select(F.col("id_aerodromo").cast("bigint").alias("_known")).where(F.col("_known").isNotNull())
    return counts.join(known, counts["id_aerodromo"].cast("bigint") == known["_known"], "left_anti")


def orphan_carrier_ids(staged: DataFrame, carriers: DataFrame) -> DataFrame:
    """(id_empresa, registros) for staged carrier ids in no row of the register."""
    counts = staged.groupBy("id_empresa").agg(F.count(F.lit(1)).alias("registros"))
    known = carriers.select(F.col("id_empresa").cast("bigint").alias("_known")).where(F.col("_known").isNotNull())
    return counts.join(known, counts["id_empresa"].cast("bigint") == known["_known"], "left_anti")


def registered_airports(staged: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per airport id seen in staged rows, described by the register.

    Region and date are those of its latest appearance on either side; the
    region is the latest that is not NULL.  An id that the register lacks has no
    name, place or coordinates, whatever its flights say.
    """
    seen = airport_appearances(staged).where(F.col("aeroporto_id").isNotNull()).groupBy("aeroporto_id").agg(
        latest_value("regiao", ["dt_referencia", "id_basica"]).alias("regiao"),
        F.max("dt_referencia").alias("dt_ultima_aparicao"),
    )
    described = ["nm_aerodromo", "nm_municipio", "sg_uf", "nr_latitude", "nr_longitude"]
    known = airports.select(F.col("id_aerodromo").cast("bigint").alias("_known"), *described)
    return seen.join(known, F.col("aeroporto_id").cast("bigint") == F.col("_known"), "left").drop("_known")


def dim_airport_register_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Airports of the landed table's flights as the airport register describes them."""
    return registered_airports(staged_flights(spark, sf_dir), read_parquet_table(spark, sf_dir, "aerodromos"))


def orphan_airport_ids_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged airport ids missing from the airport register."""
    return orphan_airport_ids(staged_flights(spark, sf_dir), read_parquet_table(spark, sf_dir, "aerodromos"))


def orphan_carrier_ids_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged carrier ids missing from the carrier register."""
    return orphan_carrier_ids(staged_flights(spark, sf_dir), read_parquet_table(spark, sf_dir, "empresas_aereas"))


# Reference SQL (DuckDB over the landed tables).
ORPHAN_AIRPORT_IDS_SQL = f"""
WITH staged AS ({STAGED_FLIGHTS_SQL}),
used AS (
  SELECT 'origem' AS lado, id_aerodromo_origem AS id_aerodromo FROM staged
  UNION ALL SELECT 'destino', id_aerodromo_destino FROM staged
)
SELECT lado, id_aerodromo, COUNT(*) AS registros FROM used
WHERE id_aerodromo IS NOT NULL AND id_aerodromo <> 0
  AND id_aerodromo NOT IN (SELECT id_aerodromo FROM aerodromos WHERE id_aerodromo IS NOT NULL)
GROUP BY lado, id_aerodromo
"""

ORPHAN_CARRIER_IDS_SQL = f"""
SELECT id_empresa, COUNT(*) AS registros FROM ({STAGED_FLIGHTS_SQL}) s
WHERE id_empresa NOT IN (SELECT id_empresa FROM empresas_aereas WHERE id_empresa IS NOT NULL)
GROUP BY id_empresa
"""


def carrier_name_mismatches(staged: DataFrame, carriers: DataFrame) -> DataFrame:
    """Staged carrier names that differ from the register's name valid on the flight date.

    One row per (id_empresa, nm_empresa, nome_registro, motivo) with the staged
    row count: ``grafia`` when only case or surrounding spaces differ,
    ``nome_diferente`` when the names differ otherwise, ``fora_de_vigencia``
    when the register knows the carrier but no name period covers the date.
    Carriers missing from the register are left to ``orphan_carrier_ids``.

    Staged rows are first counted per (carrier, name, date); only those counts
    meet the register in the range join, and name periods never overlap, so
    each count matches at most one period.
    """
    used = staged.groupBy("id_empresa", "nm_empresa", "dt_referencia").agg(F.count(F.lit(1)).alias("registros"))
    periods = carriers.select(
        F.col("id_empresa").cast("bigint").alias("_id"),
        F.col("nm_empresa").alias("nome_registro"),
        F.col("dt_inicio_vigencia").alias("_inicio"),
        F.col("dt_fim_vigencia").alias("_fim"),
    )
    valid_on_date = (
        (used["id_empresa"].cast("bigint") == periods["_id"])
        & (used["dt_referencia"] >= periods["_inicio"])
        & (periods["_fim"].isNull() | (used["dt_referencia"] <= periods["_fim"]))
    )
    known = carriers.select(F.col("id_empresa").cast("bigint").alias("_known")).distinct()
    matched = (
        used.join(known, used["id_empresa"].cast("bigint") == known["_known"], "left_semi")
        .join(periods, valid_on_date, "left")
    )
    def norm(c):
        return F.upper(F.trim(c))

    reason = (
        F.when(F.col("nome_registro").isNull(), F.lit("fora_de_vigencia"))
        .when(F.col("nm_empresa").eqNullSafe(F.col("nome_registro")), F.lit(None))
        .when(norm(F.col("nm_empresa")) == norm(F.col("nome_registro")), F.lit("grafia"))
        .otherwise(F.lit("nome_diferente"))
    )
    flagged = matched.withColumn("motivo", reason).where(F.col("motivo").isNotNull())
    return flagged.groupBy("id_empresa", "nm_empresa", "nome_registro", "motivo").agg(
        F.sum("registros").cast("long").alias("registros")
    )


def carrier_name_mismatches_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged carrier names against the register's valid names."""
    return carrier_name_mismatches(staged_flights(spark, sf_dir), read_parquet_table(spark, sf_dir, "empresas_aereas"))


# Reference SQL (DuckDB over the landed tables).
CARRIER_NAME_MISMATCHES_SQL = f"""
WITH used AS (
  SELECT id_empresa, nm_empresa, dt_referencia, COUNT(*) AS registros FROM ({STAGED_FLIGHTS_SQL}) s GROUP BY ALL
), matched AS (
  SELECT u.*, e.nm_empresa AS nome_registro FROM used u
  LEFT JOIN empresas_aereas e ON u.id_empresa = e.id_empresa AND u.dt_referencia >= e.dt_inicio_vigencia
    AND (e.dt_fim_vigencia IS NULL OR u.dt_referencia <= e.dt_fim_vigencia)
  WHERE u.id_empresa IN (SELECT id_empresa FROM empresas_aereas)
), flagged AS (
  SELECT *, CASE WHEN nome_registro IS NULL THEN 'fora_de_vigencia'
                 WHEN nm_empresa IS NOT DISTINCT FROM nome_registro THEN NULL
                 WHEN upper(trim(nm_empresa)) = upper(trim(nome_registro)) THEN 'grafia'
                 ELSE 'nome_diferente' END AS motivo
  FROM matched
)
SELECT id_empresa, nm_empresa, nome_registro, motivo, CAST(SUM(registros) AS BIGINT) AS registros
FROM flagged WHERE motivo IS NOT NULL GROUP BY ALL
"""


# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088
# Relative gap between reported and great-circle distance above which a route is listed.
DISTANCE_TOLERANCE = 0.25


def great_circle_km(lat1: F.Column, lon1: F.Column, lat2: F.Column, lon2: F.Column) -> F.Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def route_distance_outliers(staged: DataFrame, airports: DataFrame, tolerance: float = DISTANCE_TOLERANCE) -> DataFrame:
    """Directed airport pairs whose mean reported distance is far from the great-circle distance.

    ``staged`` also holds ``km_distancia``, which is NULL where no distance was
    reported; such rows count as records but not towards the mean.

    Staged rows on known routes (both ids non-zero) are first reduced to one
    row per pair with an exact decimal distance sum; only those pairs meet
    the airport register (twice, once per side).  Pairs whose airports lack
    coordinates are skipped.  Output: the pair, ``registros``, the mean
    reported distance (rounded, halves away from zero), the great-circle
    distance and the relative gap in percent (both rounded to 2 places).
    """
    from aerolayer.functions.exact import exact_sum, round_half_away_div
    from aerolayer.plans.marts import valid_routes

    pairs = valid_routes(staged).groupBy("id_aerodromo_origem", "id_aerodromo_destino").agg(
        F.count(F.lit(1)).alias("registros"), exact_sum("km_distancia").alias("_soma"), F.count("km_distancia").alias("_com_distancia")
    )
    located = airports.where(F.col("nr_latitude").isNotNull() & F.col("nr_longitude").isNotNull())
    origin = located.select(F.col("id_aerodromo").alias("_o"), F.col("nr_latitude").alias("_lat_o"), F.col("nr_longitude").alias("_lon_o"))
    dest = located.select(F.col("id_aerodromo").alias("_d"), F.col("nr_latitude").alias("_lat_d"), F.col("nr_longitude").alias("_lon_d"))
    joined = (
        pairs.join(origin, pairs["id_aerodromo_origem"].cast("bigint") == origin["_o"])
        .join(dest, pairs["id_aerodromo_destino"].cast("bigint") == dest["_d"])
        .withColumn("_geo", great_circle_km(F.col("_lat_o"), F.col("_lon_o"), F.col("_lat_d"), F.col("_lon_d")))
        .withColumn("_mean", F.try_divide(F.col("_soma").cast("double"), "_com_distancia"))
    )
    gap = (F.col("_mean") - F.col("_geo")) / F.col("_geo")
    flagged = joined.where((F.col("_geo") > 0) & (F.abs(gap) > F.lit(tolerance)))
    return flagged.select(
        "id_aerodromo_origem",
        "id_aerodromo_destino",
        "registros",
        round_half_away_div(F.col("_soma"), F.col("_com_distancia"), 2).alias("media_distancia_km"),
        F.round(F.col("_geo"), 2).alias("distancia_geodesica_km"),
        F.round(gap * 100, 2).alias("desvio_pct"),
    )


def route_distance_outliers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Routes whose reported distance is far from the great-circle distance."""
    staged = stage_flights(silver_flights(spark, sf_dir), ("km_distancia",))
    return route_distance_outliers(staged, read_parquet_table(spark, sf_dir, "aerodromos"))

# Reference SQL: airports with their latest region and appearance, and the register's description.
REGISTERED_AIRPORTS_SQL = f"""
SELECT d.aeroporto_id, d.regiao, s.dt_ultima_aparicao, r.nm_aerodromo, r.nm_municipio, r.sg_uf, r.nr_latitude, r.nr_longitude
FROM ({DIM_AIRPORT_SQL}) d JOIN (
  SELECT id, MAX(dt_referencia) AS dt_ultima_aparicao FROM (
    SELECT dt_referencia, unnest([id_aerodromo_origem, id_aerodromo_destino]) AS id FROM ({STAGED_FLIGHTS_SQL}) f
  ) GROUP BY id
) s ON s.id = d.aeroporto_id LEFT JOIN aerodromos r ON r.id_aerodromo = d.aeroporto_id
"""
