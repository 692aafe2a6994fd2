"""Scheduled load: newly delivered files into the tables that people read.

A stream that stops once nothing is left reads the delivery folder, so Spark's
own checkpoint is the record of loaded files.  Each batch of new files becomes
one numbered load: its silver rows, the partial sums of both marts and its
profile, each in a folder of that number.  A batch that was stopped is given
the same files and the same number again, and overwrites its own folders; no
line is lost or counted twice.

``silver.anac_voos`` shows the files of all loads.  The marts are derived from
the partial sums, so flights loaded before are not read again.  Then the 31
checks run, and the dashboards are replaced only if all of them pass.  The last
step notes the load as published; a run that was stopped before it goes on from
there, and a run without new files changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerolayer.functions.exact import exact_sum
from aerolayer.operators.profiling import append_history, numeric_columns, observed_profile, profile_exprs
from aerolayer.plans.checks import Layers
from aerolayer.plans.end_to_end import SUMMARY_NAME, publish_dashboards, run_checks
from aerolayer.plans.layout import SILVER_SCHEMA
from aerolayer.plans.marts import (
    CARRIER_MART_NAME,
    CARRIER_MART_SCHEMA,
    ROUTE_MART_NAME,
    ROUTE_MART_SCHEMA,
    carrier_mart_from_partials,
    carrier_partials,
    publish_mart,
    route_mart_from_partials,
    route_partials,
)
from aerolayer.plans.processing import apply_scan_types, clean_flights
from aerolayer.plans.silver import SILVER_NAME, conform_silver, create_silver_table
from aerolayer.plans.staging import STAGING_NAME, publish_staging_view, stage_flights
from aerolayer.sources.tables import point_table_at
from aerolayer.sources.workspace import Workspace
from aerolayer.streaming.flights import raw_file_stream

MARTS = {
    "carrier_sums": (carrier_partials, carrier_mart_from_partials, CARRIER_MART_NAME, CARRIER_MART_SCHEMA),
    "route_sums": (route_partials, route_mart_from_partials, ROUTE_MART_NAME, ROUTE_MART_SCHEMA),
}


@dataclass(frozen=True)
class LoadResult:
    """``loads``: numbers of the loads that this run published; ``released``: whether the checks pass."""

    loads: list[int]
    released: bool


def _stored(spark: SparkSession, folder: str) -> DataFrame | None:
    """The Parquet rows under a folder, or None when there are none yet."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def store_load(lines: DataFrame, number: int, base: str, run_ts: datetime) -> None:
    """Write one load: silver rows, partial sums of both marts, and the profile of its cleaned lines."""
    spark, load = lines.sparkSession, f"carga={number}"
    cleaned = clean_flights(apply_scan_types(lines))
    numeric, observation = numeric_columns(cleaned), Observation(f"profile-{number}")
    watched = cleaned.observe(observation, *profile_exprs(cleaned, numeric))
    conform_silver(watched).write.mode("overwrite").option("compression", "zstd").parquet(f"{base}/silver/{load}")
    staged = stage_flights(spark.read.schema(SILVER_SCHEMA).parquet(f"{base}/silver/{load}"))
    for name, (partials, *_) in MARTS.items():
        partials(staged).write.mode("overwrite").parquet(f"{base}/{name}/{load}")
    observed_profile(cleaned, observation, run_ts, numeric).write.mode("overwrite").parquet(f"{base}/profiles/{load}")


def publish_loads(spark: SparkSession, ws: Workspace, base: str, run_ts: datetime) -> LoadResult:
    """Show all stored loads in silver, staging and both marts, and run the checks on them."""
    profiles, published = _stored(spark, f"{base}/profiles"), _stored(spark, f"{base}/published")
    stored = {r[0] for r in profiles.select("carga").distinct().collect()} if profiles else set()
    new = sorted(stored - ({r[0] for r in published.select("carga").collect()} if published else set()))
    create_silver_table(spark, ws)
    if not new:
        passed = spark.catalog.tableExists(SUMMARY_NAME) and not spark.table(SUMMARY_NAME).where("not passed").count()
        return LoadResult([], passed)
    point_table_at(spark, SILVER_NAME, f"{base}/silver")
    tables = [spark.table(SILVER_NAME), publish_staging_view(spark, ws)]
    for name, (_, finish, table, schema) in MARTS.items():
        tables.append(publish_mart(spark, ws, table, schema, finish(spark.read.parquet(f"{base}/{name}"))))
    result = run_checks(spark, ws, Layers(*tables), run_ts)
    if result.passed:
        publish_dashboards(spark, ws)
    rows, history = profiles.where(F.col("carga").isin(new)).drop("carga"), _stored(spark, ws.profile_history)
    if history is not None:  # a stopped run may have added some already
        rows = rows.join(history.select("run_ts", "total_rows"), ["run_ts", "total_rows"], "left_anti").select(*rows.columns)
    append_history(rows, ws.profile_history)
    spark.createDataFrame([(n,) for n in new], "carga int").coalesce(1).write.mode("append").parquet(f"{base}/published")
    return LoadResult(new, result.passed)


def load_new_deliveries(spark: SparkSession, delivered_folder: str, ws: Workspace, run_ts: datetime) -> LoadResult:
    """Load the files of ``delivered_folder`` that no run has loaded before.

    A file whose header differs from the expected columns fails the run before
    anything of its batch is shown.
    """
    base = ws.path("warehouse", "deliveries")
    stream = (
        raw_file_stream(spark, delivered_folder)
        .writeStream.foreachBatch(lambda lines, number: store_load(lines, number, base, run_ts))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    return publish_loads(spark, ws, base, run_ts)


def table_totals(spark: SparkSession, released: bool) -> DataFrame:
    """Rows and sums of departures, passengers and cargo of the four tables."""
    measures = {
        "silver": (SILVER_NAME, "nr_decolagem", "nr_passag_pagos", "kg_carga_paga"),
        "staging": (STAGING_NAME, "quantidade_voos", "passageiros", "carga_kg"),
        "carrier_mart": (CARRIER_MART_NAME, "total_voos", "total_passageiros", "total_carga_kg"),
        "route_mart": (ROUTE_MART_NAME, "total_voos", "total_passageiros", "total_carga_kg"),
    }
    parts = [
        spark.table(table).agg(
            F.lit(name).alias("tabela"),
            F.count("*").alias("linhas"),
            F.coalesce(F.sum(flights), F.lit(0)).cast("long").alias("total_voos"),
            F.coalesce(exact_sum(people), F.lit(0)).cast("double").alias("total_passageiros"),
            F.coalesce(exact_sum(cargo), F.lit(0)).cast("double").alias("total_carga_kg"),
            F.lit(released).alias("liberado"),
        )
        for name, (table, flights, people, cargo) in measures.items()
    ]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])
