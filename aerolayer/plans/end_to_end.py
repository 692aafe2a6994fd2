"""One full-refresh run: raw lines to cleaned Parquet, profile, charts, silver,
staging, marts and the 31 checks.

Every layer is written before the next one reads it, so each stage reads
compact columnar files instead of re-deriving its input from raw text, and
lineage is cut at every table.  The check results are written to
``gold.quality_summary`` and the run's verdict to ``gold.flight_runs``;
consumers read the latest verdict before using the marts.  Failed checks
leave the tables in place.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolayer.plans import dashboards
from aerolayer.plans.checks import QUALITY_SUMMARY_SQL, Layers, quality_summary
from aerolayer.plans.layout import GOLD_NAMESPACE, RAW_COLUMNS
from aerolayer.plans.marts import (
    CARRIER_MART_NAME,
    CARRIER_MART_SCHEMA,
    ROUTE_MART_NAME,
    ROUTE_MART_SCHEMA,
    carrier_quarter_mart,
    publish_mart,
    route_year_mart,
)
from aerolayer.plans.processing import cleaned_flights, default_run_stamp, process_raw_flights
from aerolayer.plans.silver import load_silver_full_refresh
from aerolayer.plans.staging import publish_staging_view
from aerolayer.sources.files import read_parquet_table, scan_delimited_folder
from aerolayer.sources.tables import ensure_namespace, ensure_table, swap_table_contents
from aerolayer.sources.workspace import Workspace

SUMMARY_NAME = f"{GOLD_NAMESPACE}.quality_summary"
RUNS_NAME = f"{GOLD_NAMESPACE}.flight_runs"
SUMMARY_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
RUNS_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("checks", T.LongType()),
    T.StructField("failed_checks", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class QualityGateFailed(RuntimeError):
    """Raised by the command line run when any check fails."""


@dataclass
class RunResult:
    summary: DataFrame
    passed: bool


def refresh_warehouse(spark: SparkSession, ws: Workspace, cleaned: DataFrame) -> Layers:
    """Reload silver from cleaned rows, publish staging and rebuild both marts."""
    silver = load_silver_full_refresh(spark, cleaned, ws)
    staged = publish_staging_view(spark, ws)
    carrier = publish_mart(spark, ws, CARRIER_MART_NAME, CARRIER_MART_SCHEMA, carrier_quarter_mart(staged))
    route = publish_mart(spark, ws, ROUTE_MART_NAME, ROUTE_MART_SCHEMA, route_year_mart(staged))
    return Layers(silver, staged, carrier, route)


def run_checks(spark: SparkSession, ws: Workspace, layers: Layers, run_ts: datetime) -> RunResult:
    """Evaluate the 31 checks, store them and the run verdict, and return both."""
    ensure_namespace(spark, GOLD_NAMESPACE, ws.namespace_location(GOLD_NAMESPACE))
    ensure_table(spark, SUMMARY_NAME, SUMMARY_SCHEMA)
    swap_table_contents(spark, SUMMARY_NAME, quality_summary(layers), ws.table_versions(GOLD_NAMESPACE, "quality_summary"))
    summary = spark.table(SUMMARY_NAME)
    verdict = summary.agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(~F.col("passed")).alias("failed_checks")
    ).select(
        F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("run_ts"),
        "checks", "failed_checks", (F.col("failed_checks") == 0).alias("passed"),
    )
    ensure_table(spark, RUNS_NAME, RUNS_SCHEMA, location=ws.path("state", "flight_runs"))
    row = verdict.checkpoint(eager=True)
    row.write.insertInto(RUNS_NAME)
    return RunResult(summary, bool(row.first()["passed"]))


def released_table(spark: SparkSession, ws: Workspace, name: str) -> DataFrame:
    """A mart for its readers; refused while the latest run's checks have failed."""
    ensure_namespace(spark, GOLD_NAMESPACE, ws.namespace_location(GOLD_NAMESPACE))
    ensure_table(spark, RUNS_NAME, RUNS_SCHEMA, location=ws.path("state", "flight_runs"))
    latest = spark.table(RUNS_NAME).orderBy(F.desc("run_ts")).first()
    if latest is None or not latest["passed"]:
        raise QualityGateFailed(f"{name} is not released: the latest run has not passed its checks")
    return spark.table(name)


def publish_dashboards(spark: SparkSession, ws: Workspace) -> dict[str, DataFrame]:
    """Replace the three published dashboards from the stored marts, which must be released."""
    carrier = released_table(spark, ws, CARRIER_MART_NAME)
    route = released_table(spark, ws, ROUTE_MART_NAME)
    answers = {
        "top_carriers_by_distance": dashboards.top_carriers_by_distance(carrier),
        "top_destination_cities": dashboards.top_destination_cities(route),
        "top_carrier_cargo_by_year": dashboards.top_carrier_cargo_by_year(carrier),
    }
    return {k: publish_mart(spark, ws, f"{GOLD_NAMESPACE}.painel_{k}", rows.schema, rows) for k, rows in answers.items()}


def run_flights_end_to_end(spark: SparkSession, raw: DataFrame, ws: Workspace, run_ts: datetime) -> RunResult:
    """The whole flight flow over ``raw`` lines, in order, as one full refresh."""
    stored = process_raw_flights(raw, ws.cleaned, ws.profile_history, ws.path("flights", "charts"), run_ts)
    layers = refresh_warehouse(spark, ws, stored)
    result = run_checks(spark, ws, layers, run_ts)
    if result.passed:
        publish_dashboards(spark, ws)
    return result


def quality_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver, staging and the marts from the landed table, then run the 31 checks."""
    ws = Workspace.from_session(spark)
    layers = refresh_warehouse(spark, ws, cleaned_flights(spark, sf_dir))
    return run_checks(spark, ws, layers, default_run_stamp()).summary


def flights_end_to_end_job(spark: SparkSession, sf_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """One full-refresh run over the landed table; returns the check results of the run."""
    ws = Workspace.from_session(spark)
    raw = read_parquet_table(spark, sf_dir, "voos_brutos")
    return run_flights_end_to_end(spark, raw, ws, run_ts or default_run_stamp()).summary


# Reference SQL (DuckDB over ``voos_brutos``): the run returns the check summary.
FLIGHTS_END_TO_END_SQL = QUALITY_SUMMARY_SQL


def main(argv: list[str] | None = None) -> int:
    """Command line: run the flow over delivered files; exit 1 when a check fails."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("landed_folder", help="folder of delivered CSV files, or one holding voos_brutos.parquet")
    parser.add_argument("--parquet", action="store_true", help="read voos_brutos.parquet instead of CSV files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    ws = Workspace.from_session(spark)
    if args.parquet:
        raw = read_parquet_table(spark, args.landed_folder, "voos_brutos")
    else:
        raw = scan_delimited_folder(spark, args.landed_folder, RAW_COLUMNS)
    result = run_flights_end_to_end(spark, raw, ws, default_run_stamp())
    result.summary.orderBy("model", "check_name", "column_name").show(40, truncate=False)
    if not result.passed:
        raise QualityGateFailed("data checks failed; the marts must not be consumed")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
