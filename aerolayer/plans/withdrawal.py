"""Undo a faulty delivered file in silver, staging and both marts, and report what changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.plans.checks import Layers
from aerolayer.plans.end_to_end import run_checks
from aerolayer.plans.incremental import latest_versions, lines_of_same_flights, show_as_silver, withdraw_file
from aerolayer.plans.marts import (
    CARRIER_MART_NAME,
    CARRIER_MART_SCHEMA,
    ROUTE_MART_NAME,
    ROUTE_MART_SCHEMA,
    carrier_quarter_mart,
    publish_mart,
    route_year_mart,
)
from aerolayer.plans.staging import publish_staging_view, stage_flights
from aerolayer.sources.workspace import Workspace

GROUP = ("id_empresa", "ano", "trimestre")


def latest_file(manifest: DataFrame) -> int | None:
    """Id of the file that arrived last; ties go to the larger id."""
    last = manifest.agg(F.max(F.struct("ts_recebido", F.col("id_arquivo").cast("bigint").alias("id")))["id"]).first()
    return last[0]


def _figures(staged: DataFrame, sign: int, into: str) -> DataFrame:
    """Rows and passengers per carrier and quarter, as ``registros_<into>`` and ``passageiros_<into>``."""
    return staged.groupBy(*GROUP).agg(
        (sign * F.count("*")).alias(f"registros_{into}"), (sign * F.sum("passageiros")).alias(f"passageiros_{into}")
    )


def changed_figures(lines: DataFrame, file_id: int, staged_after: DataFrame) -> DataFrame:
    """Carrier figures per quarter that differ with and without the file.

    The figures without it come from the staged table.  Those with it follow by
    adding what the file's own flights change, so a repeated withdrawal reports
    the same.
    """
    met = lines_of_same_flights(lines, file_id)
    with_file = stage_flights(latest_versions(met))
    without = stage_flights(latest_versions(met.where(F.col("id_arquivo") != str(file_id))))
    parts = _figures(staged_after, 1, "depois").unionByName(_figures(with_file, 1, "mais"), allowMissingColumns=True)
    parts = parts.unionByName(_figures(without, -1, "mais"), allowMissingColumns=True)
    names = [f"{c}_{when}" for when in ("depois", "mais") for c in ("registros", "passageiros")]
    sums = parts.groupBy(*GROUP).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    return sums.where("registros_mais <> 0 OR passageiros_mais <> 0").select(
        *GROUP, (F.col("registros_depois") + F.col("registros_mais")).alias("registros_antes"), "registros_depois",
        (F.col("passageiros_depois") + F.col("passageiros_mais")).alias("passageiros_antes"), "passageiros_depois",
    )


def withdraw_delivery(
    spark: SparkSession, lines: DataFrame, file_id: int, silver_folder: str, ws: Workspace, run_ts: datetime
) -> DataFrame:
    """Withdraw a file from the flights stored in ``silver_folder`` and from all layers above.

    ``lines`` are the cleaned lines of all delivered files, with their arrival.
    The checks run afterwards, and their verdict is stored.  Returns the
    carrier figures that changed.  A stopped withdrawal can be repeated.
    """
    withdraw_file(lines, file_id, silver_folder)
    silver = show_as_silver(spark, ws, silver_folder)
    staged = publish_staging_view(spark, ws)
    carrier = publish_mart(spark, ws, CARRIER_MART_NAME, CARRIER_MART_SCHEMA, carrier_quarter_mart(staged))
    route = publish_mart(spark, ws, ROUTE_MART_NAME, ROUTE_MART_SCHEMA, route_year_mart(staged))
    run_checks(spark, ws, Layers(silver, staged, carrier, route), run_ts)
    return changed_figures(lines, file_id, staged)
