"""Fresh folders for intermediate tables, under the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolayer.sources.workspace import shared_folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A never-used path under the shared folder; nothing is created yet."""
    return f"{shared_folder(spark)}/llm/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet to the shared folder and read them back.

    This cuts the lineage: later steps survive lost executors without
    repeating the work, and read only the columns that they need.
    """
    spark = frame.sparkSession
    path = fresh_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
