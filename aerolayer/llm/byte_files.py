"""Files of arbitrary bytes, written and read by Spark itself.

Spark's text writer puts each value's bytes into the file as they are, followed
by a separator.  So formats whose units may end with a fixed separator can be
written by many tasks at once, with the commit protocol that keeps the output
of lost or repeated tasks out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_units(
    units: DataFrame,
    column: str,
    folder: str,
    separator: str,
    units_per_file: int = 0,
    compression: str = "none",
) -> None:
    """Write one file per partition (or per so many units), in row order."""
    (
        units.select(F.col(column).cast("string").alias("value"))
        .write.option("lineSep", separator)
        .option("maxRecordsPerFile", units_per_file)
        .option("compression", compression)
        .text(folder)
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")
