"""File sources and sinks: the landed tables, delimited text folders and the
date-partitioned Parquet store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Reading: a marker that never occurs in the data, so a quoted empty field
# ("") stays the empty string while an unquoted empty field is read as NULL.
NO_NULL_MARKER = "\u0001"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder`` (``folder/name.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_delimited_folder(spark: SparkSession, folder: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Read every comma-separated file under ``folder`` as one all-text table.

    Each file starts with a header line.  Values are kept byte for byte: no
    type inference and no trimming.  An unquoted empty field is NULL while a
    quoted empty field (``""``) is the empty string; quotes inside a field are
    doubled.  Every file's header must list exactly ``columns`` in that order,
    otherwise the read fails, and a malformed line fails it too.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NO_NULL_MARKER)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )


def write_delimited_files(rows: DataFrame, folder: str, file_key: str, mode: str = "overwrite") -> None:
    """Write rows as comma-separated files with a header, one folder per ``file_key`` value.

    NULL is written as an empty unquoted field and the empty string as ``""``;
    fields holding a comma, quote or line break are quoted with inner quotes
    doubled.  Each file lands in its own ``arquivo=<key>`` sub-folder.
    """
    (
        rows.withColumn("arquivo", rows[file_key])
        .repartition("arquivo")
        .write.mode(mode)
        .partitionBy("arquivo")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def write_date_partitioned(rows: DataFrame, folder: str, key: str = "dt_referencia", observe=None) -> None:
    """Write zstd Parquet with one sub-folder per ``key`` value, replacing the folder.

    NULL keys get their own sub-folder.  Rows are rebalanced on the key so a
    busy date is split across several files instead of one long task.
    ``observe`` = (Observation, aggregate columns) computes those aggregates
    over the written rows in the same pass; they are taken after the shuffle,
    in the writing tasks, whose retries are counted once.
    """
    balanced = rows.hint("rebalance", key)
    if observe is not None:
        observation, exprs = observe
        balanced = balanced.observe(observation, *exprs)
    (
        balanced
        .write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy(key)
        .parquet(folder)
    )


def read_date_partitioned(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every Parquet file under a partitioned folder; partition values come back typed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)
