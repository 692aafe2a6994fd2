"""Bulk copy into an external relational table over JDBC.

Each Spark task opens one connection and inserts its partition's rows in
batches, so rows flow from the stored partitions straight to the database
without passing through the driver.  The target is emptied first with a
``TRUNCATE`` (keeping its definition) and then filled; ``max_connections``
caps how many tasks write at once so the database is not overwhelmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_bulk_load(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Replace the rows of ``table`` with ``rows`` (columns matched by name)."""
    writer = (
        rows.write.mode("overwrite")
        .option("truncate", True)
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
    )
    if max_connections:
        writer = writer.option("numPartitions", max_connections)
    writer.jdbc(url, table, properties=properties or {})
