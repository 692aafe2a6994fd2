"""Groups of linked rows: pairwise work in bounded blocks, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolayer.llm.storage import written


def in_block_pairs(rows: DataFrame, group: str, size: str, key: str, block_rows: int) -> DataFrame:
    """Deal each group's rows into blocks, and copy every row to the pairs of blocks it is in.

    ``size`` names the column with the group's number of rows.  Adds ``block``,
    ``low`` and ``high``: rows that share the group, ``low`` and ``high`` meet
    in one task, at most about two blocks of them, however large the group is.
    Small groups are a single block, and their rows are not copied.
    """
    blocks = F.ceil(F.col(size) / block_rows)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(key), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))
    )
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected to."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, labels[None, :], len(labels)).min(axis=1)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def connected_components(edges: DataFrame, name: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for edges ``a``, ``b``.

    Labels spread along the edges and then along themselves, so the number of
    passes grows with the logarithm of the longest path.  Every pass writes
    its labels to the shared folder.
    """
    both = edges.where("a <> b").select("a", "b")
    both = written(both.union(both.select("b", "a")).distinct(), f"{name}-edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), f"{name}-labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        spread = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        far = labels.select(F.col("node").alias("new"), F.col("component").alias("far"))
        passed = written(
            spread.join(far, "new").select("node", "old", F.least("new", "far").alias("component")), f"{name}-labels"
        )
        labels = passed.select("node", "component")
        if passed.where("old <> component").isEmpty():
            return labels
