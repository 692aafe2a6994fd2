"""Near duplicates among embeddings, by counting collisions on one-dimensional projections.

Two close vectors lie close on almost every random line.  Within a cell, all
vectors are sorted on each line, every vector opens a window around itself, and
pairs that meet in enough windows are verified by their cosine.  Cells come
from the sides of further lines, several times over, so that the pairs looked
at grow with the table and not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.llm.groups import connected_components, in_block_pairs, roots
from aerolayer.llm.storage import written

LEAST_COSINE = 0.95
#: Lines to count collisions on, and a window's half width in standard deviations of a pair at the threshold.
LINES, WINDOW = 32, 1.5
#: Share of pairs at the threshold to find by the cells, and to pass by the count.
RECALL = 0.995
#: Vectors in a cell that the number of sides aims at, and the most that one task compares with so many others.
CELL_ROWS, BLOCK_ROWS = 700, 1500


def least_collisions(lines: int = LINES, window: float = WINDOW, recall: float = RECALL) -> int:
    """The highest count that pairs at the threshold still reach as often as asked."""
    p, passed, count = math.erf(window / math.sqrt(2)), 0.0, lines + 1
    while passed < recall:
        count -= 1
        passed += math.comb(lines, count) * p**count * (1 - p) ** (lines - count)
    return count


def cells(rows: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Sides per cell, and repetitions after which close pairs have shared a cell as often as asked."""
    sides = max(0, round(math.log2(max(1, rows) / CELL_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** sides
    return sides, 1 if not sides else math.ceil(math.log(1 - recall) / math.log(1 - together))


def collisions(vectors: np.ndarray, half_width: float, lines: int = LINES) -> np.ndarray:
    """For each pair, on how many lines it meets in the window around the first."""
    count = np.zeros((len(vectors), len(vectors)), np.int8)
    marks = np.zeros((len(vectors), len(vectors) + 1), np.int8)
    row = np.arange(len(vectors))
    for values in (vectors @ np.random.default_rng(5).standard_normal((vectors.shape[1], lines))).T:
        order = np.argsort(values)
        ranked = values[order]
        first, stop = np.searchsorted(ranked, values - half_width), np.searchsorted(ranked, values + half_width, "right")
        marks[:] = 0
        marks[row, first] += 1
        marks[row, stop] -= 1
        inside, place = np.cumsum(marks[:, :-1], axis=1, dtype=np.int8), np.empty_like(order)
        place[order] = row
        count += inside[:, place]
    return count


def similar_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row of ``vec_id`` and ``embedding``.

    Vectors link from this cosine on, in double precision.  Null and zero
    vectors, and those with a null or non-finite component, link with nothing;
    so do vectors of different lengths.  Equal vectors are compared once.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull())
    distinct = written(usable.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    sides, repeats = cells(distinct.count(), cosine)

    def sort_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["vector"].map(len)
            for size, part in batch.groupby(sizes):
                lines = np.random.default_rng(size).standard_normal((size, repeats * sides))
                side = (np.stack(part["vector"]) @ lines > 0).reshape(len(part), repeats, sides)
                code = side @ (1 << np.arange(sides)) * 65_536 + size if sides else np.full((len(part), repeats), size)
                yield part.assign(codes=list(code.astype(np.int64)))

    coded = distinct.mapInPandas(sort_in, "vector array<double>, first long, copies long, codes array<long>")
    coded = written(coded, "vector-cells")
    dealt = coded.select("*", F.posexplode("codes").alias("repeat", "cell"))
    sizes = dealt.groupBy("repeat", "cell").agg(F.count("*").alias("n"))
    met = dealt.join(sizes.where("n > 1"), ["repeat", "cell"]).withColumn("group", F.struct("repeat", "cell"))
    pairs = in_block_pairs(met, "group", "n", "first", BLOCK_ROWS)
    half_width, least = WINDOW * math.sqrt(2 * (1 - cosine)), least_collisions()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first")
        unit = np.stack(rows["vector"])
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        a, b = np.nonzero(np.triu(collisions(unit, half_width) >= least, 1))
        block, codes, repeat = rows["block"].to_numpy(), np.stack(rows["codes"]), int(rows["repeat"].iloc[0])
        if rows["low"].iloc[0] != rows["high"].iloc[0]:  # pairs within a block are compared elsewhere
            a, b = a[block[a] != block[b]], b[block[a] != block[b]]
        near = np.concatenate([np.einsum("ij,ij->i", unit[a[k : k + 50_000]], unit[b[k : k + 50_000]]) for k in range(0, len(a), 50_000)] or [np.empty(0)]) >= cosine
        a, b = a[near], b[near]
        new = ~(codes[a, :repeat] == codes[b, :repeat]).any(axis=1)  # else counted in an earlier cell
        linked = np.zeros((len(rows), len(rows)), bool)
        linked[a[new], b[new]] = linked[b[new], a[new]] = True
        first, copies = rows["first"].to_numpy(), rows["copies"].to_numpy()
        found = pd.DataFrame({"first": first, "root": first[roots(linked)], "links": linked @ copies})
        return found[linked.any(axis=1)]

    found = written(pairs.groupBy("group", "low", "high").applyInPandas(compare, "first long, root long, links long"), "vector-links")
    components = connected_components(found.select(F.col("root").alias("a"), F.col("first").alias("b")), "vector-groups")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    return (
        rows.join(distinct, "vector", "left")
        .join(links, "first", "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "vec_id",
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
