"""Nearest neighbours by inner product, looked for among projections of a few dimensions.

Vectors are given one more component that makes them equally long, so that the
largest inner product is the smallest distance.  Random normal projections keep
distances up to a chi-square factor, and kd-trees index them.  A query takes
projected neighbours in order of distance and verifies them on the original
vectors, until the test holds: a vector nearer than the last one found would,
with the chance asked for, have been met by now.

The top of the tree deals the table into cells.  A query first searches the
cell next to it, and then only those that the test leaves open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from aerolayer.llm.storage import written

#: Neighbours to find, and the chance with which each is to be found.
NEIGHBOURS, CHANCE = 20, 0.95
#: Dimensions of the projections (even).
DIMENSIONS = 8
#: Rows that a cell aims at, the most cells, and rows in a leaf of a cell's own tree.
CELL_ROWS, MOST_CELLS, LEAF_ROWS = 8192, 1024, 256
#: Queries that meet a part of a cell in one task.
QUERY_ROWS = 8192
#: Rows that the cells' borders are learned from; every row is indexed.
SAMPLE_ROWS = 20_000
#: Rounding that fast products may have, for vectors of length one.
_SLACK = 1e-11


def chi_square_limit(chance: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of this even number of dimensions stays below with this chance."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 4  # half of the middle
        above = math.exp(-x) * sum(x**i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (2 * x, high) if 1 - above < chance else (low, 2 * x)
    return high


def projected(unit: np.ndarray, size: int) -> np.ndarray:
    """Random projections of vectors at most one long, after they are made exactly one long."""
    lines = np.random.default_rng(size).standard_normal((size + 1, DIMENSIONS))
    missing = np.sqrt(np.maximum(0.0, 1 - np.einsum("ij,ij->i", unit, unit)))
    return unit @ lines[:-1] + missing[:, None] * lines[-1]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return largest[:, 0] * np.linalg.norm(vectors / largest, axis=1)


def kd_leaves(points: np.ndarray, depth: int) -> list[tuple[np.ndarray, list[tuple[int, float, bool]]]]:
    """Rows of each leaf of a kd-tree, with the sides taken: dimension, border, and whether above it."""
    leaves = [(np.arange(len(points)), [])]
    for _ in range(depth):
        halves = []
        for rows, sides in leaves:
            if len(rows) < 2:
                halves.append((rows, sides))
                continue
            part = points[rows]
            widest = int(np.ptp(part, axis=0).argmax())
            border = float(np.median(part[:, widest]))
            above = part[:, widest] > border
            halves += [(rows[~above], [*sides, (widest, border, False)]), (rows[above], [*sides, (widest, border, True)])]
        leaves = halves
    return leaves


def _cell_of(points: np.ndarray, leaves: list[list[tuple[int, float, bool]]]) -> np.ndarray:
    cell = np.zeros(len(points), np.int64)
    for number, sides in enumerate(leaves):
        inside = np.ones(len(points), bool)
        for dimension, border, above in sides:
            inside &= (points[:, dimension] > border) == above
        cell[inside] = number
    return cell


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    out = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        p = points[:, k, None]
        out += np.maximum(0.0, np.maximum(low[:, k] - p, p - high[:, k])) ** 2
    return out


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row, each summed in the order of the components."""
    out = np.zeros(len(a))
    for k in range(a.shape[1]):
        out += a[:, k] * b[:, k]
    return out


def search(queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           longest: float, neighbours: int, chance: float) -> pd.DataFrame:
    """Best rows of one part of a cell for each query, ``bounds`` being inner products to beat."""
    order = np.argsort(ids)
    vectors, ids = vectors[order], ids[order]
    copies = pd.Series([v.tobytes() for v in vectors])
    few = (copies.groupby(copies).cumcount() <= neighbours).to_numpy()  # later copies have larger ids
    vectors, ids = vectors[few], ids[few]
    unit, size = vectors / longest, vectors.shape[1]
    points = projected(unit, size)
    leaves = [rows for rows, _ in kd_leaves(points, max(0, round(math.log2(len(ids) / LEAF_ROWS)))) if len(rows)]
    low, high = (np.stack([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    lengths = _lengths(queries)
    directions = queries / lengths[:, None]
    far = _box_distances(projected(directions, size), low, high)
    turn, limit = np.argsort(far, axis=1), chi_square_limit(chance)
    scores = np.full((len(queries), neighbours), -np.inf)
    found = np.full((len(queries), neighbours), np.iinfo(np.int64).max)
    for step in range(len(leaves)):
        last = np.maximum(scores[:, -1], bounds) / lengths / longest
        leaf = turn[:, step]
        open_ = far[np.arange(len(leaf)), leaf] < limit * np.maximum(0.0, 2 - 2 * np.maximum(last, -1.0)) + _SLACK
        if not open_.any():
            break
        pairs = []
        for number in np.unique(leaf[open_]):
            asked, rows = np.flatnonzero(open_ & (leaf == number)), leaves[number]
            fast = directions[asked] @ unit[rows].T
            least = last[asked]
            if len(rows) > neighbours + 1:
                least = np.maximum(least, np.partition(fast, -neighbours - 1, axis=1)[:, -neighbours - 1])
            q, x = np.nonzero(fast >= least[:, None] - _SLACK)
            pairs.append((asked[q], rows[x]))
        q, x = (np.concatenate(p) for p in zip(*pairs))
        other = query_ids[q] != ids[x]
        q, x = q[other], x[other]
        touched = np.unique(q)
        who = np.concatenate([np.repeat(touched, neighbours), q])
        score = np.concatenate([scores[touched].ravel(), _inner(queries[q], vectors[x])])
        name = np.concatenate([found[touched].ravel(), ids[x]])
        best = np.lexsort((name, -score, who))
        first = np.searchsorted(who[best], touched)
        top = best[first[:, None] + np.arange(neighbours)]
        scores[touched], found[touched] = score[top], name[top]
    q, rank = np.nonzero((scores > -np.inf) & (scores >= bounds[:, None]))
    return pd.DataFrame({"query_id": query_ids[q], "vec_id": found[q, rank], "score": scores[q, rank]})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, chance: float = CHANCE) -> DataFrame:
    """For each query its nearest rows: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are left aside.
    ``score`` is the inner product in double precision, ties go to the smaller
    ``vec_id``, and a row is no neighbour of the query of its own id.  With fewer
    rows than asked for, all are returned.  Vectors that are null, empty or zero,
    or hold a null or non-finite component, take no part; vectors of different
    lengths are not compared.  Equal vectors are neighbours like others.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return rows.where(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull()).withColumn("size", F.size("vector"))

    rows, asked = written(usable(vectors), "vectors"), written(usable(queries), "queries")
    largest = F.array_max(F.transform("vector", F.abs))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + (x / F.col("largest")) * (x / F.col("largest")))
    count, longest = rows.withColumn("largest", largest).agg(F.count("*"), F.max(F.col("largest") * F.sqrt(squares))).first()
    longest = min(longest or 1.0, float(np.finfo(float).max))
    depth = max(0, math.ceil(math.log2(min(MOST_CELLS, max(1, count / CELL_ROWS)))))
    borders: list = [[]]
    if depth:
        sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
        points = [projected(np.stack(part["vector"]) / longest, size) for size, part in sample.groupby("size")]
        borders = [sides for _, sides in kd_leaves(np.concatenate(points), depth)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                points = projected(np.stack(part["vector"]) / longest, size)
                yield part.assign(cell=_cell_of(points, borders), point=list(points))

    dealt = written(rows.mapInPandas(deal, f"{_fields(rows)}, cell long, point array<double>"), "vector-cells")
    sides = [F.array(*[f(F.col("point")[k]) for k in range(DIMENSIONS)]).alias(n) for f, n in ((F.min, "low"), (F.max, "high"))]
    boxes = written(dealt.groupBy("size", "cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("parts"), *sides), "vector-boxes")
    groups = max(1, math.ceil(asked.count() / QUERY_ROWS))
    asked = asked.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("chunk")
    limit = chi_square_limit(chance)

    def routed(asked: DataFrame, first: bool) -> DataFrame:
        """Each query with the cells to search: the nearest one first, and then all others left open."""

        def route(part: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
            if part.empty or cells.empty:
                return pd.DataFrame({"vec_id": [], "cell": [], "parts": []})
            vectors = np.stack(part["vector"])
            lengths = _lengths(vectors)
            far = _box_distances(projected(vectors / lengths[:, None], vectors.shape[1]), np.stack(cells["low"]), np.stack(cells["high"]))
            nearest = far.argmin(axis=1)[:, None] == np.arange(len(cells))
            last = np.maximum(part["bound"].to_numpy() / lengths / longest, -1.0)
            q, c = np.nonzero(nearest if first else ~nearest & (far < limit * np.maximum(0.0, 2 - 2 * last)[:, None] + _SLACK))
            return pd.DataFrame({"vec_id": part["vec_id"].to_numpy()[q], "cell": cells["cell"].to_numpy()[c], "parts": cells["parts"].to_numpy()[c]})

        met = asked.groupBy("size", "chunk").cogroup(boxes.select("*", chunks).groupBy("size", "chunk"))
        ways = met.applyInPandas(route, "vec_id long, cell long, parts long")
        return asked.join(ways, "vec_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def searched(asked: DataFrame, first: bool) -> DataFrame:
        def compare(part: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if part.empty or rows.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            return search(
                np.stack(part["vector"]), part["vec_id"].to_numpy(), part["bound"].to_numpy(),
                np.stack(rows["vector"]), rows["vec_id"].to_numpy(), longest, neighbours, chance,
            )

        parts = dealt.join(boxes.select("size", "cell", "parts"), ["size", "cell"])
        parts = parts.select("size", "cell", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), "vec_id", "vector", chunks)
        keys = ["size", "cell", "part", "chunk"]
        both = routed(asked, first).groupBy(*keys).cogroup(parts.groupBy(*keys))
        return written(both.applyInPandas(compare, "query_id long, vec_id long, score double"), "neighbours")

    near = searched(asked.withColumn("bound", F.lit(float("-inf"))), True)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best))
    bounds = ranked.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    again = asked.join(bounds, "vec_id", "left").fillna(float("-inf"), ["bound"])
    every = near.union(searched(again, False)).withColumn("rank", F.row_number().over(best))
    return every.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _fields(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
