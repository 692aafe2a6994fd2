"""Similarity join of documents on the Jaccard similarity of their word n-grams.

A forest of prefix trees over MinHash signatures finds candidates.  Texts that
share a prefix in any tree fall into one cluster, and all pairs of a cluster
are then compared on their whole n-gram sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.llm.groups import connected_components, in_block_pairs, roots
from aerolayer.llm.storage import written

NGRAM_WORDS, SIMILARITY = 5, 0.8
#: Trees of the forest, hashes in a full signature prefix, and the share of pairs at the threshold to find.
TREES, LONGEST_PREFIX, RECALL = 32, 12, 0.995
#: Texts of a cluster that one task compares with so many others.
BLOCK_TEXTS = 400
#: Columns of the incidence matrix held at a time, and signature hashes taken at a time.
MATRIX_COLUMNS, HASHED_NGRAMS = 8192, 2048


def ngram_hashes(text: str | None, words: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's n-grams, upper and lower case alike.

    A text of fewer words is one n-gram by itself; one without words has none.
    """
    tokens = (text or "").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(tokens, object), categorize=False)
    n = max(1, len(hashed) - words + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(min(words, len(hashed))):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashed[k : k + n]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(grams ^ (grams >> np.uint64(32)))


def prefix_length(trees: int = TREES, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Shorten the prefixes from the longest until pairs at the threshold are found as often as asked.

    Two sets of this similarity share a prefix of ``n`` hashes in one tree with
    probability ``similarity ** n``.
    """
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def tree_prefixes(grams: np.ndarray, trees: int, length: int) -> np.ndarray:
    """One 64-bit hash per tree of the first ``length`` MinHash values there."""
    seeds = np.random.default_rng(11).integers(1, 1 << 32, (2, trees * length), np.uint64).astype(np.uint32)
    short, least = grams.astype(np.uint32), np.full(trees * length, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), HASHED_NGRAMS):
        mixed = (short[None, k : k + HASHED_NGRAMS] ^ seeds[0][:, None]) * (seeds[1] | np.uint32(1))[:, None]
        np.minimum(least, mixed.min(axis=1), out=least)
    prefix = np.zeros(trees, np.uint64)
    for part in least.reshape(trees, length).T.astype(np.uint64):
        prefix = (prefix ^ part) * np.uint64(0x9E3779B97F4A7C15)
        prefix ^= prefix >> np.uint64(31)
    return prefix.view(np.int64)


def signatures(docs: DataFrame, trees: int = TREES, length: int | None = None) -> DataFrame:
    """``doc_id``, a digest of the n-gram set (null without words) and the prefixes in each tree."""
    length = length or prefix_length(trees)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = ngram_hashes(text)
                if len(grams):
                    digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, digest, tree_prefixes(grams, trees, length)))
                else:
                    rows.append((doc_id, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "digest", "prefixes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, digest binary, prefixes array<long>"
    )


def linked_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of these n-gram sets have at least this Jaccard similarity, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(grams)) > 1
    renumbered = np.cumsum(shared) - 1
    row, column = row[shared[column]], renumbered[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(shared.sum()), MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + MATRIX_COLUMNS]))
        held = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        held[row[part], column[part] - start] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def similar_documents(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents of at least this similarity, copies
    included; ``class_id`` is the smallest document id reachable by links.
    Repeated rows count as copies.  A text without words links with nothing,
    and rows without a ``doc_id`` are left out.
    """
    signed = written(signatures(docs.where("doc_id IS NOT NULL")), "signatures")
    sets = written(
        signed.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")),
        "ngram-sets",
    )
    prefixes = sets.select("first", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = prefixes.groupBy("tree", "prefix").agg(F.min("first").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = prefixes.join(shared.drop("n"), ["tree", "prefix"]).select("a", F.col("first").alias("b"))
    clusters = connected_components(met, "clusters").withColumnRenamed("node", "first")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n_texts"))
    members = clusters.join(sizes, "component").join(sets.select("first", "copies"), "first")
    texts = docs.select(F.col("doc_id").cast("long").alias("first"), "text")
    compared = members.join(texts, "first").dropDuplicates(["first"])
    pairs = in_block_pairs(compared, "component", "n_texts", "first", BLOCK_TEXTS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first")
        linked = linked_sets([ngram_hashes(t) for t in rows["text"]], threshold)
        first, block = rows["first"].to_numpy(), rows["block"].to_numpy()
        if rows["low"].iloc[0] != rows["high"].iloc[0]:  # pairs within a block are compared elsewhere
            linked &= block[:, None] != block[None, :]
        return pd.DataFrame({"first": first, "root": first[roots(linked)], "links": linked @ rows["copies"].to_numpy()})

    found = written(
        pairs.groupBy("component", "low", "high").applyInPandas(compare, "first long, root long, links long"), "links"
    )
    classes = connected_components(found.select(F.col("root").alias("a"), F.col("first").alias("b")), "classes")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    return (
        signed.select("doc_id", "digest")
        .join(sets.select("digest", "first", "copies"), "digest", "left")
        .join(links, "first", "left")
        .join(classes.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "doc_id",
            F.coalesce("component", "first", "doc_id").alias("class_id"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes and link counts of all documents on five-word n-grams, at a similarity of 0.8."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
