"""Search for benchmark items in training text.

Every passage of every document is a query to a BM25 index of the items.  The
index keeps, per term, the highest weight in each block of items; blocks whose
summed maxima stay below the threshold are skipped, the others are scored.
Items found are then verified on the word sequences of question and answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: BM25's saturation and length parameters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Share of an item's own score that a passage must reach, and of its n-grams that must recur.
LEAST_SCORE, LEAST_OVERLAP = 0.45, 0.5
NGRAM_WORDS = 5
ITEMS_PER_BLOCK, ITEMS_PER_INDEX = 8, 4096
#: The last part of an item's words counts as its answer.
ANSWER_SHARE = 0.25
LEAKS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _ngrams(words: list[str]) -> list[tuple[str, ...]]:
    """All n-grams in order; fewer words are one n-gram by themselves."""
    return [tuple(words[k : k + NGRAM_WORDS]) for k in range(max(1, len(words) - NGRAM_WORDS + 1))] if words else []


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of some items: term weights as shares of each item's own score."""

    terms: dict[str, int]
    weights: np.ndarray  # one row per term, one column per item, whole blocks
    block_most: np.ndarray  # the highest weight of each term in each block
    item_ids: list[int]
    ngrams: list[list[tuple[str, ...]]]
    passage: int

    def candidates(self, words: list[str]) -> list[tuple[int, int, float]]:
        """(passage start, item column, score) of all items above the threshold.

        Passages overlap by half, so that every item lies whole in one of them.
        """
        known = self.terms.get
        term = np.array([known(w, -1) for w in words])
        at = np.flatnonzero(term >= 0)
        if not len(at):
            return []
        step, size = self.passage // 2, len(self.terms)
        half = at // step
        both = np.concatenate([half, half[half > 0] - 1]) * size + np.concatenate([term[at], term[at][half > 0]])
        passage, term = np.divmod(np.unique(both), size)
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        bounds = np.add.reduceat(self.block_most[term], starts)
        stops = np.append(starts[1:], len(term))
        found = []
        for k, block in zip(*np.nonzero(bounds >= LEAST_SCORE)):
            columns = slice(block * ITEMS_PER_BLOCK, (block + 1) * ITEMS_PER_BLOCK)
            scores = self.weights[term[starts[k] : stops[k]], columns].sum(axis=0)
            for column in np.flatnonzero(scores >= LEAST_SCORE):
                found.append((int(passage[starts[k]]) * step, block * ITEMS_PER_BLOCK + int(column), float(scores[column])))
        return found

    def leaks(self, text: str | None) -> list[dict]:
        """Items whose words the text repeats in sequence, each with its best passage."""
        words = words_of(text)
        best: dict[int, dict] = {}
        for start, column, score in self.candidates(words):
            there = set(_ngrams(words[start : start + self.passage]))
            met = [g in there for g in self.ngrams[column]]
            cut = max(1, round(len(met) * (1 - ANSWER_SHARE)))
            if sum(met) / len(met) < LEAST_OVERLAP or best.get(column, {}).get("score", 0) >= score:
                continue
            question, answer = met[:cut], met[cut:] or met[-1:]
            best[column] = {
                "item_id": self.item_ids[column],
                "score": score,
                "question_overlap": sum(question) / len(question),
                "answer_overlap": sum(answer) / len(answer),
            }
        return list(best.values())


def build_index(items: list[tuple[int, list[str]]], found_in: dict[str, int], n_items: int, mean_words: float) -> ItemIndex:
    """Index these items under the collection's term counts ``found_in``."""
    terms = {t: k for k, t in enumerate(sorted({w for _, words in items for w in words}))}
    columns = -(-len(items) // ITEMS_PER_BLOCK) * ITEMS_PER_BLOCK
    weights = np.zeros((len(terms), columns), np.float32)
    for column, (_, words) in enumerate(items):
        longer = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(words) / mean_words)
        for word, n in Counter(words).items():
            rare = math.log(1 + (n_items - found_in[word] + 0.5) / (found_in[word] + 0.5))
            weights[terms[word], column] = rare * n * (SATURATION + 1) / (n + longer)
        weights[:, column] /= weights[:, column].sum()
    longest = max(len(words) for _, words in items)
    block_most = weights.reshape(len(terms), -1, ITEMS_PER_BLOCK).max(axis=2)
    return ItemIndex(terms, weights, block_most, [i for i, _ in items], [_ngrams(w) for _, w in items], 2 * max(32, longest))


def item_indexes(items: DataFrame) -> list[ItemIndex]:
    """Indexes of a bounded number of items each, under the counts of all items.

    Items without words, or without an ``item_id``, cannot leak and are left out.
    """
    split = F.pandas_udf(lambda texts: texts.map(words_of), "array<string>")
    rows = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), split("text").alias("words")).where("size(words) > 0")
    n_items, mean_words = rows.agg(F.count("*"), F.avg(F.size("words"))).first()
    shards = -(-n_items // ITEMS_PER_INDEX)
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("item_id"), F.lit(max(1, shards))))
    terms = dealt.select("shard", F.explode(F.array_distinct("words")).alias("term"))
    found_in = terms.groupBy("term").agg(F.count("*").alias("n"))
    indexes = []
    for shard in range(shards):  # one index at a time on the driver
        own = dealt.where(F.col("shard") == shard).orderBy("item_id").select("item_id", "words").collect()
        counts = found_in.join(terms.where(F.col("shard") == shard).select("term").distinct(), "term").collect()
        if own:
            indexes.append(build_index([tuple(r) for r in own], {r["term"]: r["n"] for r in counts}, n_items, mean_words))
    return indexes


def with_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``leaks``: the items that each text repeats.

    A null or empty text repeats none; without items the lists are empty.  A
    column that is already called ``leaks`` is replaced.
    """
    found = [F.array().cast(LEAKS)]
    for index in item_indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)  # ITEMS_PER_INDEX bounds its size

        @F.pandas_udf(LEAKS)
        def search(texts: pd.Series) -> pd.Series:
            return pd.Series([shared.value.leaks(t) for t in texts])

        found.append(search("text"))
    return docs.withColumn("leaks", F.concat(*found))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each benchmark item that it repeats."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leaks = with_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
