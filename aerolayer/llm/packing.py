"""Packing of whole documents into training sequences of a fixed length.

The packing is planned on counts, not on rows.  Pieces of equal length are
interchangeable, so a histogram with one bin per length describes the whole
job however many documents there are.  The plan names patterns of lengths that
fill a sequence, each with a number of repeats; every piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolayer.llm.storage import written
from aerolayer.llm.token_ids import default_tokenizer, text_encoder

#: Id that ends each document.
END_ID = 2
SEQUENCE_TOKENS = 1024
#: Pieces that a task holds before it passes them on.
YIELDED_PIECES = 2000


def _largest_pair(free: np.ndarray, gap: int) -> tuple[int, int] | None:
    """Two available lengths that sum to ``gap``, with the longest possible first one."""
    first = np.arange(gap - 1, (gap - 1) // 2, -1)
    fits = (free[first] > 0) & (free[gap - first] > np.where(first * 2 == gap, 1, 0))
    return (int(first[k]), int(gap - first[k])) if len(fits) and fits[k := int(fits.argmax())] else None


def _exact_fill(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that fill ``gap`` exactly."""
    if free[gap]:
        return (gap,)
    if pair := _largest_pair(free, gap):
        return pair
    for first in np.flatnonzero(free[1 : gap - 1])[::-1] + 1:
        free[first] -= 1
        pair = _largest_pair(free, gap - int(first))
        free[first] += 1
        if pair:
            return (int(first), *pair)
    return None


def _best_fit(free: np.ndarray, gap: int) -> tuple[int, ...]:
    """The longest available length that fits, again and again."""
    chosen = []
    while gap and len(fits := np.flatnonzero(free[1 : gap + 1])):
        chosen.append(int(fits[-1]) + 1)
        free[chosen[-1]] -= 1
        gap -= chosen[-1]
    for length in chosen:
        free[length] += 1
    return tuple(chosen)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each.

    Starting from the longest pieces, a gap is filled exactly by a single, a
    pair or a triple of available lengths where there is one, else by best
    fit.  A pattern repeats until one of its lengths runs out, so there are
    never more patterns than a small multiple of ``size``.
    """
    free = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        free[length] = n
    plan = []
    for exact in (True, False):
        for longest in range(size, 0, -1):
            while free[longest]:
                free[longest] -= 1
                gap = size - longest
                rest = () if not gap else _exact_fill(free, gap) if exact else _best_fit(free, gap)
                free[longest] += 1
                if rest is None:
                    break
                pattern = (longest, *rest)
                repeats = min(int(free[x]) // k for x, k in Counter(pattern).items())
                plan.append((pattern, repeats))
                for x in pattern:
                    free[x] -= repeats
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Ranges of ranks per length: (length, first rank, end rank, first sequence, offset)."""
    used: Counter[int] = Counter()
    ranges, sequence = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            ranges.append((length, used[length], used[length] + repeats, sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    return ranges


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Cut each document's ids, with the end id, into pieces of at most ``size``.

    Only documents longer than ``size`` are cut, and only their first piece is
    shorter.  ``chunk`` and ``nth`` number the pieces of one length within the
    task that made them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, chunk = text_encoder(tokenizer), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        end = np.array([end_id], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "chunk", "nth"]
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + end
                start, stop = 0, (len(ids) // 4 - 1) % size + 1
                piece = 0
                while start * 4 < len(ids):
                    part = ids[start * 4 : stop * 4]
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), part, chunk, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + size, piece + 1
                if len(rows) >= YIELDED_PIECES:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary, chunk long, nth long",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Place every document in a sequence of at most ``size`` tokens.

    Returns one row per piece: its document, number and start, its ids (little
    -endian unsigned 32-bit) with their CRC-32, and its sequence and offset
    there.  A null or empty text is a piece that holds the end id alone; an
    empty table gives no rows.  Repeated rows are packed each on their own,
    and columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer or default_tokenizer(), size, end_id), "pieces")
    by_chunk = pieces.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = by_chunk.select(
        "length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank")
    )
    # One row per length, so at most ``size`` rows reach the driver.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    ranges = spark.createDataFrame(
        places(plan_sequences(counts, size)),
        "length long, from_rank long, to_rank long, first_sequence long, offset long",
    )
    ranked = pieces.join(first_ranks, ["length", "chunk"]).withColumn("rank", F.col("first_rank") + F.col("nth"))
    here = (ranked["length"] == ranges["length"]) & F.col("rank").between(F.col("from_rank"), F.col("to_rank") - 1)
    # The plan has a few rows per length, whatever the number of documents.
    return ranked.join(F.broadcast(ranges), here).select(
        "doc_id",
        "piece",
        "start",
        ranked["length"],
        "ids_crc32",
        "ids",
        (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"),
        "offset",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all pieces of ``documents`` in sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("ids")
