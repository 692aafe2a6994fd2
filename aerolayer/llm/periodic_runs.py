"""Stretches of text that repeat themselves word for word, such as lines pasted many times over.

A run of period q is a stretch of at least 2q words in which words q apart are
equal and which no neighbouring word extends.  Periods are searched scale by
scale.  At the scale of B words, every run of a period from 2B - 1 to 4B - 2
holds a whole aligned block of B words that occurs again one period later.
Block and following window are convolved, by an exact number-theoretic
transform, into the sum of squared differences at each distance: a sum of zero
marks an occurrence, and its distance is extended to the whole run.  The work
grows with n log^2 n, also for a text that is one word repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The least number of words in a run that is reported.
LEAST_WORDS = 12
#: Words looked at together; a longer text is taken alone, and whole.
WORDS_AT_ONCE = 400_000
#: Numbers transformed together.
_CELLS = 1 << 17
#: Primes 1 + k * 2**m for transforms and hashes, each with a generator of its multiplicative group.
_PRIME, _GENERATOR = 998_244_353, 3
_SECOND_PRIME = 469_762_049

RUNS_SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _mod(x: np.ndarray, prime: int = _PRIME) -> np.ndarray:
    p = np.uint64(prime)
    return x - (x // p) * p


@lru_cache(maxsize=None)
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of the root of unity of order ``2 * half``."""
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
    return _powers(pow(root, -1, _PRIME) if inverse else root, half, _PRIME)


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, _mod(out * np.uint64(pow(base, len(out), prime)), prime)])
    return out[:count]


def _transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, results in bit-reversed order."""
    rows, size = x.shape
    half = size // 2
    while half:
        pairs = x.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([_mod(a + b), _mod((a + np.uint64(_PRIME) - b) * _twiddles(half, False))], axis=2)
        half //= 2
    return x.reshape(rows, size)


def _restore(x: np.ndarray) -> np.ndarray:
    """The inverse of ``_transform``."""
    rows, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], _mod(pairs[:, :, 1] * _twiddles(half, True))
        x = np.stack([_mod(a + b), _mod(a + np.uint64(_PRIME) - b)], axis=2)
        half *= 2
    return _mod(x.reshape(rows, size) * np.uint64(pow(size, -1, _PRIME)))


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences (modulo the prime) of each block at every place of its window."""
    rows, width = blocks.shape
    places = windows.shape[1] - width + 1
    size = 1 << (windows.shape[1] + width - 2).bit_length()
    padded = np.zeros((2, rows, size), np.uint64)
    padded[0, :, :width], padded[1, :, : windows.shape[1]] = blocks[:, ::-1], windows
    products = _restore(_mod(_transform(padded[0]) * _transform(padded[1])))[:, width - 1 : width - 1 + places]
    squares = np.zeros((rows, windows.shape[1] + 1), np.uint64)
    np.cumsum(_mod(windows * windows), axis=1, out=squares[:, 1:])
    own = _mod(blocks * blocks).sum(axis=1, dtype=np.uint64)[:, None]
    moving = squares[:, width:] - squares[:, :places]
    return _mod(own + moving + np.uint64(2) * (np.uint64(_PRIME) - products))


class _Words:
    """Word numbers of several texts, each followed by a number found nowhere else."""

    def __init__(self, numbers: np.ndarray, ends: np.ndarray):
        self.numbers, self.ends, self.total = numbers, ends, len(numbers)
        self.end_of = np.repeat(ends, np.diff(ends, prepend=-1))
        size = self.end_of - np.repeat(np.concatenate([[0], ends[:-1] + 1]), np.diff(ends, prepend=-1))
        self.size_of = size
        spread = np.random.default_rng(11).integers(1, _PRIME, int(numbers.max()) + 1, dtype=np.uint64)
        self.values = spread[numbers]
        self.hashes = []
        for prime in (_PRIME, _SECOND_PRIME):
            powers = _powers(1_000_003, self.total + 1, prime)
            sums = np.zeros(self.total + 1, np.uint64)
            np.cumsum(_mod(_mod(self.values, prime) * powers[:-1], prime), out=sums[1:])
            self.hashes.append((prime, powers, _mod(sums, prime)))
        following = np.append(numbers[1:], 0)
        pairs = numbers * (int(numbers.max()) + 1) + following
        order = np.argsort(pairs, kind="stable")
        rank = np.cumsum(np.diff(pairs[order], prepend=pairs[order[0]]) != 0)
        self.pair_of = np.empty(self.total, np.int64)
        self.pair_of[order] = rank * self.total
        self.pair_places = rank * self.total + order

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` equal those from ``b`` > ``a`` (two hashes of 30 bits)."""
        equal = np.ones(len(a), bool)
        for prime, powers, sums in self.hashes:
            p = np.uint64(prime)
            first, second = sums[a + length] + p - sums[a], sums[b + length] + p - sums[b]
            equal &= _mod(_mod(first, prime) * powers[b - a], prime) == _mod(second, prime)
        return equal

    def returning(self, starts: np.ndarray, least: int, most: int) -> np.ndarray:
        """Block starts whose first two words occur again at a distance from ``least`` to ``most``."""
        wanted = self.pair_of[starts] + starts
        found = np.searchsorted(self.pair_places, wanted + least)
        there = self.pair_places[np.minimum(found, self.total - 1)]
        return starts[(there >= wanted + least) & (there <= wanted + most)]


def _longest(fits, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each element the greatest length between ``low`` and ``high`` that fits; ``low`` does."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_] + 1) // 2
        good = fits(open_, middle)
        low[open_] = np.where(good, middle, low[open_])
        high[open_] = np.where(good, high[open_], middle - 1)
    return low


def _extended(words: _Words, at: np.ndarray, distance: np.ndarray, width: int) -> np.ndarray:
    """Start, end and period of the runs around blocks that occur again at these distances."""
    start_of_text = words.end_of[at] - words.size_of[at]
    right = _longest(
        lambda k, n: words.same(at[k], at[k] + distance[k], n), np.full(len(at), width), words.end_of[at] - at - distance
    )
    left = _longest(
        lambda k, n: words.same(at[k] - n, at[k] + distance[k] - n, n), np.zeros(len(at), np.int64), at - start_of_text
    )
    return np.stack([at - left, at + right + distance, distance], axis=1)


def _short_periods(numbers: np.ndarray, least_words: int) -> Iterator[np.ndarray]:
    """Runs of the periods 1 to 6, whose blocks of one or two words need no transform."""
    for period in range(1, min(7, len(numbers))):
        breaks = np.flatnonzero(numbers[period:] != numbers[:-period])
        breaks = np.concatenate([[-1], breaks, [len(numbers) - period]])
        long = np.flatnonzero(np.diff(breaks) - 1 >= max(least_words - period, period))
        yield np.stack([breaks[long] + 1, breaks[long + 1] + period, np.full(len(long), period)], axis=1)


def _kept(runs: list[np.ndarray]) -> np.ndarray:
    """Distinct stretches, each with its smallest period, by start and period."""
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_in(numbers: np.ndarray, ends: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """``start``, ``end`` and ``period`` of every run in texts given as word numbers.

    ``ends`` holds the place after each text, where a number stands that occurs nowhere else.
    """
    runs = [np.empty((0, 3), np.int64), *_short_periods(numbers, least_words)]
    words, width = _Words(numbers, ends), 4
    longest = int(words.size_of.max(initial=0))
    while 2 * (2 * width - 1) <= longest:
        least, most = 2 * width - 1, 4 * width - 2
        starts = np.arange(0, len(numbers), width)
        starts = starts[starts + least + width <= words.end_of[starts]]
        starts = words.returning(starts[words.size_of[starts] >= 2 * least], least, most)
        # Occurrences within a known run of a period up to the width are multiples of it, and no new run.
        covered, known = np.zeros(len(numbers), np.int64), np.concatenate(runs)
        known = known[known[:, 2] <= width]
        np.maximum.at(covered, known[:, 0], known[:, 1])
        covered = np.maximum.accumulate(covered)
        starts = starts[covered[starts] < starts + most + width]
        values = np.append(words.values, np.zeros(4 * width, np.uint64))
        at_once = max(1, _CELLS // (4 * width))
        for k in range(0, len(starts), at_once):
            part = starts[k : k + at_once]
            blocks = values[part[:, None] + np.arange(width)]
            windows = values[part[:, None] + np.arange(least, most + width)]
            block, place = np.nonzero(squared_differences(blocks, windows) == 0)
            at, distance = part[block], place + least
            new = (at + distance + width <= words.end_of[at]) & (covered[at] < at + distance + width)
            at, distance = at[new], distance[new]
            true = words.same(at, at + distance, np.full(len(at), width))
            found = _extended(words, at[true], distance[true], width)
            length = found[:, 1] - found[:, 0]
            runs.append(np.unique(found[length >= np.maximum(least_words, 2 * found[:, 2])], axis=0))
        width *= 2
    return _kept(runs)


def _described(ids: list, texts: list[list[bytes]], least_words: int) -> pd.DataFrame:
    """Runs and collapsed text of each list of words."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    flat = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    numbers = np.empty(int(ends[-1]) + 1, np.int64)
    is_word = np.ones(len(numbers), bool)
    is_word[ends] = False
    numbers[is_word] = flat.indices.to_numpy()
    numbers[ends] = len(flat.dictionary) + np.arange(len(ends))
    runs = runs_in(numbers, ends, least_words)
    changes = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(changes, runs[:, 0] + runs[:, 2], 1)
    np.add.at(changes, runs[:, 1], -1)
    kept = np.cumsum(changes[:-1]) == 0
    text_of = np.searchsorted(ends, runs[:, 0])
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    found, collapsed = [], []
    for k, words in enumerate(texts):
        first = int(ends[k] - sizes[k])
        mine = runs[bounds[k] : bounds[k + 1]].tolist()
        found.append([{"start": s - first, "length": e - s, "period": p} for s, e, p in mine])
        if mine:
            words = [words[j] for j in np.flatnonzero(kept[first : first + len(words)])]
        collapsed.append(b" ".join(words).decode())
    return pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "runs": found, "collapsed": collapsed})


def periodic_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every run of each whole text, and the text without its repetitions.

    Takes ``doc_id`` and ``text``, and leaves other columns aside; returns a row
    per row of ``doc_id``, ``runs`` (``start`` in words, ``length`` and
    ``period``, by start and period) and ``collapsed``, the words outside the
    repeated parts joined by one space.  Words are parted by ASCII white space.
    A null or blank text has no runs and collapses to the empty text; repeated
    rows are each answered.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, total = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text.encode().split() if isinstance(text, str) else []
                if ids and total + len(words) > WORDS_AT_ONCE:
                    yield _described(ids, texts, least_words)
                    ids, texts, total = [], [], 0
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(words)
                total += len(words) + 1
            if ids:
                yield _described(ids, texts, least_words)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(describe, RUNS_SCHEMA)


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and the collapsed text.

    Of equally long runs the one with the smallest start and then period
    counts; without runs ``start``, ``length``, ``period`` and
    ``exponent_milli`` (length over period, in thousandths) are null.
    """
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(documents).withColumn("longest", F.array_min(order))
    length, period = -F.col("longest.col1"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
