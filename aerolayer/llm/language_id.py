"""Language of whole texts, by a bidirectional recurrent network over their bytes.

Gated recurrent units read each stretch of bytes from both ends and label every
position; a document's probabilities are the mean over its positions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.llm.samples import smallest_hashes
from aerolayer.llm.toxicity import in_fold

#: Units per direction, bytes that the network reads at a stretch, and stretches read side by side.
UNITS, STRETCH, SIDE_BY_SIDE = 12, 64, 1024
#: Labelled documents that a model learns from, and the characters drawn from each.
LEARN_ROWS, LEARN_CHARS = 8_000, 256
STEPS, BATCH, RATE = 400, 256, 0.02
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(bytes_: np.ndarray, table: np.ndarray, inner: np.ndarray, keep: list | None = None):
    """Run one direction over columns of bytes; yields the state after each position.

    States have a row per unit and a column per stretch, so that every step
    works on long rows.
    """
    n = len(inner)
    state = np.zeros((n, bytes_.shape[1]), np.float32)
    for now in bytes_:
        given, own = np.ascontiguousarray(table[now].T), inner.T @ state
        gates = _sigmoid(given[: 2 * n] + own[: 2 * n])
        update, reset = gates[:n], gates[n:]
        new = np.tanh(given[2 * n :] + reset * own[2 * n :])
        before, state = state, new + update * (state - new)
        if keep is not None:
            keep.append((before, update, reset, new, own[2 * n :]))
        yield state


def _softmax(x: np.ndarray, axis: int = -1) -> np.ndarray:
    e = np.exp(x - x.max(axis=axis, keepdims=True))
    return e / e.sum(axis=axis, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and weights: per direction a byte table and inner weights, then the output's."""

    languages: list[str]
    weights: list[np.ndarray]

    def stretches(self, bytes_: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Summed probabilities over the positions ``inside`` of each column of bytes."""
        ahead, ahead_inner, back, back_inner, out, shift = self.weights
        n = len(ahead_inner)
        states = np.stack(list(_read(bytes_, ahead, ahead_inner)))
        total = np.zeros((len(self.languages), bytes_.shape[1]), np.float32)
        for k, state in zip(range(len(bytes_) - 1, -1, -1), _read(bytes_[::-1], back, back_inner)):
            total += _softmax(out[:n].T @ states[k] + out[n:].T @ state + shift[:, None], axis=0) * inside[k]
        return total.T

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its probability for each whole text; unknown where there is no letter."""
        known = [k for k, t in enumerate(texts) if t and _LETTER.search(t)]
        data = [texts[k].encode("utf-8", "replace") for k in known]
        counts = np.array([-(-len(d) // STRETCH) for d in data], int)
        joined = np.frombuffer(b"".join(d.ljust(n * STRETCH, b"\0") for d, n in zip(data, counts)), np.uint8).reshape(-1, STRETCH)
        sums = [
            self.stretches(part.T, (part.T != 0).astype(np.float32))
            for part in (np.ascontiguousarray(joined[k : k + SIDE_BY_SIDE]) for k in range(0, len(joined), SIDE_BY_SIDE))
        ]
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known:
            shares = np.add.reduceat(np.concatenate(sums).astype(np.float64), np.cumsum(counts) - counts)
            shares /= shares.sum(axis=1, keepdims=True)
            for k, share in zip(known, shares):
                languages[k], scores[k] = self.languages[int(share.argmax())], min(1.0, float(share.max()))
        return languages, scores


def _gradients(weights: list[np.ndarray], bytes_: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time of the mean cross entropy over all positions."""
    ahead, ahead_inner, back, back_inner, out, shift = weights
    n, kept = len(ahead_inner), ([], [])
    one = np.stack(list(_read(bytes_, ahead, ahead_inner, kept[0])))
    two = np.stack(list(_read(bytes_[::-1], back, back_inner, kept[1])))[::-1]
    both = np.concatenate([one, two], axis=1).transpose(0, 2, 1)
    wrong = _softmax(both @ out + shift)
    wrong[:, np.arange(len(wanted)), wanted] -= 1
    wrong /= wrong.shape[0] * wrong.shape[1]
    states = wrong @ out.T
    found = []
    for direction, (inner, steps) in enumerate(((ahead_inner, kept[0]), (back_inner, kept[1]))):
        given = states[:, :, n:][::-1] if direction else states[:, :, :n]
        read = bytes_[::-1] if direction else bytes_
        table, moved = np.zeros((256, 3 * n), np.float32), np.zeros_like(inner)
        flow = np.zeros_like(steps[0][0].T)
        for k in range(len(steps) - 1, -1, -1):
            before, update, reset, new, own = (x.T for x in steps[k])
            flow = flow + given[k]
            to_new = flow * (1 - update) * (1 - new * new)
            to_update = flow * (before - new) * update * (1 - update)
            to_reset = to_new * own * reset * (1 - reset)
            np.add.at(table, read[k], np.concatenate([to_update, to_reset, to_new], axis=1))
            inwards = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            moved += before.T @ inwards
            flow = flow * update + inwards @ inner.T
        found += [table, moved]
    return [*found, both.reshape(-1, 2 * n).T @ wrong.reshape(-1, wrong.shape[2]), wrong.sum(axis=(0, 1))]


def fit_languages(texts: list[str], languages: list[str], steps: int = STEPS, seed: int = 3) -> LanguageModel:
    """Train on random stretches of these texts, by Adam."""
    names = sorted(set(languages))
    draw = np.random.default_rng(seed)
    shapes = [(256, 3 * UNITS), (UNITS, 3 * UNITS)] * 2 + [(2 * UNITS, len(names)), (len(names),)]
    weights = [(draw.standard_normal(s) * 0.2).astype(np.float32) for s in shapes]
    if len(names) < 2:
        return LanguageModel(names or [UNKNOWN], [*weights[:4], np.zeros((2 * UNITS, 1), np.float32), np.zeros(1, np.float32)])
    data = [t.encode("utf-8", "replace") for t in texts]
    usable = [k for k, d in enumerate(data) if len(d) >= STRETCH] or list(range(len(data)))
    wanted = np.array([names.index(x) for x in languages])
    slow, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = draw.choice(usable, BATCH)
        starts = [draw.integers(0, max(1, len(data[k]) - STRETCH + 1)) for k in rows]
        batch = np.stack([np.frombuffer(data[k][s : s + STRETCH].ljust(STRETCH, b" "), np.uint8) for k, s in zip(rows, starts)]).T
        rate = RATE * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, _gradients(weights, batch, wanted[rows]), slow, spread):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(names, weights)


def learn_languages(docs: DataFrame, learn_rows: int = LEARN_ROWS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of at most ``learn_rows`` documents, drawn by a hash.

    A stretch of at most 256 characters is taken from a place in each that the hash decides.
    """
    marked = docs.where("lang IS NOT NULL AND length(trim(text)) > 0")
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - LEARN_CHARS)) + 1
    stretches = marked.select("doc_id", F.substr("text", place, F.lit(LEARN_CHARS)).alias("text"), "lang")
    rows = smallest_hashes(stretches, "doc_id", learn_rows).toPandas().sort_values(["doc_id", "lang", "text"])
    return fit_languages(rows["text"].tolist(), rows["lang"].tolist())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score``, its probability.

    A text that is null or has no letter is ``und`` with a score of 0.  Columns
    already called so are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("lang_pred", "score"), model.predict(texts.tolist()))))

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(F.struct(*kept).alias("row"), predict("text").alias("found")).select("row.*", "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, by a model that never saw a held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs.where(~in_fold("doc_id", 4, 2)).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
