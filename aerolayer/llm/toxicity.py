"""Toxicity scores from gradient-boosted trees over dense text features.

The lexicon, the trees and the isotonic calibration are learned from labelled
documents; whole texts are then scored where they lie.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.llm.samples import smallest_hashes

#: Labelled documents that a model learns from, and the longest of them in characters.
LEARN_ROWS, LEARN_CHARS = 6_000, 20_000
#: A term is toxic from so many different neighbours in toxic texts, and this ratio of its rates.
LEAST_NEIGHBOURS, LEAST_RATIO = 5, 8.0
STEM_LETTERS = (4, 5)
#: Scores from here on count as toxic.
TOXIC_FROM = 0.7

#: Words that address the reader, in the languages of the collection.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos "
    "du dich dir dein deine ihr euch euer sie tú ti usted ustedes tus su vosotros".split()
)
#: Characters written in place of a letter.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": ""})
_WORD = re.compile(r"[^\W_]+")
_DISGUISED = re.compile(r"(?:[^\W\d_]+[0134578@$!*]+)+[^\W\d_]+")
_SHOUTED = re.compile(r"[!?]{2,}")


def _terms(word: str) -> list[str]:
    """The word itself and its stems; a stem ends with a hyphen."""
    return [word, *[f"{word[:n]}-" for n in STEM_LETTERS if len(word) > n]]


def learn_lexicon(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Terms that lean to toxic texts, with the logarithm of their rates' ratio.

    A term counts once for each different word before it, so passages that
    many documents copy from one another add no weight.
    """
    often = Counter(t for x, y in zip(texts, toxic) if y for w in set(_WORD.findall(x.lower())) for t in _terms(w))
    often = {t for t, n in often.items() if n >= LEAST_NEIGHBOURS}
    seen: tuple[dict[str, set[int]], ...] = ({}, {})
    for wanted in (1, 0):  # other texts matter only for terms found in toxic ones
        for text, label in zip(texts, toxic):
            if label != wanted:
                continue
            before = ""
            for word in _WORD.findall(text.lower()):
                for term in _terms(word):
                    if term in often and (wanted or len(seen[1].get(term, ())) >= LEAST_NEIGHBOURS):
                        seen[wanted].setdefault(term, set()).add(hash(before))
                before = word
    size = Counter(toxic)
    lexicon = {}
    for term, neighbours in seen[1].items():
        ratio = (len(neighbours) / (size[1] + 1)) / ((len(seen[0].get(term, ())) + 0.5) / (size[0] + 1))
        if len(neighbours) >= LEAST_NEIGHBOURS and ratio >= LEAST_RATIO:
            lexicon[term] = math.log(ratio)
    return lexicon


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Densities of one whole text; all zero where there is no word."""
    text = text or ""
    words = _WORD.findall(text.lower())
    if not words:
        return [0.0] * 12
    weigh = lexicon.get
    hits = [(k, w) for k, word in enumerate(words) if (w := weigh(word, 0.0) or weigh(word[:5] + "-", 0.0) or weigh(word[:4] + "-", 0.0))]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - 4) : k + 5]) for k, _ in hits)
    disguised = [x.lower().translate(LOOKALIKES) for x in _DISGUISED.findall(text)]
    n, chars = len(words), len(text)
    weights = [w for _, w in hits]
    return [
        len(hits) / n,
        math.log1p(len(hits)),
        sum(weights) / n,
        max(weights, default=0.0),
        float(len({words[k] for k, _ in hits})),
        near / n,
        sum(map(str.isupper, text)) / chars if not text.islower() else 0.0,
        (text.count("!") + text.count("?")) / chars,
        len(_SHOUTED.findall(text)) / n,
        len(disguised) / n,
        float(sum(x in lexicon for x in disguised)),
        math.log1p(n),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon with its trees and calibration."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame) -> DataFrame:
        """All rows and columns of ``docs`` with ``score``, from 0 to 1.

        A null or empty text is scored like one without any toxic sign.  A
        column that is already called ``score`` is replaced.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def measure(texts: pd.Series) -> pd.Series:
            return pd.Series([text_features(t, lexicon) for t in texts])

        kept = [c for c in docs.columns if c != "score"]
        rows = docs.select(F.struct(*kept).alias("row"), array_to_vector(measure("text")).alias("features"))
        scored = self.calibration.transform(self.trees.transform(rows))
        return scored.select("row.*", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_rows: int = LEARN_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks in its column ``toxic``.

    At most ``learn_rows`` documents are drawn, by a hash of ``doc_id``; one
    that is marked both ways counts as toxic.  The calibration is learned from
    every fourth of them, which neither the lexicon nor the trees have seen.
    Without four of each kind among them, every score is the share of toxic ones.
    """
    spark = docs.sparkSession
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    drawn = smallest_hashes(marked, "doc_id", learn_rows)
    # The drawn labels number ``learn_rows`` at most, so their size is bounded.
    rows = (
        docs.select("doc_id", "text")
        .where((F.length("text") <= LEARN_CHARS) & (F.length("text") > 0))
        .join(F.broadcast(drawn), "doc_id")
        .toPandas()
        .sort_values(["doc_id", "text"])
        .drop_duplicates("text")
    )
    texts, toxic = rows["text"].tolist(), rows["toxic"].astype(int).tolist()
    if min(toxic.count(0), toxic.count(1)) < 4:
        return ToxicityModel({}, None, None, float(np.mean(toxic)) if toxic else 0.0)
    # Both kinds are dealt out alike, so that few toxic texts are enough for either use.
    turn = {k: n for kind in (0, 1) for n, k in enumerate(k for k, y in enumerate(toxic) if y == kind)}
    learns = [k for k in range(len(toxic)) if turn[k] % 4 != 3]
    lexicon = learn_lexicon([texts[k] for k in learns], [toxic[k] for k in learns])
    measured = spark.createDataFrame(
        [(text_features(t, lexicon), float(y), turn[k] % 4 == 3) for k, (t, y) in enumerate(zip(texts, toxic))],
        "measures array<double>, label double, calibrates boolean",
    ).select(array_to_vector("measures").alias("features"), "label", "calibrates")
    measured = measured.coalesce(1).cache()
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.5, seed=7).fit(measured.where("NOT calibrates"))
    calibration = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    ).fit(trees.transform(measured.where("calibrates")).drop("prediction"))
    measured.unpersist()
    return ToxicityModel(lexicon, trees, calibration, float(np.mean(toxic)))


def in_fold(doc_id: str, folds: int, fold: int) -> F.Column:
    """Whether the CRC-32 of the id's text falls into this fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model that never saw the labels of a held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold("doc_id", 3, 1))
    scored = fit_toxicity(docs, labels).score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id",
        in_fold("doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
