"""Secrets in text: passwords, keys and tokens, found by one automaton for all rules."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.llm.automaton import Automaton

BASE_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[secret]"
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _either_case(pattern: str) -> str:
    return re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", pattern)


_NAMES = "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key")))
#: Kind, pattern up to the part whose length decides, that part, and its least length.
RULES = (
    ("assign", rf"""(?:{_NAMES})["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12),
    ("access", "AKIA", "[A-Z0-9]", 14),
    ("hex", "", "[0-9a-f]", 16),
    ("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    ("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "-", 5),
)
KINDS = tuple(rule[0] for rule in RULES)
_EXACT = [re.compile(f"{head}({run}+)".encode()) for _, head, run, _ in RULES]


class SecretScanner:
    """Finds all secrets of a text; build it once and send it to the workers."""

    def __init__(self):
        # A head is rare enough, so only runs without one are counted in states.
        self.automaton = Automaton([f"{head}{run}{{{1 if head else least},}}".encode() for _, head, run, least in RULES])

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """Kind, start and end in characters, by start and then in the order of the rules.

        Per kind these are the leftmost matches that do not overlap, without
        those that are too short.
        """
        data = (text or "").encode("utf-8", "surrogatepass")
        found = []
        for begin, end, rules in self.automaton.regions(data):
            for k, (kind, _, _, least) in enumerate(RULES):
                if rules >> k & 1:
                    found += [(m.start(), k, m.end()) for m in _EXACT[k].finditer(data, begin, end) if m.end(1) - m.start(1) >= least]
        if not found:
            return []
        found.sort()
        if len(data) == len(text):
            return [(KINDS[k], a, b) for a, k, b in found]
        place = lambda at: len(data[:at].decode("utf-8", "surrogatepass"))
        return [(KINDS[k], place(a), place(b)) for a, k, b in found]


def with_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``secrets``, the spans found in each whole text.

    A null or empty text has none.  A column that is already called
    ``secrets`` is replaced.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner())

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scanner.value.spans(t)] for t in texts])

    return docs.withColumn("secrets", scan("text"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder.

    Texts without secrets stay as they are; ``n_chars``, where there is such a
    column, follows the new length.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner())

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            parts, at = [], 0
            for _, start, end in scanner.value.spans(text):
                if end > at:
                    parts += [text[at:start], PLACEHOLDER] if start >= at else []
                    at = end
            return "".join(parts) + text[at:] if parts else text

        return texts.map(clean)

    clean = docs.withColumn("text", redact("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and all spans of the secrets in each document."""
    found = with_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
