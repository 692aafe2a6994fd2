"""Runs of repeated words, against every period tried at every place."""

import random

from aerolayer.llm.periodic_runs import periodic_runs, repetition_report


def _runs(words):
    """Start, period and length of each run, by comparing words one period apart."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(12, 2 * period):
                smallest.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((start, period, length) for (start, length), period in smallest.items())


def _text(draw):
    kind = draw.random()
    if kind < 0.3:
        return [draw.choice("ab") for _ in range(draw.randint(0, 150))]
    if kind < 0.5:
        return (["a"] * draw.randint(1, 40) + ["x"]) * draw.randint(1, 6)
    if kind < 0.6:
        return [str(draw.randint(0, 40)) for _ in range(draw.randint(0, 300))]
    parts = [[draw.choice("abcdefgh") for _ in range(draw.randint(1, 60))] * draw.randint(1, 6) for _ in range(4)]
    return [w for p in parts for w in p[: draw.randint(1, 250)]]


def test_all_runs_are_found(spark):
    draw = random.Random(8)
    texts = [" \t".join(_text(draw)) for _ in range(300)]
    texts += ["word " * 30_000, "", " \n ", None, "café x " * 9]  # a no-break space parts no words
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(rows).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        want = [(0, 1, 30_000)] if len(words) == 30_000 else _runs(words)
        assert [(r.start, r.period, r.length) for r in got[k].runs] == want
        repeated = {p for start, period, length in want for p in range(start + period, start + length)}
        assert got[k].collapsed == b" ".join(w for p, w in enumerate(words) if p not in repeated).decode()


def test_the_longest_run_is_reported_and_odd_rows_are_answered(spark):
    rows = [(1, "a b " * 8 + "c " * 16), (1, "a b " * 8 + "c " * 16), (None, "x " * 12), (2, None)]
    got = repetition_report(spark.createDataFrame(rows, "doc_id int, text string"))
    found = sorted(got.select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 2, 0, 16, 2, 8000)] * 2 + [(2, 0, None, None, None, None), (None, 1, 0, 12, 1, 12000)]
    assert repetition_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
