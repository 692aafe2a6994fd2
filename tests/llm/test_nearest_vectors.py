"""Vector search, against the inner products of all pairs."""

import numpy as np
import pytest

from aerolayer.llm import nearest_vectors as search


def _nearest(vectors, queries, neighbours):
    """Rank, id and score of the best rows for each query, by comparing all."""
    best = {}
    for name, q in queries:
        scores = [(-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != name and len(v) == len(q)]
        best[name] = [(rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:neighbours])]
    return best


def _found(frame):
    best = {}
    for r in sorted(frame.collect(), key=lambda r: r["rank"]):
        best.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return best


@pytest.mark.parametrize("cell_rows", [8192, 100])
def test_neighbours_of_vectors_of_any_length(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(search, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(search, "QUERY_ROWS", cell_rows)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 12))
    points = centres[draw.integers(0, 30, 2500)] + 0.3 * draw.standard_normal((2500, 12))
    points *= draw.uniform(0.1, 40, (2500, 1))
    points[1000:1700] = points[1000]  # one vector holds a large part of the table
    vectors = list(enumerate(points.tolist()))
    frame = spark.createDataFrame([(k, v, "x") for k, v in vectors], "vec_id long, embedding array<double>, score string")
    got = _found(search.nearest_vectors(frame, frame.where("vec_id % 20 = 0")))
    want = _nearest(vectors, vectors[::20], 20)
    assert got.keys() == want.keys()
    assert all([r for r, *_ in got[q]] == list(range(1, 21)) for q in got)
    hits = sum(len({i for _, i, _ in got[q]} & {i for _, i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    scores = {q: dict((i, s) for _, i, s in _nearest(vectors, [(q, points[q].tolist())], 2500)[q]) for q in list(got)[:10]}
    assert all(scores[q][i] == pytest.approx(s, rel=1e-12, abs=1e-9) for q in scores for _, i, s in got[q])


def test_odd_vectors_take_no_part_and_few_rows_are_all_returned(spark):
    sound = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 5.0]), (4, [-1.0, 0.0]), (5, [1.0, 1.0, 1.0]), (6, [2.0, 0.0, 0.0])]
    odd = [(7, None), (8, []), (9, [0.0, 0.0]), (10, [None, 1.0]), (11, [float("nan"), 1.0]), (12, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(sound + odd, "vec_id long, embedding array<double>")
    assert _found(search.nearest_vectors(frame, frame, 3)) == _nearest(sound, sound, 3)
    assert _found(search.nearest_vectors(frame, frame, 1)) == _nearest(sound, sound, 1)
    assert search.nearest_vectors(frame.where("false"), frame).count() == 0
    assert search.nearest_vectors(frame, frame.where("false")).count() == 0
