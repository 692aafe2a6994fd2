"""Similarity joins of texts and vectors, against all pairs compared one by one."""

import random

import numpy as np

from aerolayer.llm.embedding_links import similar_vectors
from aerolayer.llm.groups import connected_components
from aerolayer.llm.ngram_join import similar_documents


def _classes(ids, linked):
    """Smallest id reachable, by repeated search."""
    found = {}
    for start in ids:
        seen, todo = {start}, [start]
        while todo:
            for x in linked[todo.pop()] - seen:
                seen.add(x)
                todo.append(x)
        found[start] = min(seen)
    return found


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), "test").collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_similar_texts_are_all_linked(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts = [None, "", "  ", "short text", "Short  text"]  # made up for the test, like the edited copies below
    for _ in range(12):
        base = [word() for _ in range(draw.randint(5, 120))]
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts.append(texts[-1])
    grams = []
    for t in texts:
        w = (t or "").lower().split()
        grams.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    linked = {i: {j for j in range(len(texts)) if i != j and grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])} for i in range(len(texts))}
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_links int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs).collect()}
    classes = _classes(range(len(texts)), linked)
    assert got == {k: (classes[k], len(linked[k])) for k in range(len(texts))}
    assert similar_documents(docs.where("false")).count() == 0


def test_close_vectors_are_linked_and_odd_ones_are_not(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((60, 16))
    close = base[:20] + 0.05 * draw.standard_normal((20, 16))
    rows = [*base.tolist(), *close.tolist(), base[0].tolist(), (2 * base[1]).tolist()]
    x = np.array(rows)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    linked = {i: set(np.flatnonzero(near[i])) - {i} for i in range(len(rows))}
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    vectors = spark.createDataFrame([(k, v) for k, v in enumerate(rows + odd)], "vec_id long, embedding array<double>")
    classes = _classes(range(len(rows)), linked)
    want = {k: (len(linked[k]), classes[k], classes[k] == k) for k in range(len(rows))} | {k: (0, k, True) for k in range(len(rows), len(rows) + len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(vectors).collect()} == want
