"""Learned classifiers, by their accuracy on held-out rows and their answers to odd ones."""

import random

import numpy as np

from aerolayer.llm.language_id import _gradients, fit_languages, learn_languages, with_language
from aerolayer.llm.toxicity import fit_toxicity


def _texts(seed, letters, n, insult=None):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(letters, k=draw.randint(2, 7)))
    for _ in range(n):
        words = [word() for _ in range(draw.randint(20, 80))]
        for _ in range(4 if insult else 0):
            words.insert(draw.randrange(len(words)), insult)
        yield " ".join(words)


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    shapes = [(256, 36), (12, 36), (256, 36), (12, 36), (24, 3), (3,)]
    weights = [draw.standard_normal(s) * 0.3 for s in shapes]
    data, wanted = draw.integers(97, 100, (5, 4)), np.array([0, 1, 2, 1])

    def loss(ws):
        from aerolayer.llm.language_id import _read, _softmax

        ahead = np.stack(list(_read(data, ws[0], ws[1])))
        back = np.stack(list(_read(data[::-1], ws[2], ws[3])))[::-1]
        p = _softmax(np.concatenate([ahead, back], axis=1).transpose(0, 2, 1) @ ws[4] + ws[5])
        return -np.log(p[:, np.arange(4), wanted]).mean()

    found = _gradients(weights, data, wanted)
    for k, at in ((0, (98, 5)), (0, (97, 30)), (1, (2, 20)), (2, (98, 30)), (3, (4, 3)), (4, (3, 1)), (5, (2,))):
        up, down = [w.copy() for w in weights], [w.copy() for w in weights]
        up[k][at] += 1e-3
        down[k][at] -= 1e-3
        assert abs((loss(up) - loss(down)) / 2e-3 - found[k][at]) < 1e-4


def test_languages_of_held_out_texts(spark):
    rows = [(k, t, lang) for lang, letters in (("aa", "abcdeo"), ("bb", "xyzuie")) for k, t in enumerate(_texts(lang, letters, 60))]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, None, 9), (2, "", 9), (3, "12 !", 9), (4, next(_texts(7, "abcdeo", 1)), 9), (5, next(_texts(8, "xyzuie", 1)) * 50, 9)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in with_language(spark.createDataFrame(odd, "doc_id long, text string, score int"), model).collect()}
    assert [got[k][0] for k in range(1, 6)] == ["und", "und", "und", "aa", "bb"]
    assert got[1][1] == 0 and got[4][1] > 0.8
    assert fit_languages([], []).predict(["text"])[0] == ["und"]


def test_toxic_texts_score_higher_than_clean_ones(spark):
    texts = [*_texts(1, "abcdefgh", 200), *_texts(2, "abcdefgh", 100, insult="zzyzx")]  # a made-up insult
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k >= 200)) for k in range(300)] + [(0, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    new = [*_texts(3, "abcdefgh", 20), *_texts(4, "abcdefgh", 20, insult="zzyzx"), None, "", "?"]
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(new)], "doc_id long, text string, features string")
    scores = {r.doc_id: r.score for r in model.score(frame).collect()}
    assert max(scores[k] for k in [*range(20), 40, 41, 42]) < 0.3 < 0.7 < min(scores[k] for k in range(20, 40))
    assert fit_toxicity(docs, labels.where("false")).score(frame).where("score <> 0").isEmpty()
