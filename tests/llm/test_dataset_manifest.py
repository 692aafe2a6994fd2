"""Hash trees built by blocks, against the same trees built from sorted lists."""

import hashlib

from aerolayer.llm.dataset_manifest import dataset_manifest, verified_rows

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, slot string"


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, place):
    for level in levels[:-1]:
        first = place // 8 * 8
        yield level[first:place], level[place + 1 : first + 8]
        place //= 8


def _expected(rows, changed):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[lang] = _tree([_leaf(r) for r in by_lang[lang]])
    top = _tree([trees[x][-1][0] for x in langs])
    root, out = top[-1][0], []
    for number, lang in enumerate(langs):
        for place, row in enumerate(by_lang[lang]):
            way = [*_siblings(trees[lang], place), *_siblings(top, number)]
            folded = _leaf(changed.get(row[0], row))
            for before, after in way:
                folded = _hash([*before, folded, *after])
            proof = _hash(d for before, after in way for d in before + after)
            out.append((row[0], _leaf(row), trees[lang][-1][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


def test_trees_of_several_blocks_and_changed_rows(spark):
    # Ids far apart, negative ones and neighbours; one language alone fills two blocks.
    ids = [*range(5000), *range(-40, 0), *(k << 40 for k in range(1, 60))]
    rows = [(k, "s", None if k % 97 == 0 else "en" if abs(k) % 500 else f"lé{k}", k % 7, f"Text {k}", "x") for k in ids]
    rows += [(9000, None, "one", None, None, None), (9001, "", "ü", 0, "", "")]
    changed = {k: (*row[:4], "other", "") for k, *_ in rows for row in [next(r for r in rows if r[0] == k)] if k in (3, 4999, -7, 9000)}
    now = [changed.get(r[0], r) for r in rows]
    got = verified_rows(spark.createDataFrame(now, SCHEMA), dataset_manifest(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows, changed)


def test_repeated_and_null_ids_and_missing_rows(spark):
    rows = [(1, "a", "en", 1, "x", ""), (1, "a", "en", 1, "x", ""), (1, "b", "en", 1, "y", ""), (None, "a", "en", 1, "n", ""), (2, "a", "en", 1, "z", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    manifest = dataset_manifest(frame)
    assert sorted(map(tuple, verified_rows(frame, manifest).collect()), key=str) == _expected(rows, {})
    left = {(r.doc_id, r.leaf): r for r in verified_rows(frame.where("doc_id = 1"), manifest).collect()}
    assert [r.verified for (k, _), r in left.items() if k == 1] == [True, True]
    assert [(r.folded_root, r.verified) for (k, _), r in left.items() if k != 1] == [(None, False)] * 2


def test_no_rows_and_one_row(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert verified_rows(none, dataset_manifest(none)).count() == 0
    one = [(5, "a", None, 1, "x", "")]
    frame = spark.createDataFrame(one, SCHEMA)
    got = [tuple(r) for r in verified_rows(frame, dataset_manifest(frame)).collect()]
    assert got == _expected(one, {}) and got[0][1] == got[0][3]
