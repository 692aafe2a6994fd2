"""Secrets, benchmark items, web addresses and archives, against plain versions of each."""

import hashlib
import random
import re


from aerolayer.llm.decontamination import with_leaks
from aerolayer.llm.secret_scan import SecretScanner, redacted, with_secrets
from aerolayer.llm.storage import fresh_folder
from aerolayer.llm.url_filter import judge_addresses
from aerolayer.llm.web_archive import capture_index, merged, write_archives


def test_one_pass_finds_what_each_regex_finds():
    scanner, draw = SecretScanner(), random.Random(2)
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    # Made-up fragments of credentials.
    parts = ["password", "Token", "secret", "api_key", "=", ":", " ", "'", "abcdef0123", "é", "AKIA", "ZZ9Z", "==", "x/y", "\n", "0" * 15, "f"]
    for text in ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]:
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = ("assign", "access", "hex")
        assert [s for s in scanner.spans(text) if s[0] in kinds] == [(kinds[k], a, b) for a, k, b in sorted(want)], repr(text)


def test_redaction_keeps_clean_texts_and_columns(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "clean é text", 12), (4, "é token = 'abcdefabcdefabcdefabcdef' end", 41)]  # made-up token
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in redacted(docs).collect()}
    assert got == {1: (None, None), 2: ("", 0), 3: ("clean é text", 12), 4: ("é [secret]' end", 15)}
    assert with_secrets(docs.where("false")).count() == 0


def test_benchmark_items_are_found_anywhere_in_a_text(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    items = [" ".join(word() for _ in range(draw.randint(12, 50))) for _ in range(30)]  # made up for the test
    noise = lambda n: " ".join(word() for _ in range(n))
    docs = [(k, f"{noise(draw.randint(0, 300))} {item.upper()}. {noise(draw.randint(0, 300))}", "x") for k, item in enumerate(items)]
    docs += [(100, None, "x"), (101, "", "x"), (102, noise(5000), "x")]
    index = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string, leaks string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in with_leaks(frame, index).collect()}
    assert got == {k: [k] for k in range(30)} | {100: [], 101: [], 102: []}
    assert with_leaks(frame, index.where("false")).where("size(leaks) > 0").isEmpty()


def test_longest_rule_decides_and_templates_decide_the_rest(spark):
    urls = [None, "no scheme", "https://A.Example.org/es/1?x", "https://example.org/en/12", "http://x.org", "http://b.com/de/9#f", "x://b.com/fr/", "http://org/a"]
    urls += [f"http://s{k % 3}.com/de/{k}" for k in range(60)] + [f"http://s{k % 3}.com/fr/{k}" for k in range(60)]
    urls += [f"http://other.net/{x}/{k}" for x in ("de", "fr") for k in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_addresses(pages).collect()}
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(8)] == [
        ("", "", None), ("", "", None), ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("x.org", "", None), ("b.com", "/de/9", "com/de/"), ("b.com", "/fr/", "com/fr/"), ("org", "/a", "org/"),
    ]
    assert {got[k].verdict for k in range(len(urls) - 60, len(urls) - 30)} == {"block"}
    assert {got[k].verdict for k in range(len(urls) - 30, len(urls))} == {"allow"}
    assert judge_addresses(pages.where("false")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(1)
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted(draw.choices(range(50), k=draw.randint(0, 9))) for _ in range(k)]
        assert list(merged(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_archived_pages_read_back_whole(spark):
    long, other = "é" * 700 + "\r\n\r\nWARC/1.1\r\n", "b" * 1000
    pages = [(1, "http://b.org/x y", long), (2, None, None), (3, "http://a.org/\n", long), (4, "http://a.org/", "short"), (5, "u", "short"), (6, "http://a.org/", other)]
    folder = fresh_folder(spark, "test-pages")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    rows = capture_index(spark, folder).collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    digest = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == {
        i: (len((h or "").encode()), digest(h), "revisit" if i == 1 else "response", 3 if i == 1 else None) for i, _, h in pages
    }
