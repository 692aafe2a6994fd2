"""Token ids, their archives and packed sequences, against plain encoding and exact round trips."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolayer.llm.id_coder import _Model, decode_block, encode_block
from aerolayer.llm.packing import pack_documents, plan_sequences
from aerolayer.llm.storage import fresh_folder
from aerolayer.llm.token_archive import read_token_files, write_token_files
from aerolayer.llm.token_ids import _ASCII_PARTS, _PARTS, TextEncoder, default_tokenizer

DOCS = "doc_id long, text string, ids string"
# Made-up texts: null, empty, repeated, very long, and white space of all kinds.
TEXTS = [None, "", "one two, three.\nFour", "one two, three.\nFour", "a  b \t\n  c", "naïve « fin ».", "word " * 6000]


def test_pieces_give_the_ids_of_whole_texts():
    encoder = TextEncoder(default_tokenizer())
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "'s", "'", "1", "!", "don't", "\xa0", "<|endoftext|>", "中文", "\0", "»"]
    draw = random.Random(1)
    for text in ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)]:
        assert encoder.encode(text) == encoder._whole(text), repr(text)


def test_ascii_texts_part_in_the_same_places():
    draw, ascii_letters = random.Random(4), list(map(chr, range(128)))
    for text in ["".join(draw.choices(ascii_letters, k=40)) for _ in range(5000)]:
        assert _ASCII_PARTS.findall(text) == _PARTS.findall(text), repr(text)


@pytest.mark.parametrize("ids", [[], [5], [0] * 100, list(range(300)), random.Random(2).choices(range(50_000), k=3000), [1, 2, 3] * 30_000])
def test_coded_blocks_round_trip_and_show_damage(ids):
    data = encode_block(np.array(ids, np.uint32))
    assert decode_block(memoryview(data))[0].tolist() == ids
    if len(ids) > 1:
        with pytest.raises(ValueError, match="damaged"):
            decode_block(memoryview(data[:-1] + bytes([data[-1] ^ 1])))


def test_slots_lead_back_to_their_ids_as_the_model_learns():
    model, draw = _Model(300, 64), np.random.default_rng(3)
    for _ in range(40):
        ids = np.minimum(draw.geometric(0.05, 64), 299)
        model.predict()
        start, width = model.place(ids)
        assert (model.find(start) == ids).all() and (model.find(start + width - 1) == ids).all()
        assert (model.owners[model.table[ids]] == ids).all()
        model.learn(ids)


def test_archive_holds_all_documents_in_order(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], DOCS).repartition(3)
    folder = fresh_folder(spark, "test-archive")
    write_token_files(docs, folder)
    encoder, start = TextEncoder(default_tokenizer()), 0
    for row, text in zip(read_token_files(spark, folder).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = encoder._whole(text or "") + bytes(4)
        assert (row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += row.n_tokens


def test_packing_places_every_piece_without_gaps(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], DOCS)
    rows = sorted(pack_documents(docs).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends: Counter = Counter()
    for r in rows:
        assert r.offset == ends[r.sequence_id] and len(r.ids) == 4 * r.length
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024
    encoder, whole = TextEncoder(default_tokenizer()), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.get(r.doc_id, b"")) // 4
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.ids)
    assert whole == {k: encoder._whole(t or "") + b"\2\0\0\0" for k, t in enumerate(TEXTS)}
    assert pack_documents(docs.where(F.lit(False))).count() == 0


def test_plan_uses_each_length_once_and_fills_sequences():
    lengths = random.Random(3).choices(range(1, 1025), k=20_000)
    plan = plan_sequences(Counter(lengths), 1024)
    used: Counter = Counter()
    for pattern, repeats in plan:
        assert sum(pattern) <= 1024
        for x in pattern:
            used[x] += repeats
    assert used == Counter(lengths)
    assert sum(n for _, n in plan) <= 1.02 * sum(lengths) / 1024
