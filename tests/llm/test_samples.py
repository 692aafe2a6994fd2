"""Rows drawn by hash: always the number asked for, whatever the size of the table."""

from aerolayer.llm.samples import hash_bits, smallest_hashes


def test_huge_tables_still_give_the_rows_asked_for():
    total = 50_000_000_000
    by_bits = {bits: total >> (64 - bits) for bits in range(1, 64)}
    bits = hash_bits(by_bits, 8_000)
    assert 8_000 <= sum(n for b, n in by_bits.items() if b <= bits) <= 2 * 8_000 + 64


def test_draws_the_same_rows_from_any_partitioning(spark):
    rows = spark.range(5_000).selectExpr("id AS doc_id", "id % 3 AS kind")
    drawn = {r.doc_id for r in smallest_hashes(rows, "doc_id", 300).collect()}
    assert len(drawn) == 300
    assert drawn == {r.doc_id for r in smallest_hashes(rows.repartition(7), "doc_id", 300).collect()}


def test_small_empty_and_repeated_tables_are_taken_as_they_are(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,)], "doc_id long")
    assert smallest_hashes(rows, "doc_id", 10).count() == 4
    assert smallest_hashes(rows, "doc_id", 2).count() == 2
    assert smallest_hashes(rows.where("doc_id > 5"), "doc_id", 10).count() == 0
