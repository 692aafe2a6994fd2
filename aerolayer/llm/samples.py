"""A fixed number of rows, drawn by the hash of their key, from tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_bits(rows_by_bits: dict[int, int], wanted: int) -> int:
    """The fewest bits such that ``wanted`` hashes have no more, or all hashes if there are fewer."""
    found = 0
    for bits in sorted(rows_by_bits):
        found += rows_by_bits[bits]
        if found >= wanted:
            return bits
    return 63


def smallest_hashes(rows: DataFrame, key: str, wanted: int) -> DataFrame:
    """The ``wanted`` rows whose keys have the smallest hashes, or all rows if there are fewer.

    Hashes are first counted by their length in bits, in 64 groups at most, so
    that about twice the wanted rows are sorted and not the table.
    """
    place = F.shiftrightunsigned(F.xxhash64(key), 1)
    counts = rows.groupBy(F.length(F.bin(place)).alias("bits")).agg(F.count("*").alias("n")).collect()
    bits = hash_bits({r["bits"]: r["n"] for r in counts}, wanted)
    return rows.where(F.length(F.bin(place)) <= bits).orderBy(place, *rows.columns).limit(wanted)
