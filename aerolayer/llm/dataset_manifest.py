"""Manifest of a dataset: hash trees that show for each row whether it is still what it was.

Every language has a tree over its documents in ascending id order, and their
tops have one above them.  A leaf's place comes from bitmaps and not from a
sort: tasks merge bitmaps of 64 ids, directories hold the number of rows before
each, and a leaf's rank is that number and the bits below its own.  Levels are
then reduced block by block, each block an array whose slots the ranks fill.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolayer.llm.storage import written

#: Nodes that one hash joins, and levels that a task reduces at once: 8**4 nodes to one.
FAN_OUT, LEVELS = 8, 4
BLOCK = FAN_OUT**LEVELS
#: Columns that a leaf covers, in order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: A bitmap holds 2**6 ids; a page of the directory, and a book of pages, 2**20 of the next smaller parts.
_BITMAP, _PAGE = 6, 20

_NODE = "tree string, slot long, digest string, of long"
_PATH = "path array<struct<before:string, after:string>>, top string"


def digest_of(parts: str) -> str:
    return hashlib.sha256(parts.encode()).hexdigest()


def leaf_digest() -> Column:
    """Hash of a row's values, each ``-`` if null and else its length in bytes, a colon and the value."""
    parts = []
    for name in LEAF_COLUMNS:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def leaves_of(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``leaf`` of each row."""
    return documents.select(F.col("doc_id").cast("long"), "lang", leaf_digest().alias("leaf"))


def ranked(leaves: DataFrame) -> DataFrame:
    """Leaves with ``slot``, their place by ``doc_id`` among those of their language.

    Null ids come first.  Only rows that share a bitmap with a repeated id are
    sorted, by id and digest.
    """
    words = leaves.groupBy("lang", F.shiftright("doc_id", _BITMAP).alias("word")).agg(
        F.coalesce(F.expr("bit_or(shiftleft(1L, int(doc_id & 63)))"), F.lit(0)).alias("bits"), F.count("*").alias("rows")
    )
    words = written(words.withColumns({"page": F.shiftright("word", _PAGE), "book": F.shiftright("word", 2 * _PAGE)}), "id-bitmaps")

    def before(rows: DataFrame, within: list[str], part: str, name: str) -> DataFrame:
        window = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(name, F.coalesce(F.sum("rows").over(window), F.lit(0)))

    def same(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
        return F.expr("true") if not keys else a[keys[0]].eqNullSafe(b[keys[0]]) & same(a, b, keys[1:])

    pages = words.groupBy("lang", "book", "page").agg(F.sum("rows").alias("rows"))
    books = pages.groupBy("lang", "book").agg(F.sum("rows").alias("rows"))
    books = before(books, ["lang"], "book", "before_book").drop("rows")
    pages = before(pages, ["lang", "book"], "page", "before_page").drop("rows")
    pages = pages.join(books, same(pages, books, ["lang", "book"])).select(
        pages["lang"], pages["page"], (F.col("before_book") + F.col("before_page")).alias("before_page")
    )
    words = before(words, ["lang", "page"], "word", "before_word")
    directory = words.join(pages, same(words, pages, ["lang", "page"])).select(
        words["lang"].alias("tree"), "word", "bits", "rows", (F.col("before_page") + F.col("before_word")).alias("before")
    )
    directory = written(directory, "id-directory")
    keyed = leaves.withColumn("in_word", F.shiftright("doc_id", _BITMAP))

    def placed(part: DataFrame, rank: Column) -> DataFrame:
        met = keyed.join(part, keyed["lang"].eqNullSafe(part["tree"]) & keyed["in_word"].eqNullSafe(part["word"]))
        return met.select("doc_id", "lang", "leaf", (F.col("before") + rank).alias("slot"))

    once = F.col("rows") == F.bit_count("bits")
    in_order = Window.partitionBy("lang", "in_word").orderBy("doc_id", "leaf")
    return placed(directory.where(once), F.expr("bit_count(bits & ~shiftleft(-1L, int(doc_id & 63)))")).union(
        placed(directory.where(~once), F.row_number().over(in_order) - 1)
    )


def _levels(slots: list[str], of: int) -> list[list[str]]:
    """The levels above a block's nodes: all of a block's, fewer only where the tree ends below."""
    levels, left = [slots], of
    while left > 1 and len(levels) <= LEVELS:
        last = levels[-1]
        levels.append([digest_of("".join(last[k : k + FAN_OUT])) for k in range(0, len(last), FAN_OUT)])
        left = -(-left // FAN_OUT)
    return levels


def _in_slots(rows: pd.DataFrame, digest: str) -> list[str]:
    """The block's digests, each in the slot that its rank names."""
    slots = [""] * len(rows)
    for slot, value in zip(rows["slot"] % BLOCK, rows[digest]):
        slots[slot] = value
    return slots


def _siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """For each level below the top, the joined digests before and after a node's own in its run."""
    out = []
    for level in levels[:-1]:
        first = place - place % FAN_OUT
        out.append(("".join(level[first:place]), "".join(level[place + 1 : first + FAN_OUT])))
        place //= FAN_OUT
    return out


def _tops(nodes: DataFrame) -> DataFrame:
    """One node for every block of nodes."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        top = _levels(_in_slots(rows, "digest"), int(first["of"]))[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "slot": [first["slot"] // BLOCK], "digest": [top], "of": [-(-first["of"] // BLOCK)]})

    return written(nodes.groupBy("tree", F.expr(f"slot div {BLOCK}")).applyInPandas(reduce, _NODE), "tree-nodes")


def _paths(nodes: DataFrame) -> DataFrame:
    """Nodes with the siblings on their way up, and the top of their tree."""
    if nodes.where("of > 1").isEmpty():
        return nodes.select("*", F.expr("cast(array() as array<struct<before:string, after:string>>)").alias("path"), F.col("digest").alias("top"))
    above = _paths(_tops(nodes))

    def climb(rows: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        levels = _levels(_in_slots(rows, "digest"), int(rows["of"].iloc[0]))
        rest = [(p["before"], p["after"]) for p in upper["path"].iloc[0]]
        steps = [[dict(zip(("before", "after"), s)) for s in _siblings(levels, k % BLOCK) + rest] for k in rows["slot"]]
        return rows.assign(path=steps, top=upper["top"].iloc[0])

    block = F.expr(f"slot div {BLOCK}")
    return written(nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "slot")).applyInPandas(climb, f"{_NODE}, {_PATH}"), "tree-paths")


@dataclass(frozen=True)
class Manifest:
    """``leaves``: ``doc_id``, ``lang``, ``leaf``, ``slot`` and ``of``, the rows of its language.

    ``blocks``: for each block of leaves the way from its top to the root, and ``subroot`` and ``root``.
    """

    leaves: DataFrame
    blocks: DataFrame


def dataset_manifest(documents: DataFrame) -> Manifest:
    """Hash trees over ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text`` of all rows.

    Other columns are not covered.  Rows with a null language form a tree of
    their own, before the others.  Rows of one id are ordered by their digest.
    An empty table has no leaves and no root.
    """
    leaves = ranked(written(leaves_of(documents), "leaves"))
    sizes = leaves.groupBy(F.col("lang").alias("tree")).agg(F.count("*").alias("of"))
    placed = leaves.join(sizes, leaves["lang"].eqNullSafe(sizes["tree"])).drop("tree")
    leaves = written(placed, "leaves")
    blocks = _paths(_tops(leaves.select(F.col("lang").alias("tree"), "slot", F.col("leaf").alias("digest"), "of")))
    # One row per language: their order is that of their bytes, null first.
    tops = blocks.where("slot = 0").select(F.col("tree").alias("lang"), F.col("top").alias("digest"))
    order, every = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_first("lang")), Window.partitionBy(F.lit(0))
    trees = written(tops.select("lang", F.lit("").alias("tree"), (F.row_number().over(order) - 1).cast("long").alias("slot"), "digest", F.count("*").over(every).alias("of")), "tree-tops")
    ways = _paths(trees.drop("lang")).select("slot", F.col("path").alias("rest"), F.col("top").alias("root"))
    ways = trees.select("lang", "slot").join(ways, "slot").drop("slot")
    joined = blocks.join(ways, blocks["tree"].eqNullSafe(ways["lang"])).select(
        "tree", "slot", F.concat("path", "rest").alias("path"), F.col("top").alias("subroot"), "root"
    )
    return Manifest(leaves, written(joined, "manifest-blocks"))


def _folded(digest: str, siblings: list[tuple[str, str]]) -> str:
    for before, after in siblings:
        digest = digest_of(before + digest + after)
    return digest


def verified_rows(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """For each leaf of the manifest, whether the rows now in ``documents`` still lead to its root.

    Returns ``doc_id``, the manifest's ``leaf``, ``subroot`` and ``root``,
    ``proof_sha256`` (the hash of all siblings on the way up), ``folded_root``
    (the root that the present row and these siblings give) and ``verified``.
    A leaf is checked against the row of its ``doc_id`` and ``lang``; of several
    such rows, against one that has not changed, if there is one.  Without any,
    ``folded_root`` is null.
    """
    now = leaves_of(documents).groupBy(F.col("doc_id").alias("id"), F.col("lang").alias("tree")).agg(F.collect_set("leaf").alias("found"))
    leaves = manifest.leaves
    met = leaves.join(now, leaves["doc_id"].eqNullSafe(now["id"]) & leaves["lang"].eqNullSafe(now["tree"]), "left")
    present = F.when(F.array_contains("found", F.col("leaf")), F.col("leaf")).otherwise(F.array_min("found"))
    met = met.select("doc_id", "lang", "slot", "of", "leaf", present.alias("present"))

    def check(rows: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        way = upper.iloc[0]
        levels = _levels(_in_slots(rows, "leaf"), int(rows["of"].iloc[0]))
        rest = [(p["before"], p["after"]) for p in way["path"]]
        shared = "".join(before + after for before, after in rest)
        proofs, folded = [], []
        for slot, present in zip(rows["slot"], rows["present"]):
            siblings = _siblings(levels, slot % BLOCK)
            proofs.append(digest_of("".join(before + after for before, after in siblings) + shared))
            folded.append(_folded(present, siblings + rest) if isinstance(present, str) else None)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].astype("Int64"), "leaf": rows["leaf"], "subroot": way["subroot"], "root": way["root"],
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == way["root"] for f in folded],
        })

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return met.groupBy("lang", F.expr(f"slot div {BLOCK}")).cogroup(manifest.blocks.groupBy("tree", "slot")).applyInPandas(check, schema)
