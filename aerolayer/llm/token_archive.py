"""Archives of token ids: whole documents in ascending id order, in coded blocks.

A file is a row of units, each followed by a line end.  A unit holds whole
documents: their number, their ids and lengths, and one block of
:mod:`aerolayer.llm.id_coder`, which resets its model and carries checksums.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolayer.llm.byte_files import read_files, write_units
from aerolayer.llm.id_coder import decode_block, encode_block
from aerolayer.llm.storage import fresh_folder, written
from aerolayer.llm.token_ids import default_tokenizer, text_encoder

#: Ids after which a block is closed, at the end of the document.
BLOCK_IDS = 1 << 20
#: Blocks per file, so that one file stays small enough to be read by one task.
FILE_BLOCKS = 32
INDEX = struct.Struct("<II")


def _unit(doc_ids: list[int], texts: list[bytes]) -> bytes:
    lengths = np.array([len(x) // 4 for x in texts], "<u4")
    index = np.array(doc_ids, "<i8").tobytes() + lengths.tobytes()
    packed = zlib.compress(index, 1)
    return INDEX.pack(len(texts), len(packed)) + packed + encode_block(np.frombuffer(b"".join(texts), "<u4"))


def _units(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and token ids of each unit of a file."""
    view, at = memoryview(data), 0
    while at < len(view):
        n, size = INDEX.unpack_from(view, at)
        at += INDEX.size
        index = zlib.decompress(view[at : at + size])
        ids, end = decode_block(view, at + size)
        yield np.frombuffer(index, "<i8", n), np.frombuffer(index, "<u4", n, 8 * n), ids
        at = end + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Encode each text, with ``end_id`` after it, and write the ids in order of ``doc_id``.

    A null text is an empty one.  Rows without a ``doc_id`` have no place in
    the order and are left out; repeated ids stay side by side.
    """
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(path), np.array([end_id], "<u4").tobytes()
        doc_ids: list[int] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield pd.DataFrame({"unit": [_unit(doc_ids, texts)]})
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield pd.DataFrame({"unit": [_unit(doc_ids, texts)]})

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_units(ordered.mapInPandas(encode, "unit binary"), "unit", folder, "\n", FILE_BLOCKS)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of an archive, decoded and checked block by block.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and, if asked for, ``ids`` as little-endian unsigned 32-bit
    integers.  A damaged block fails the read.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                before = 0
                for doc_ids, lengths, ids in _units(content):
                    stops = np.cumsum(lengths, dtype=np.int64)
                    parts = [ids[b - n : b].tobytes() for b, n in zip(stops, lengths.astype(np.int64))]
                    rows = {"path": path, "doc_id": doc_ids, "start": before + stops - lengths, "n_tokens": lengths}
                    rows["ids_crc32"] = [zlib.crc32(x) for x in parts]
                    if with_ids:
                        rows["ids"] = parts
                    before += int(stops[-1])
                    yield pd.DataFrame(rows)

    schema = "path string, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    found = written(read_files(spark, folder).mapInPandas(decode, schema), "decoded-ids")
    files = found.groupBy("path").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("n"))
    # One small row per file, in the order of the documents in them.
    before = Window.orderBy("first", "last", "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return found.join(offsets, "path").withColumn("start", F.col("start") + F.col("offset")).drop("path", "offset")


def archived_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to an archive and report each as read back from it."""
    archive = fresh_folder(spark, "token-archive")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), archive)
    return read_token_files(spark, archive, with_ids=False)
