"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) and works on what the stage
before it kept.  Its result is written as Parquet and read again, so a later
stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolayer.llm.decontamination import with_leaks
from aerolayer.llm.ngram_join import similar_documents
from aerolayer.llm.packing import pack_documents
from aerolayer.llm.secret_scan import redacted
from aerolayer.llm.storage import written
from aerolayer.llm.toxicity import TOXIC_FROM, fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a model learned from ``labels`` does not call toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return model.score(docs).where(f"score < {TOXIC_FROM}").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by a five-word n-gram similarity of 0.8, keep the smallest id.

    A repeated row counts as a copy; rows without an id cannot be compared and go.
    """
    others = similar_documents(docs).where("doc_id <> class_id").select("doc_id")
    return docs.where("doc_id IS NOT NULL").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that repeat no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return with_leaks(docs, items).where("size(leaks) = 0").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all documents, with a placeholder for each secret."""
    return redacted(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens; one row per piece, with its ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark items", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
