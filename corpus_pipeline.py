"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it has written and returns a new
table; ``run`` applies them in order. Rows whose doc_id is missing or stands in several rows
get a new one first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import jaccard_join, packing, quality, secret_scan, suffix_dedup
from basketlens.llm.common import cut, read_table, written


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, set to the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a new unique doc_id in all rows whose id is missing or not their own."""
    attempt = 0
    while True:
        shared = cut(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                     .select(F.col("doc_id").alias("shared_id")))
        if shared.isEmpty() and docs.where("doc_id is null").isEmpty():
            return docs
        # Different numbers have different hashes here; one that meets an old id is drawn again.
        new = F.xxhash64(F.lit(attempt), F.monotonically_increasing_id())
        own = F.when(F.col("row.doc_id").isNull() | F.col("shared_id").isNotNull(), new).otherwise(F.col("row.doc_id"))
        docs = written(docs.select(F.struct("*").alias("row"))
                       .join(shared, F.col("row.doc_id") == F.col("shared_id"), "left")
                       .select(*[(own if c == "doc_id" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]),
                       "own-ids")
        attempt += 1


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = with_own_ids(docs)
    passed = quality.quality_rules(docs).where("kept").select("doc_id")
    return docs.join(passed, "doc_id", "left_semi").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    first = jaccard_join.jaccard_links(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that an earlier document has too."""
    return _counted(suffix_dedup.without_repeats(docs))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a placeholder."""
    return _counted(secret_scan.redact(docs, secret_scan.secret_scan(docs)))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents with their places in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("suffix-array dedup", repeated_passages),
    ("secret scans", secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
