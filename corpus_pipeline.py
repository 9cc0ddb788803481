"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the other tables, and returns a DataFrame. All stages but the last return documents
with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.decontamination import drop_contaminated
from leadlens.llm.language import fit_language_model, keep_identified
from leadlens.llm.line_dedup import remove_shared_blocks
from leadlens.llm.near_duplicates import near_duplicates
from leadlens.llm.packing import pack_documents
from leadlens.session import discard, materialize


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is recognised."""
    return keep_identified(docs, fit_language_model(docs))


def without_shared_blocks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has; drop documents of which nothing is left."""
    cut = remove_shared_blocks(docs)
    changed = F.col("removed_lines") > 0
    return (
        cut.where(~changed | (F.trim("text") != ""))
        .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
        .select(*docs.columns)
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    others = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identified),
    ("shared lines", without_shared_blocks),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        following = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
        discard(docs)
        docs = following
    return docs
