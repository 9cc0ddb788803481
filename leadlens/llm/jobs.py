"""The operators of this package on the stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.decontamination import benchmark_hits
from leadlens.llm.language import fit_language_model, identify_languages
from leadlens.llm.line_dedup import remove_shared_blocks
from leadlens.llm.near_duplicates import near_duplicates
from leadlens.llm.neighbours import nearest_neighbours
from leadlens.llm.packing import pack_documents
from leadlens.llm.periodic_runs import periodic_runs
from leadlens.llm.quality import score_quality
from leadlens.llm.resampling import resample_towards
from leadlens.llm.secrets import KINDS, find_secrets, span_text
from leadlens.llm.sentence_dedup import repeated_passages
from leadlens.llm.sharding import interleave_shards
from leadlens.llm.vector_links import similar_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, each with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(_table(spark, folder, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by runs of four words at a similarity of 0.8 or more."""
    return near_duplicates(_table(spark, folder, "documents"), words=4)


def repeated_sentence_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages that occurred before, and their texts without them."""
    return repeated_passages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in the documents."""
    return benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_shared_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the blocks of lines that an earlier one has too."""
    return remove_shared_blocks(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from heuristic labellers."""
    return score_quality(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, each with the same mixture of sources."""
    dealt = interleave_shards(_table(spark, folder, "documents"), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest of all vectors to each one whose id is divisible by 50."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and places of known forms, and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind_no"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind_no"] < KINDS.index("random"))
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"), F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"), of_kind("random"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of all documents that is most like the benchmark texts."""
    drawn = resample_towards(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors grouped by links of a cosine of 0.9 or more."""
    return similar_vectors(_table(spark, folder, "embeddings"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its longest one, and checksums of all runs and of the text without repeats."""
    found = periodic_runs(docs)
    # The greatest length; of equal ones the smallest start, then period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
