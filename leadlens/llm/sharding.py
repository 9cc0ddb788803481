"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import materialize

#: Rows that one task ranks together, about.
RANKED_TOGETHER = 50_000


def interleave_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Deal documents to ``shards`` shards whose row counts differ by one at most.

    The rows of each source are shuffled by a seeded hash and ranked. Sorted by their rank as
    a fraction of the source, rows of all sources interleave in proportion; equal cuts of
    that order are the shards, so each holds its share of every source to within two rows
    (a few more where many small sources vary from shard to shard).
    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (UTF-8 bytes and 16;
    null text: 16), ``text_crc32`` (null text: 0), ``shard`` and ``slot`` (place in the
    shard, from 0). Rows with a null source are a source of their own; null ids and repeated
    rows are dealt like others. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spread = lambda *columns: F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
    rows = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        )
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("place", spread("doc_id", "text_crc32", "size", F.lit(seed))),
        "dealt",
    )
    total = rows.count()
    parts = max(1, math.ceil(total / RANKED_TOGETHER))
    part = lambda column: F.least(F.floor(F.col(column) * parts), F.lit(parts - 1)).cast("int")
    tie = ["place", "doc_id", "text_crc32", "size"]

    rows = rows.withColumn("part", part("place"))
    by_part = rows.groupBy("key", "part").agg(F.count("*").alias("n"))
    within = Window.partitionBy("key")
    before = by_part.select(
        "key", "part", (F.sum("n").over(within.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(within).alias("of_source")
    )
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("key", "part").orderBy(*tie))).join(before, ["key", "part"])
    # Each source starts at its own point, so that many small sources do not all meet in the middle.
    ranked = ranked.withColumn("fraction", (F.col("before") + F.col("rank") - 1 + spread("key", F.lit(seed))) / F.col("of_source")).withColumn("part", part("fraction"))
    counts = ranked.groupBy("part").agg(F.count("*").alias("n"))
    starts = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    position = F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy("fraction", "key", *tie)) - 1
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    return (
        ranked.join(starts, "part")
        .withColumn("position", position)
        .withColumn("shard", shard)
        .select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.expr(f"position - (shard * {total} + {shards - 1}) div {shards}").alias("slot"))
    )
