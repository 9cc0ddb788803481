"""Gate deliveries continuously as files, control files and data lines land.

One stream carries everything that lands. Each micro-batch

1. stores its arrivals and the number of lines that it brought per file,
2. judges deliveries from these small tables: those that just became complete (their control
   has landed and the file count matches, or the same sender's next day has landed) and,
   again, all that were judged before,
3. routes rows to the admitted or quarantined ones. A new or changed verdict routes all rows
   of its delivery again; later lines of a judged delivery follow its verdict.

Nothing is deleted: each verdict names the batch that last routed its delivery as a whole, and
readers leave out what earlier batches had routed. Batches write under their own number, so
one that runs again after a restart replaces what it had written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadlens.functions.parse import parse_iso_date
from leadlens.operators import deliveries
from leadlens.session import discard, materialize
from leadlens.sources.store import list_children
from leadlens.sources.tables import CONTACT_ROWS_SCHEMA, DELIVERY_CONTROLS_SCHEMA, DELIVERY_FILES_SCHEMA, LISTING_ROWS_SCHEMA

KEY = list(deliveries.DELIVERY_KEY)
# What lands, by kind; the row tables go by the name of their feed.
LANDED = {"files": DELIVERY_FILES_SCHEMA, "controls": DELIVERY_CONTROLS_SCHEMA, "listings": LISTING_ROWS_SCHEMA, "contacts": CONTACT_ROWS_SCHEMA}
BATCH = T.StructField("batch", T.LongType())
ARRIVALS = T.StructType([*{f.name: f for schema in LANDED.values() for f in schema}.values(), BATCH, T.StructField("kind", T.StringType())])
LINES = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("lines", T.LongType()), BATCH])
VERDICTS = T.StructType(
    [*[T.StructField(c, T.StringType()) for c in KEY], T.StructField("accepted", T.BooleanType()), T.StructField("reasons", T.ArrayType(T.StringType())), BATCH]
)
ROUTED = {
    feed: T.StructType([*LANDED[feed].fields, T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("judged_in", T.LongType()), BATCH, T.StructField("accepted", T.BooleanType())])
    for feed in ("listings", "contacts")
}


def _stored(spark: SparkSession, folder: str, schema: T.StructType, until: int | None = None) -> DataFrame:
    """What all batches, or those up to ``until``, stored in a folder."""
    if not list_children(spark, folder):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(folder)
    return stored if until is None else stored.where(F.col("batch") <= until)


def landed(spark: SparkSession, root: str, kind: str, until: int | None = None) -> DataFrame:
    """Everything of one kind that has landed, with its ``batch``."""
    return _stored(spark, f"{root}/arrivals", ARRIVALS, until).where(F.col("kind") == kind).select(*LANDED[kind].fieldNames(), "batch")


def verdicts(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """The latest verdict of each delivery judged so far, with the ``batch`` that gave it."""
    latest = _stored(spark, f"{root}/verdicts", VERDICTS, until).groupBy(*KEY).agg(F.max_by(F.struct("accepted", "reasons", "batch"), "batch").alias("latest"))
    return latest.select(*KEY, "latest.*")


def routed_rows(spark: SparkSession, root: str, feed: str, accepted: bool) -> DataFrame:
    """Rows of a feed whose delivery is admitted, or quarantined with its ``reasons``, as of now."""
    current = landed(spark, root, "files").join(verdicts(spark, root).withColumnRenamed("batch", "judged_in"), KEY).select("file_id", "judged_in")
    rows = _stored(spark, f"{root}/routed/{feed}", ROUTED[feed]).where(F.col("accepted") == accepted)
    kept = rows.join(current, ["file_id", "judged_in"], "left_semi").select(*LANDED[feed].fieldNames(), "reasons")
    return kept.drop("reasons") if accepted else kept


def _complete(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Deliveries with a control that names as many files as have landed, or with a next day."""
    by_control = manifest.where(F.col("control_found") & (F.col("files_claimed") == F.col("files_seen"))).select(*KEY)
    day = parse_iso_date("folder_date")
    before = files.select("feed", "source_code", F.date_format(F.date_sub(day, 1), "yyyy-MM-dd").alias("folder_date")).where("folder_date is not null")
    return by_control.union(before).distinct()


def judge(spark: SparkSession, root: str, batch_id: int, final: bool = False) -> None:
    """Judge deliveries from all that landed up to a batch, and route their rows.

    ``final`` also judges deliveries that are not complete.
    """
    files, controls = (landed(spark, root, kind, batch_id) for kind in ("files", "controls"))
    lines = _stored(spark, f"{root}/lines", LINES, batch_id)
    stats = materialize(lines.groupBy("file_id").agg(F.sum("lines").alias("lines")).withColumn("type_failures", F.lit(0)), "file-lines")
    manifest = materialize(deliveries.check_manifest(files, controls, stats), "manifest")
    gate = deliveries.gate_deliveries(files, manifest, deliveries.check_headers(files, stats), deliveries.check_volume(files, stats))

    before = verdicts(spark, root, batch_id - 1).select(*KEY, F.struct("accepted", "reasons").alias("before"))
    # The rows of a file that is registered after them wait for its delivery to be routed again.
    new_files = files.where(F.col("batch") == batch_id).select(*KEY, F.lit(True).alias("new_file")).distinct()
    judged = gate.join(before, KEY, "left").join(new_files, KEY, "left")
    if not final:
        judged = judged.join(_complete(files, manifest).withColumn("complete", F.lit(True)), KEY, "left").where("before is not null or complete")
    changed = ~F.struct("accepted", "reasons").eqNullSafe(F.col("before")) | F.col("new_file").isNotNull()
    judged.where(changed).select(*KEY, "accepted", "reasons").write.mode("overwrite").parquet(f"{root}/verdicts/batch={batch_id}")

    current = files.select("file_id", *KEY).join(verdicts(spark, root, batch_id), KEY).select("file_id", "accepted", "reasons", F.col("batch").alias("judged_in"))
    current = materialize(current, "file-verdicts")
    # Only batches that brought lines of the deliveries to be moved are read again.
    moved = lines.join(current.where(F.col("judged_in") == batch_id), "file_id", "left_semi")
    batches = {r["batch"] for r in moved.select("batch").distinct().collect()} | {batch_id}
    for feed in ROUTED:
        rows = landed(spark, root, feed, batch_id).where(F.col("batch").isin(*batches)).join(current, "file_id")
        rows.where((F.col("judged_in") == batch_id) | (F.col("batch") == batch_id)).drop("batch").write.mode("overwrite").partitionBy("accepted").parquet(
            f"{root}/routed/{feed}/batch={batch_id}"
        )
    for table in (stats, manifest, current):
        discard(table)


def arrivals(streams: dict[str, DataFrame]) -> DataFrame:
    """One table or stream of everything that lands; ``streams`` holds one of each kind in ``LANDED``."""
    tagged = [landing.select(*LANDED[kind].fieldNames()).withColumn("kind", F.lit(kind)) for kind, landing in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def take_in(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the arrivals of a batch, judge what they concern, and route rows."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").partitionBy("kind").parquet(f"{root}/arrivals/batch={batch_id}")
    rows = _stored(spark, f"{root}/arrivals", ARRIVALS).where((F.col("batch") == batch_id) & F.col("kind").isin(*ROUTED))
    rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(f"{root}/lines/batch={batch_id}")
    judge(spark, root, batch_id)


def start_gate(streams: dict[str, DataFrame], root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start gating the :func:`arrivals` of some streams, each in landing order."""
    writer = arrivals(streams).writeStream.foreachBatch(lambda batch, batch_id: take_in(batch, batch_id, root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()


def judge_pending(spark: SparkSession, root: str) -> DataFrame:
    """Judge every delivery, also incomplete ones (at the end of a replay), and return all verdicts.

    This writes as the batch that would come next. If the stream goes on, that batch replaces
    it, and deliveries that are not complete wait again.
    """
    done = [int(n.removeprefix("batch=")) for n in list_children(spark, f"{root}/arrivals") if n.startswith("batch=")]
    judge(spark, root, max(done, default=-1) + 1, final=True)
    return verdicts(spark, root).drop("batch")
