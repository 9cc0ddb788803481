"""Leads that land before their listing is known wait in a stored table until it arrives.

The table lies in buckets by listing beside the checkpoint of the stream. It holds when each
listing first landed and the leads that wait; nothing in it expires. A micro-batch joins its
rows with it and rewrites only the buckets of the listings that occur in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadlens.functions.text import clean_text
from leadlens.operators.staging import stage_contacts
from leadlens.session import discard, materialize
from leadlens.sources.buckets import merge_buckets, read_buckets
from leadlens.sources.store import list_children

HELD = ("contact_id", "contact_date", "landed", "listing_id", "released")
# ``arrived`` and ``released_in`` are the micro-batches that brought and released a lead.
TYPES = {"contact_id": T.StringType(), "contact_date": T.DateType(), "listing_id": T.StringType(), "is_listing": T.BooleanType()}
STATE = T.StructType([T.StructField(c, TYPES.get(c, T.LongType())) for c in (*HELD, "is_listing", "arrived", "released_in")])


def _state_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/held-leads"


def start_release(listing_rows: DataFrame, contact_rows: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each lead that landed before its listing to ``target``, once, as soon as the listing lands.

    Both streams must arrive in landing order. Leads without a listing id cannot be matched
    and are left out. A replayed micro-batch changes nothing: what it brought or released
    before is taken back first.
    """
    landed = F.unix_micros("landed_at").alias("landed")
    listed = listing_rows.select(clean_text("listing_id").alias("listing_id"), landed, F.lit(True).alias("is_listing"))
    leads = stage_contacts(contact_rows).select("listing_id", "contact_id", "contact_date", landed, F.lit(False).alias("is_listing"))
    events = leads.unionByName(listed, allowMissingColumns=True).where("listing_id != ''")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, state, number = batch.sparkSession, _state_path(checkpoint), F.lit(batch_id).cast("long")

        def merged(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            still_held = F.col("released_in").isNull() | (F.col("released_in") == number)
            rows = stored.where(F.col("is_listing") | ((F.col("arrived") != number) & still_held)).unionByName(incoming, allowMissingColumns=True)
            first = rows.where("is_listing").groupBy("listing_id").agg(F.min("landed").alias("first"))
            # A lead that landed with the listing or after it is not held.
            held = rows.where("not is_listing").join(first, "listing_id", "left").where("first is null or landed < first")
            held = held.withColumn("released", F.col("first")).withColumn("released_in", F.when(F.col("first").isNotNull(), number))
            known = first.select("listing_id", F.col("first").alias("landed"), F.lit(True).alias("is_listing"))
            return held.drop("first").unionByName(known, allowMissingColumns=True)

        incoming = materialize(batch.withColumn("arrived", number), "incoming-leads")
        merge_buckets(spark, state, incoming, "listing_id", STATE, merged)
        discard(incoming)
        released = read_buckets(spark, state, STATE).where(F.col("released_in") == number)
        released.select(*HELD).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def held_leads(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """Every lead that was ever held; ``released_at`` is NULL for those that still wait.

    Released leads are read from ``target``, waiting ones from the table beside the checkpoint.
    """
    waiting = read_buckets(spark, _state_path(checkpoint), STATE).where("not is_listing and released is null")
    held = waiting.select(*HELD)
    if list_children(spark, target):
        held = held.unionByName(spark.read.schema(held.schema).parquet(target).drop("batch"))
    moment = lambda c: F.timestamp_micros(c)
    return held.select("contact_id", "listing_id", "contact_date", moment("landed").alias("landed_at"), moment("released").alias("released_at"))
