"""Exact moments of leads from the clock times that senders write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.parse import timestamp_from_clean
from leadlens.functions.text import clean_text
from leadlens.operators.deliveries import DELIVERY_KEY

# A zone mark at the end of a timestamp: Z, or an offset of at most 18 hours.
ZONE_MARK = r"(Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)\z"


def known_zones(spark: SparkSession) -> list[str]:
    """Names of the IANA time zone database, as Spark's own Java knows them."""
    names = {str(n) for n in spark._jvm.java.time.ZoneId.getAvailableZoneIds()}
    # Java adds a few names of its own and treats these three as short forms.
    return sorted({n for n in names if not n.startswith("SystemV/")} | {"EST", "HST", "MST"})


def contact_times(contacts: DataFrame, files: DataFrame, zones: DataFrame) -> DataFrame:
    """The moment of every lead in UTC, one row per raw contact line.

    ``zones`` is the table of :func:`leadlens.operators.deliveries.check_time_zones`. The
    zone is the one written in the timestamp, else the delivery's control names one, else the
    sender declared one; names outside the IANA database do not count. A clock time that a
    clock change skips or repeats takes the offset in force before the change. Without a
    timestamp or a zone, ``contact_at`` and ``zone_source`` are NULL. Returns
    ``contact_id``, ``contact_timestamp``, ``contact_at``, ``zone_source`` (text, control or
    declared), ``landed_at``, ``source_code`` (NULL for files that are not registered) and ``zone``.
    """
    names = known_zones(contacts.sparkSession)
    known = lambda c: F.when(F.col(c).isin(names), F.col(c))
    per_delivery = zones.select(*DELIVERY_KEY, known("control_zone").alias("control_zone"), known("declared_zone").alias("declared_zone"))
    per_file = files.select("file_id", *DELIVERY_KEY).join(per_delivery, list(DELIVERY_KEY), "left").select("file_id", "source_code", "control_zone", "declared_zone")
    text = contacts.select(clean_text("contact_id").alias("contact_id"), clean_text("contact_timestamp").alias("text"), "landed_at", "file_id")
    mark = F.regexp_extract("text", ZONE_MARK, 1)
    lines = text.withColumns({"contact_timestamp": timestamp_from_clean(F.col("text")), "text_zone": F.when(mark == "Z", "UTC").when(mark != "", mark)}).join(per_file, "file_id", "left")
    zone = F.coalesce("text_zone", "control_zone", "declared_zone")
    source = F.when(F.col("text_zone").isNotNull(), "text").when(F.col("control_zone").isNotNull(), "control").when(F.col("declared_zone").isNotNull(), "declared")
    return lines.select(
        "contact_id",
        "contact_timestamp",
        instant("contact_timestamp", zone).alias("contact_at"),
        F.when(F.col("contact_timestamp").isNotNull(), source).alias("zone_source"),
        "landed_at",
        "source_code",
        zone.alias("zone"),
    )


def instant(clock: str, zone: Column) -> Column:
    """When clocks in ``zone`` show the time ``clock``, whatever the session's own zone."""
    part = lambda f: f(F.col(clock))
    return F.make_timestamp(*[part(f) for f in (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)], zone)


def undefined_zones(times: DataFrame) -> DataFrame:
    """Per sender: its lines, and how many of them have no defined zone."""
    return times.groupBy("source_code").agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("zone").isNull()).alias("undefined_lines"))
