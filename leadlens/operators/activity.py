"""Metric calendar and listing activity.

A listing is active on day d when ``created_at <= d <= updated_at + 30`` with both
dates known. Instead of a range join of listings against the calendar (a nested
loop), each listing contributes one closed interval, clipped to the calendar.
Counting then needs only interval endpoints: +1 on a start, -1 on the day after an
end, summed per segment and day and turned into a running total. The heavy input
(listings) is reduced by a partially aggregated ``groupBy`` before the only window,
whose partitions hold at most one row per calendar day and segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.metrics import ACTIVE_DAYS_AFTER_UPDATE, active_until
from leadlens.functions.parse import parse_date_prefix
from leadlens.functions.text import clean_enum, clean_text

DEFAULT_DIMS = ("region", "property_type")


def date_bounds(listings: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row: the first and last day of the metric calendar.

    Start: earliest created_at or contact_date. End: latest updated_at or contact_date.
    NULL dates are skipped; orphan contacts count; the activity tail does not extend
    the end. One aggregation over both inputs, no join.
    """
    sides = listings.select(F.col("created_at").alias("lo"), F.col("updated_at").alias("hi")).unionByName(
        contacts.select(F.col("contact_date").alias("lo"), F.col("contact_date").alias("hi"))
    )
    return sides.agg(F.min("lo").alias("min_metric_date"), F.max("hi").alias("max_metric_date"))


def date_bounds_values(listings: DataFrame, contacts: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The two calendar bounds as Python dates (a single one-row action)."""
    row = date_bounds(listings, contacts).first()
    return (row["min_metric_date"], row["max_metric_date"]) if row else (None, None)


def date_spine(spark: SparkSession, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Gap-free calendar ``lo .. hi`` (both included); empty when a bound is missing or reversed."""
    schema = T.StructType([T.StructField("metric_date", T.DateType())])
    if lo is None or hi is None or lo > hi:
        return spark.createDataFrame([], schema)
    n = (hi - lo).days + 1
    return spark.range(n).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("metric_date"))


def disjoint_intervals(iv: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Make closed day intervals ``[start, end]`` of the same ``keys`` disjoint.

    One window: each start moves past the largest earlier end, and intervals left
    empty go. Days covered stay exactly the same, so counting distinct keys per day
    becomes counting intervals per day.
    """
    cols = [F.col(k) for k in keys]
    earlier = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.greatest(F.col("start"), F.date_add(F.max("end").over(earlier), 1))
    return iv.select(*cols, moved.alias("start"), F.col("end")).where(F.col("start") <= F.col("end"))


def activity_intervals(
    listings: DataFrame,
    keys: tuple[str, ...],
    hi: dt.date | None,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
) -> DataFrame:
    """Disjoint closed intervals ``[start, end]`` of activity per ``keys``, clipped at ``hi``.

    Rows with a NULL date are dropped first (otherwise clipping would make them look
    active). The window groups of :func:`disjoint_intervals` hold the few current rows
    of one listing in one segment.
    """
    cols = [F.col(k) for k in keys]
    if hi is None:
        return listings.where(F.lit(False)).select(
            *cols, F.lit(None).cast("date").alias("start"), F.lit(None).cast("date").alias("end")
        )
    start = F.col("created_at")
    end = F.least(active_until("updated_at", days), F.lit(hi))
    iv = (
        listings.where(F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())
        .select(*cols, start.alias("start"), end.alias("end"))
        .where(F.col("start") <= F.col("end"))
    )
    return disjoint_intervals(iv, keys)


def count_intervals(iv: DataFrame, dims: tuple[str, ...], name: str = "active_listing_count") -> DataFrame:
    """Number of disjoint-per-key intervals covering each (day, dims): a running sum over endpoints.

    Each interval adds +1 on its start and -1 on the day after its end. The deltas are
    summed per (dims, day) with map-side partial aggregation; the only window then
    sees at most one row per calendar day and segment. Only cells with a positive
    count appear, as ``metric_date``.
    """
    endpoints = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("delta")),
    )
    deltas = iv.select(*dims, F.inline(endpoints))
    per_day = deltas.groupBy(*dims, "day").agg(F.sum("delta").alias("delta"))
    order = Window.partitionBy(*dims).orderBy("day")
    running = F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stretches = per_day.select(
        *dims,
        "day",
        running.alias("_count"),
        F.lead("day").over(order).alias("next_day"),
    ).where(F.col("_count") > 0)
    return stretches.select(
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("metric_date"),
        *dims,
        F.col("_count").cast("long").alias(name),
    )


def active_listings_by_day(
    listings: DataFrame,
    hi: dt.date | None,
    dims: tuple[str, ...] = DEFAULT_DIMS,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
) -> DataFrame:
    """The listing-day bridge: one row per (metric_date, listing_id, dims) with the listing active.

    Built by exploding disjoint intervals, so no ``distinct`` over the largest relation.
    """
    iv = activity_intervals(listings, ("listing_id", *dims), hi, days)
    return iv.select(
        F.explode(F.sequence("start", "end")).alias("metric_date"),
        "listing_id",
        *dims,
    )


def active_listing_counts(
    listings: DataFrame,
    hi: dt.date | None,
    dims: tuple[str, ...] = DEFAULT_DIMS,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
) -> DataFrame:
    """Distinct active listings per (metric_date, dims), by a running sum over interval endpoints.

    Only cells with at least one active listing appear. Work grows with the number of
    listings plus the number of output cells, never with listings x days.
    """
    return count_intervals(activity_intervals(listings, ("listing_id", *dims), hi, days), dims)


def listing_lifetime(
    listings: DataFrame,
    contacts: DataFrame,
    hi: dt.date | None,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
) -> DataFrame:
    """Per current listing and segment: active calendar days, leads received and leads per active day.

    Active days are the lengths of the disjoint activity intervals (no day-by-day
    expansion). Leads are distinct non-null contact ids with a contact date, on any
    day; the per-listing distinct count is aggregated partially per (listing, lead)
    first, so a featured listing's leads do not meet in one task before that.
    """
    from leadlens.functions.metrics import ratio_half_up

    keys = ("listing_id", "region", "property_type")
    iv = activity_intervals(listings, keys, hi, days)
    active = iv.groupBy(*keys).agg(F.sum(F.datediff("end", "start") + 1).cast("long").alias("active_days"))
    leads = (
        contacts.where(F.col("contact_id").isNotNull() & F.col("contact_date").isNotNull())
        .groupBy("listing_id")
        .agg(F.countDistinct("contact_id").alias("leads"))
    )
    out = active.join(leads, "listing_id", "left")
    n = F.coalesce(F.col("leads"), F.lit(0)).cast("long")
    return out.select(*keys, "active_days", n.alias("leads"), ratio_half_up(n, F.col("active_days")).alias("leads_per_active_day"))


def withdrawn_intervals(events: DataFrame) -> DataFrame:
    """Stretches of days ``[start, end]`` on which each listing is off the market, from raw status notices.

    Notices of other kinds than ``withdrawn`` and ``relisted``, and those without an id or a
    date, do not count. On a day with both a listing is withdrawn. ``end`` is NULL while no
    relisting follows.
    """
    status = clean_enum("status")
    notices = (
        events.select(clean_text("listing_id").alias("listing_id"), parse_date_prefix("status_date").alias("start"), status.alias("status"))
        .where(F.col("status").isin("withdrawn", "relisted") & F.col("listing_id").isNotNull() & F.col("start").isNotNull())
        .groupBy("listing_id", "start")
        .agg(F.bool_or(F.col("status") == "withdrawn").alias("withdrawn"))
    )
    following = F.lead("start").over(Window.partitionBy("listing_id").orderBy("start"))
    return notices.withColumn("end", F.date_sub(following, 1)).where("withdrawn").select("listing_id", "start", "end")


def withdrawn_listing_counts(
    listings: DataFrame, events: DataFrame, hi: dt.date | None, dims: tuple[str, ...] = DEFAULT_DIMS, days: int = ACTIVE_DAYS_AFTER_UPDATE
) -> DataFrame:
    """Distinct listings per (metric_date, dims) that count as active but are off the market that day.

    Both sides are few intervals per listing, so no day-by-day rows are made. Only cells
    with such a listing appear.
    """
    active = activity_intervals(listings, ("listing_id", *dims), hi, days)
    off = withdrawn_intervals(events).select("listing_id", F.col("start").alias("off_start"), F.col("end").alias("off_end"))
    both = (
        active.join(off, "listing_id")
        .select("listing_id", *dims, F.greatest("start", "off_start").alias("start"), F.least("end", "off_end").alias("end"))
        .where(F.col("start") <= F.col("end"))
    )
    return count_intervals(both, dims, "withdrawn_listing_count")
