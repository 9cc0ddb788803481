"""Type-2 listing history and as-was analysis.

A snapshot run compares each key's source row with its open version; a change in
a tracked column (NULL equal to NULL) closes the open version at the run time and
opens a new one. Changes to untracked columns do nothing, and keys missing from a
run stay open. Replaying many runs is one declarative job: per key, the accepted
run rows in run order are compared with the previous one (``lag``), because the
open version always carries the tracked values of the key's latest run row. The
window per key holds at most one row per run day, so it stays bounded however
often a listing is re-sent.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.metrics import ACTIVE_DAYS_AFTER_UPDATE, active_until
from leadlens.operators.activity import DEFAULT_DIMS, count_intervals, disjoint_intervals
from leadlens.operators.mart import join_supply_demand
from leadlens.operators.staging import STAGED_LISTING_COLUMNS

# Columns whose change opens a new version.
TRACKED_COLUMNS = ("property_type", "city", "region", "price", "updated_at")
HISTORY_COLUMNS = (*STAGED_LISTING_COLUMNS, "valid_from", "valid_to")


def run_rows(staged: DataFrame, run_col: str = "feed_date") -> DataFrame:
    """The distinct listing rows of each run (a value of ``run_col``, as ``run_date``) that have an id."""
    keyed = staged.where(F.col("listing_id").isNotNull() & (F.col("listing_id") != ""))
    return keyed.select(*STAGED_LISTING_COLUMNS, F.col(run_col).alias("run_date")).distinct()


def run_sources(staged: DataFrame, run_col: str = "feed_date") -> tuple[DataFrame, DataFrame]:
    """Split staged listing rows into accepted run rows and conflicting keys.

    A run is one value of ``run_col`` (a date). Rows without an id are dropped and
    identical rows count once. A key with still-different rows in one run is skipped
    in that run. Returns ``(accepted, conflicts)``: accepted has the eight listing
    columns plus ``run_date``; conflicts has (listing_id, run_date, rows).
    """
    rows = run_rows(staged, run_col)
    per_run = Window.partitionBy("listing_id", "run_date")
    counted = rows.withColumn("_rows", F.count(F.lit(1)).over(per_run))
    accepted = counted.where(F.col("_rows") == 1).drop("_rows")
    conflicts = (
        counted.where(F.col("_rows") > 1).groupBy("listing_id", "run_date").agg(F.count(F.lit(1)).alias("rows"))
    )
    return accepted, conflicts


def _tracked_changed(prev: str) -> Column:
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{prev}{c}")) for c in TRACKED_COLUMNS])
    return ~same


def snapshot_history(
    accepted: DataFrame,
    prior: DataFrame | None = None,
    after: dt.datetime | None = None,
) -> DataFrame:
    """Apply every run in ``accepted`` (ordered by ``run_date``) to ``prior`` history.

    ``accepted`` holds one row per key and run (see :func:`run_sources`); the run time
    is the run date at 00:00. Runs at or before ``after`` (the last stored run) are
    ignored, so repeating a run changes nothing. Returns the full history with
    ``valid_from`` and ``valid_to`` (NULL while open).
    """
    runs = accepted.select(*STAGED_LISTING_COLUMNS, F.col("run_date").cast("timestamp_ntz").alias("valid_from"))
    if after is not None:
        runs = runs.where(F.col("valid_from") > F.lit(after).cast("timestamp_ntz"))
    closed = None
    sequence = runs
    if prior is not None:
        closed = prior.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
        sequence = prior.where(F.col("valid_to").isNull()).select(*STAGED_LISTING_COLUMNS, "valid_from").unionByName(runs)
    order = Window.partitionBy("listing_id").orderBy("valid_from")
    previous = [F.lag(c).over(order).alias(f"_prev_{c}") for c in TRACKED_COLUMNS]
    with_prev = sequence.select("*", F.lag("valid_from").over(order).alias("_prev_run"), *previous)
    starts = with_prev.where(F.col("_prev_run").isNull() | _tracked_changed("_prev_")).select(
        *STAGED_LISTING_COLUMNS, "valid_from"
    )
    versions = starts.withColumn("valid_to", F.lead("valid_from").over(order))
    return versions if closed is None else closed.unionByName(versions)


def run_changes(history: DataFrame) -> DataFrame:
    """What each run did, by ``run_date``: a row per version that it opened (still open) or closed."""
    opened = history.withColumns({"valid_to": F.lit(None).cast("timestamp_ntz"), "run_date": F.to_date("valid_from")})
    closed = history.where("valid_to is not null").withColumn("run_date", F.to_date("valid_to"))
    return opened.unionByName(closed)


def listing_history_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The version of every listing valid at ``as_of``; listings first seen later are absent."""
    t = F.lit(as_of).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(valid).select(*STAGED_LISTING_COLUMNS, "valid_from")


def listing_price_changes(history: DataFrame) -> DataFrame:
    """Versions whose price differs (NULL-safe) from the listing's immediately earlier version."""
    order = Window.partitionBy("listing_id").orderBy("valid_from")
    prev = history.select(
        "listing_id",
        "valid_from",
        F.lag("price").over(order).alias("previous_price"),
        "price",
        F.lag("valid_from").over(order).alias("_prev_from"),
    )
    return prev.where(F.col("_prev_from").isNotNull() & ~F.col("price").eqNullSafe(F.col("previous_price"))).select(
        "listing_id",
        "valid_from",
        "previous_price",
        "price",
        (F.col("price") - F.col("previous_price")).alias("price_change"),
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    ts_col: str,
    attrs: tuple[str, ...],
    horizon: dt.datetime | None,
) -> DataFrame:
    """Left as-of join: each event gets ``attrs`` of the version valid at its ``ts_col``.

    A version matches when ``valid_from <= ts`` and (``valid_to`` is NULL or
    ``ts < valid_to``). Instead of pairing every event of a listing with every version
    of it, versions are copied into the months with events that they cover and the join key is
    (listing_id, month): an event meets only the one or two versions of its month, and
    the events of a featured listing spread over its months. Open versions are cut
    at ``horizon`` (the latest event time). Events that match nothing keep NULLs.
    """
    month = F.trunc
    if horizon is None:
        return events.select("*", *[F.lit(None).cast(history.schema[a].dataType).alias(f"v_{a}") for a in attrs])
    # Versions are copied only into months with events: one wrong date far ahead adds one month.
    months = [r[0] for r in events.select(month(F.to_date(ts_col), "month")).distinct().collect() if r[0] is not None]
    end = F.coalesce(F.col("valid_to"), F.lit(horizon).cast("timestamp_ntz"))
    covered = history.where(F.col("valid_from") <= F.lit(horizon).cast("timestamp_ntz")).select(
        F.col("listing_id").alias("_v_listing_id"),
        F.col("valid_from").alias("_v_from"),
        F.col("valid_to").alias("_v_to"),
        *[F.col(a).alias(f"v_{a}") for a in attrs],
        F.explode(F.filter(F.lit(months).cast("array<date>"), lambda m: m.between(month(F.to_date("valid_from"), "month"), month(F.to_date(end), "month")))).alias("_v_month"),
    )
    ts = F.col(ts_col)
    cond = (
        (F.col("listing_id") == F.col("_v_listing_id"))
        & (month(F.to_date(ts), "month") == F.col("_v_month"))
        & (F.col("_v_from") <= ts)
        & (F.col("_v_to").isNull() | (ts < F.col("_v_to")))
    )
    return events.join(covered, cond, "left").drop("_v_listing_id", "_v_from", "_v_to", "_v_month")


def attribute_leads_as_was(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Each staged lead with region, property_type, price and valid_from of the version at its time."""
    horizon = contacts.agg(F.max("contact_timestamp").alias("t")).first()["t"]
    leads = contacts.select("contact_id", "listing_id", "contact_source", "contact_timestamp")
    joined = as_of_join(leads, history, "contact_timestamp", ("region", "property_type", "price", "valid_from"), horizon)
    return joined.select(
        "contact_id",
        "listing_id",
        "contact_source",
        "contact_timestamp",
        F.col("v_region").alias("region"),
        F.col("v_property_type").alias("property_type"),
        F.col("v_price").alias("price"),
        F.col("v_valid_from").alias("valid_from"),
    )


def as_was_activity_intervals(
    history: DataFrame,
    lo: dt.date | None,
    hi: dt.date | None,
    dims: tuple[str, ...] = DEFAULT_DIMS,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
) -> DataFrame:
    """Days each version holds and is active, per (listing_id, its segment), within ``lo .. hi``.

    A version holds on day d when valid_from <= d 00:00 < valid_to; it is active when
    its own created_at <= d <= updated_at + days.
    """
    keys = ("listing_id", *dims)
    if lo is None or hi is None:
        return history.where(F.lit(False)).select(*keys, F.lit(None).cast("date").alias("start"), F.lit(None).cast("date").alias("end"))
    held_to = F.when(F.col("valid_to").isNull(), F.lit(hi)).otherwise(F.date_sub(F.to_date("valid_to"), 1))
    start = F.greatest(F.to_date("valid_from"), F.col("created_at"), F.lit(lo))
    end = F.least(held_to, active_until("updated_at", days), F.lit(hi))
    iv = (
        history.where(F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())
        .select(*keys, start.alias("start"), end.alias("end"))
        .where(F.col("start") <= F.col("end"))
    )
    return disjoint_intervals(iv, keys)


def leads_mart_as_was(
    history: DataFrame,
    leads_as_was: DataFrame,
    lo: dt.date | None,
    hi: dt.date | None,
    dims: tuple[str, ...] = DEFAULT_DIMS,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
) -> DataFrame:
    """The daily mart with each listing's segment and dates as they were on each day."""
    active = count_intervals(as_was_activity_intervals(history, lo, hi, dims, days), dims)
    counted = leads_as_was.where(
        F.col("valid_from").isNotNull() & F.col("contact_id").isNotNull() & F.col("contact_timestamp").isNotNull()
    )
    lead_cells = counted.groupBy(F.to_date("contact_timestamp").alias("metric_date"), *dims).agg(
        F.countDistinct("contact_id").alias("leads_count")
    )
    return join_supply_demand(active, lead_cells, dims)


def as_was_vs_current(attributed: DataFrame, leads_as_was: DataFrame) -> DataFrame:
    """Days and regions where lead counts differ between current and as-was attribution."""
    current = (
        attributed.where(F.col("contact_id").isNotNull() & F.col("contact_date").isNotNull())
        .groupBy("contact_date", "region")
        .agg(F.countDistinct("contact_id").alias("leads_current"))
    )
    as_was = (
        leads_as_was.where(F.col("valid_from").isNotNull())
        .groupBy(F.to_date("contact_timestamp").alias("contact_date"), "region")
        .agg(F.countDistinct("contact_id").alias("leads_as_was"))
    )
    a, b = current.alias("a"), as_was.alias("b")
    cond = F.col("a.contact_date").eqNullSafe(F.col("b.contact_date")) & F.col("a.region").eqNullSafe(F.col("b.region"))
    joined = a.join(b, cond, "full_outer").select(
        F.coalesce("a.contact_date", "b.contact_date").alias("contact_date"),
        F.when(F.col("a.contact_date").isNotNull(), F.col("a.region")).otherwise(F.col("b.region")).alias("region"),
        F.coalesce("a.leads_current", F.lit(0)).cast("long").alias("leads_current"),
        F.coalesce("b.leads_as_was", F.lit(0)).cast("long").alias("leads_as_was"),
    )
    return joined.where(F.col("leads_current") != F.col("leads_as_was"))
