"""Current state of listings from the listing change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.metrics import ACTIVE_DAYS_AFTER_UPDATE, active_until
from leadlens.operators.staging import STAGED_LISTING_COLUMNS, stage_listings


def latest_delivery_rows(staged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of each listing's latest delivery: greatest feed_date, then greatest landed_at.

    ``staged`` must carry ``feed_date`` and ``landed_at``. Rows without an id are
    dropped. Rows equal in the listing columns (and ``extra``) count once.

    The latest delivery per id is found with partially aggregated maxima, then
    joined back on (id, feed_date, landed_at): the join key includes the delivery,
    so even an id re-sent in thousands of deliveries does not pile into one task.
    Nothing is sorted: a task keeps one short row per id and the rows that stay.
    """
    keyed = staged.where(F.col("listing_id").isNotNull() & (F.col("listing_id") != ""))
    # Maxima of plain dates and times are kept in hash tables; a maximum of pairs would sort all rows.
    deliveries = keyed.groupBy("listing_id", "feed_date").agg(F.max("landed_at").alias("landed_at"))
    latest = deliveries.groupBy("listing_id").agg(
        F.max_by("landed_at", "feed_date").alias("landed_at"), F.max("feed_date").alias("feed_date")
    )
    cols = list(STAGED_LISTING_COLUMNS) + list(extra) + ["feed_date"]
    kept = keyed.join(latest.hint("shuffle_hash"), ["listing_id", "feed_date", "landed_at"], "inner")
    # All rows kept of an id have the same landing time. With it, equal rows are already in one task.
    return kept.select(*dict.fromkeys([*cols, "landed_at"])).distinct().select(*cols)


def current_listings(raw_listings: DataFrame, promoted: tuple[str, ...] = ()) -> DataFrame:
    """Current listings from raw listing lines: the latest delivery wins per listing id.

    A listing missing from later deliveries keeps its last state; two differing rows
    of the same latest delivery both stay. With ``furnished_flag`` promoted the rows
    also carry ``furnished``.
    """
    staged = stage_listings(raw_listings, promoted=promoted, with_landed_at=True)
    extra = ("furnished",) if "furnished_flag" in promoted else ()
    return latest_delivery_rows(staged, extra)


def listing_activity_intervals(listings: DataFrame, days: int = ACTIVE_DAYS_AFTER_UPDATE) -> DataFrame:
    """Per current listing row, the closed interval of days on which it counts as active."""
    active_from = F.col("created_at")
    active_to = active_until("updated_at", days)
    never = active_from.isNull() | active_to.isNull() | (active_to < active_from)
    return listings.select(
        "listing_id",
        "region",
        "property_type",
        active_from.alias("active_from"),
        active_to.alias("active_to"),
        never.alias("never_active"),
    )
