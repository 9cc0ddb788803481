"""The daily mart: leads per active listing per day and segment.

Supply (active listings) and demand (leads) are aggregated separately and only
then joined on the cell, which keeps listing-days from fanning out against leads.
The join starts from supply, so leads in a cell without an active listing vanish,
and it uses plain equality, so a NULL segment value never matches a lead.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadlens.functions.metrics import ACTIVE_DAYS_AFTER_UPDATE, ratio_half_up, zero_fill
from leadlens.operators.activity import (
    DEFAULT_DIMS,
    active_listing_counts,
    active_listings_by_day,
    activity_intervals,
    count_intervals,
    date_bounds_values,
    withdrawn_listing_counts,
)
from leadlens.operators.leads import SKETCH_LG_K, attribute_leads, lead_counts


def join_supply_demand(active: DataFrame, leads: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """Left join of active counts to lead counts on (metric_date, dims); missing leads are 0."""
    keys = ("metric_date", *dims)
    renamed = leads.select(*[F.col(k).alias(f"_lead_{k}") for k in keys], "leads_count")
    cond = [active[k] == renamed[f"_lead_{k}"] for k in keys]
    joined = active.join(renamed, cond, "left")
    leads_count = zero_fill("leads_count").cast("long")
    return joined.select(
        *[active[k] for k in keys],
        F.col("active_listing_count"),
        leads_count.alias("leads_count"),
        ratio_half_up(leads_count, F.col("active_listing_count")).alias("leads_per_active_listing"),
    )


def leads_mart(
    listings: DataFrame,
    contacts: DataFrame,
    dims: tuple[str, ...] = DEFAULT_DIMS,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
    bounds: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    """Leads per active listing per (metric_date, dims).

    ``listings`` are current listing rows, ``contacts`` staged leads. ``bounds`` fixes
    the calendar; by default it spans both inputs. The ratio is rounded half up to
    4 decimals.
    """
    _, hi = bounds if bounds is not None else date_bounds_values(listings, contacts)
    active = active_listing_counts(listings, hi, dims, days)
    leads = lead_counts(contacts, listings, dims)
    return join_supply_demand(active, leads, dims)


def leads_mart_with_withdrawals(
    listings: DataFrame,
    contacts: DataFrame,
    events: DataFrame,
    dims: tuple[str, ...] = DEFAULT_DIMS,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
    bounds: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    """The rows of :func:`leads_mart`, their active listings split by real market status.

    ``events`` are raw status notices. Listings withdrawn on a day are counted apart and leave
    the ratio, which is NULL where none is left.
    """
    bounds = bounds if bounds is not None else date_bounds_values(listings, contacts)
    keys = ("metric_date", *dims)
    off = withdrawn_listing_counts(listings, events, bounds[1], dims, days).select(*[F.col(k).alias(f"_off_{k}") for k in keys], "withdrawn_listing_count")
    whole = leads_mart(listings, contacts, dims, days, bounds)
    joined = whole.join(off, [whole[k].eqNullSafe(off[f"_off_{k}"]) for k in keys], "left")
    withdrawn = zero_fill("withdrawn_listing_count").cast("long")
    left = F.col("active_listing_count") - withdrawn
    return joined.select(
        *[whole[k] for k in keys],
        left.alias("active_listing_count"),
        withdrawn.alias("withdrawn_listing_count"),
        "leads_count",
        ratio_half_up("leads_count", left).alias("leads_per_active_listing"),
    )


def monthly_summary(
    listings: DataFrame,
    contacts: DataFrame,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
    bounds: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    """Distinct listings and leads per month by segment, region, property type and overall.

    Listings and leads of different days and segments can be the same, so none of these
    figures can be added up from the daily mart. ``level`` names the grouping (segment,
    region, property_type or all); columns outside it are NULL, and within it NULL is a group
    of its own. Leads count where the daily mart counts them. A listing contributes one row
    per month and segment, not one per day.
    """
    _, hi = bounds if bounds is not None else date_bounds_values(listings, contacts)
    active = activity_intervals(listings, ("listing_id", *DEFAULT_DIMS), hi, days)
    month = lambda day: F.trunc(day, "month")
    months = F.explode(F.sequence(month("start"), month("end"), F.expr("interval 1 month")))
    supply = _by_level(active.select(months.alias("month"), "listing_id", *DEFAULT_DIMS), "listing_id", "active_listing_count")
    cells = count_intervals(active, DEFAULT_DIMS).select(F.col("metric_date").alias("contact_date"), *DEFAULT_DIMS)
    counted = attribute_leads(contacts.where("contact_id is not null"), listings).join(cells, ["contact_date", *DEFAULT_DIMS], "left_semi")
    demand = _by_level(counted.withColumn("month", month("contact_date")), "contact_id", "leads_count")
    keys = ("month", "level", *DEFAULT_DIMS)
    demand = demand.select(*[F.col(k).alias(f"_lead_{k}") for k in keys], "leads_count")
    leads_count = zero_fill("leads_count")
    return supply.join(demand, [supply[k].eqNullSafe(demand[f"_lead_{k}"]) for k in keys], "left").select(
        *[supply[k] for k in keys],
        "active_listing_count",
        leads_count.alias("leads_count"),
        ratio_half_up(leads_count, F.col("active_listing_count")).alias("leads_per_active_listing"),
    )


def _by_level(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct ``key`` per month at each level of the segment.

    The rows of a key and month are brought together once and sorted there. A row counts at
    each level where it is the first of its key, so only counts move again.
    """
    region, kind = DEFAULT_DIMS
    same_key = Window.partitionBy("month", key)

    def first(order: WindowSpec, *columns: str) -> Column:
        repeated = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in columns], F.row_number().over(order) > 1)
        return ~repeated

    by_region, by_kind = same_key.orderBy(region, kind), same_key.orderBy(kind)
    levels = {"segment": (by_region, region, kind), "region": (by_region, region), "property_type": (by_kind, kind), "all": (by_region,)}
    marked = rows.where(F.col(key).isNotNull()).select("month", *DEFAULT_DIMS, *[first(*of).alias(f"_{level}") for level, of in levels.items()])
    groups = [
        F.when(F.col(f"_{level}"), F.struct(F.lit(level).alias("level"), *[F.when(F.lit(c in kept), F.col(c)).alias(c) for c in DEFAULT_DIMS]))
        for level, (_, *kept) in levels.items()
    ]
    counted = marked.select("month", F.explode(F.array(*groups)).alias("group")).where("group is not null").select("month", "group.*")
    return counted.groupBy("month", "level", *DEFAULT_DIMS).agg(F.count(F.lit(1)).alias(name))


def approx_active_listing_counts(
    listings: DataFrame,
    hi: dt.date | None,
    dims: tuple[str, ...] = DEFAULT_DIMS,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
    lg_config_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Estimated distinct active listings per (metric_date, dims), with HyperLogLog sketches."""
    bridge = active_listings_by_day(listings, hi, dims, days)
    return bridge.groupBy("metric_date", *dims).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("listing_id", lg_config_k)).cast("double").alias("approx_active_listings")
    )


def order_mart(mart: DataFrame, dims: tuple[str, ...] = DEFAULT_DIMS) -> DataFrame:
    """Ascending by day and segment, NULLs last (text sorts by bytes)."""
    return mart.orderBy(*[F.col(c).asc_nulls_last() for c in ("metric_date", *dims)])
