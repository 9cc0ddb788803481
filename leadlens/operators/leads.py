"""Demand side: leads attributed to their listing's current segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.activity import DEFAULT_DIMS
from leadlens.operators.skew import salted_join

# log2 of the HyperLogLog sketch size: relative standard error about 0.8%, so a 5%
# error is six standard errors away. Small cells stay in the sketch's exact
# list/set modes, where distinct ids are counted without register collisions.
SKETCH_LG_K = 14


def attribute_leads(contacts: DataFrame, listings: DataFrame, dims: tuple[str, ...] = DEFAULT_DIMS) -> DataFrame:
    """Inner match of every staged lead to the current listing rows with its listing_id.

    One row per matching pair, repeats kept; leads on unknown listings drop out and a
    NULL id matches nothing. Activity is not tested. A featured listing that draws a
    large share of all leads is a hot join key; its leads are spread over many tasks
    by a salted join (see :mod:`leadlens.operators.skew`).
    """
    leads = contacts.select("contact_id", "listing_id", "contact_date")
    segments = listings.select("listing_id", *dims)
    joined = salted_join(leads, segments, "listing_id", spread_by="contact_id")
    return joined.select("contact_id", "listing_id", "contact_date", *dims)


def lead_counts(contacts: DataFrame, listings: DataFrame, dims: tuple[str, ...] = DEFAULT_DIMS) -> DataFrame:
    """Distinct non-null contact ids per (contact_date, dims), whether or not a listing is active.

    The listing side is reduced to distinct (listing_id, dims) first, so extra current
    rows of a listing in the same segment do not multiply the lead side.
    """
    leads = contacts.where(F.col("contact_id").isNotNull() & F.col("contact_date").isNotNull()).select(
        "contact_id", "listing_id", "contact_date"
    )
    segments = listings.select("listing_id", *dims).distinct()
    return (
        salted_join(leads, segments, "listing_id", spread_by="contact_id", group_by=("contact_id", "contact_date", *dims))
        .groupBy(F.col("contact_date").alias("metric_date"), *dims)
        .agg(F.countDistinct("contact_id").alias("leads_count"))
    )


def approx_lead_counts(
    contacts: DataFrame, listings: DataFrame, dims: tuple[str, ...] = DEFAULT_DIMS, lg_config_k: int = SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct leads per (contact_date, dims) with HyperLogLog sketches.

    The same cells as :func:`lead_counts`. Sketches merge map-side, so there is no
    shuffle keyed by contact id and a hot cell costs one fixed-size sketch. They hold a hash
    of the id, because a sketch of text leaves out the empty one.
    """
    leads = contacts.where(F.col("contact_id").isNotNull() & F.col("contact_date").isNotNull()).select(
        "contact_id", "listing_id", "contact_date"
    )
    segments = listings.select("listing_id", *dims).distinct()
    return (
        salted_join(leads, segments, "listing_id", spread_by="contact_id")
        .groupBy(F.col("contact_date").alias("metric_date"), *dims)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("contact_id"), lg_config_k)).cast("double").alias("approx_leads"))
    )


def leads_by_source(contacts: DataFrame, listings: DataFrame, dims: tuple[str, ...] = DEFAULT_DIMS) -> DataFrame:
    """Distinct leads per (contact_date, dims, contact_source): the channel mix behind the mart.

    Leads are attributed to their listing's current segment as in :func:`lead_counts`;
    NULL segment values and NULL sources are values of their own.
    """
    leads = contacts.where(F.col("contact_id").isNotNull() & F.col("contact_date").isNotNull()).select(
        "contact_id", "listing_id", "contact_date", "contact_source"
    )
    segments = listings.select("listing_id", *dims).distinct()
    return (
        salted_join(leads, segments, "listing_id", spread_by="contact_id", group_by=("contact_id", "contact_date", *dims, "contact_source"))
        .groupBy(F.col("contact_date").alias("metric_date"), *dims, "contact_source")
        .agg(F.countDistinct("contact_id").alias("leads_count"))
    )
