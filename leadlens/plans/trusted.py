"""Tables on which every declared data test passes, and the rows set aside for it.

Under the root folder: ``listings`` and ``leads`` (trusted), ``listings_set_aside`` and
``leads_set_aside`` (with the tests that each row fails), and ``quality_report``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import listings, mart, quality, staging
from leadlens.operators.skew import salted_join
from leadlens.session import discard, materialize
from leadlens.sources.store import publish_table, read_published

LEAD_COLUMNS = ("contact_id", "listing_id", "contact_source", "contact_timestamp", "contact_date")


def failing(tests: dict[str, Column]) -> Column:
    """Names of the conditions that hold for a row."""
    return F.filter(F.array(*[F.when(fails, F.lit(name)) for name, fails in tests.items()]), lambda name: name.isNotNull())


def _publish(rows: DataFrame, root: str, name: str, columns: tuple[str, ...]) -> DataFrame:
    """Split rows by their ``reasons``, store both parts, and return the trusted one."""
    spark, stored = rows.sparkSession, materialize(rows, name)
    publish_table(stored.where(F.size("reasons") == 0).select(*columns), f"{root}/{name}")
    publish_table(stored.where(F.size("reasons") > 0).select(*columns, "reasons"), f"{root}/{name}_set_aside")
    discard(stored)
    return read_published(spark, f"{root}/{name}")


def build_trusted_tables(spark: SparkSession, raw_listings: DataFrame, raw_contacts: DataFrame, root: str) -> DataFrame:
    """Store trusted listings and leads, the rows set aside, and the data tests on the result; returns the leads.

    A listing with several current rows is not trusted. Equal leads count once, also among those
    set aside; a contact id under which different leads pass all other tests is not trusted.
    """
    current = materialize(listings.current_listings(raw_listings), "current-listings")
    rows = current.groupBy("listing_id").agg(F.count(F.lit(1)).alias("rows"))
    missing = {f"{c} not_null": F.col(c).isNull() for c in ("region", "price", "created_at", "updated_at", "property_type")}
    kind = {"property_type accepted_values": ~F.col("property_type").isin(*quality.PROPERTY_TYPES)}
    tested = current.join(rows, "listing_id").withColumn("reasons", failing({**missing, **kind, "listing_id unique": F.col("rows") > 1}))
    trusted_listings = _publish(tested, root, "listings", tuple(current.columns))

    leads = staging.stage_contacts(raw_contacts).select(*LEAD_COLUMNS)
    known = salted_join(leads, trusted_listings.select("listing_id", F.lit(True).alias("known")), "listing_id", "contact_id", "left", distinct=True)
    missing = {f"{c} not_null": F.col(c).isNull() for c in ("contact_id", "contact_timestamp")}
    source = {"contact_source accepted_values": ~F.col("contact_source").isin(*quality.CONTACT_SOURCES)}
    tested = materialize(known.withColumn("reasons", failing({**missing, **source, "listing_id relationships": F.col("known").isNull()})), "tested-leads")
    passing = tested.where(F.size("reasons") == 0)
    # Stored, so that Spark knows how few they are before it plans the join.
    reused = materialize(passing.groupBy("contact_id").agg(F.count(F.lit(1)).alias("leads")).where("leads > 1"), "reused-contact-ids")
    unique = passing.join(reused, "contact_id", "left").withColumn("reasons", failing({"contact_id unique": F.col("leads").isNotNull()}))
    columns = (*LEAD_COLUMNS, "reasons")
    trusted_leads = _publish(unique.select(*columns).unionByName(tested.where(F.size("reasons") > 0).select(*columns)), root, "leads", LEAD_COLUMNS)

    publish_table(quality.quality_report(trusted_listings, trusted_leads, mart.leads_mart(trusted_listings, trusted_leads)), f"{root}/quality_report")
    for table in (current, tested, reused):
        discard(table)
    return trusted_leads
