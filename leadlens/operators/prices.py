"""Asking prices over time and what changing them does, from the type-2 listing history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.metrics import active_until
from leadlens.operators.activity import DEFAULT_DIMS
from leadlens.operators.history import listing_price_changes
from leadlens.operators.skew import salted_join


def price_change_effect(history: DataFrame, contacts: DataFrame, days: int = 14) -> DataFrame:
    """Distinct leads of a listing in the ``days`` days before and from each change of its price.

    A lead counts for every change whose days hold it. A featured listing's leads are spread
    over many tasks before they meet its price changes.
    """
    changes = listing_price_changes(history).where("price_change is not null").select("listing_id", "valid_from", "previous_price", "price")
    leads = contacts.where("contact_id is not null and contact_date is not null").select("listing_id", "contact_id", "contact_date").distinct()
    after = F.datediff("contact_date", F.to_date("valid_from"))
    near = salted_join(leads, changes.select("listing_id", "valid_from"), "listing_id", spread_by="contact_id").where((after >= -days) & (after < days))
    count = lambda side: F.countDistinct(F.when(side, F.col("contact_id")))
    counts = near.groupBy("listing_id", "valid_from").agg(count(after < 0).alias("before"), count(after >= 0).alias("after"))
    number = lambda c: F.coalesce(c, F.lit(0)).alias(f"leads_{c}")
    return changes.join(counts, ["listing_id", "valid_from"], "left").select(*changes.columns, number("before"), number("after"))


def monthly_asking_prices(history: DataFrame, latest_run: dt.date | None) -> DataFrame:
    """Median asking price of the listings active at the end of each month, as they were then.

    Months that end after ``latest_run`` are not complete and left out, so later deliveries
    never change a month. ``previous_median_price`` is NULL without a row for the month before.
    """
    first = F.greatest(F.to_date("valid_from"), "created_at")
    last = F.least(active_until("updated_at"), F.date_sub(F.to_date("valid_to"), 1), F.lit(latest_run).cast("date"))
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    priced = history.where("price >= 0 and created_at is not null and updated_at is not null").select(*DEFAULT_DIMS, "price", first.alias("first"), last.alias("last"))
    at_end = priced.where("first <= last").select("*", F.explode(months).alias("month")).where(F.last_day("month").between(F.col("first"), F.col("last")))
    medians = at_end.groupBy("month", *DEFAULT_DIMS).agg(F.count(F.lit(1)).alias("listing_count"), F.median("price").alias("median_price"))
    before = Window.partitionBy(*DEFAULT_DIMS).orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return medians.withColumn("previous_median_price", F.when(follows, F.lag("median_price").over(before)))
