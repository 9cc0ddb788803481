"""Steps over whole feeds neither sort nor move more rows than they need."""

from __future__ import annotations

import datetime as dt

from conftest import plan_of
from rows import contact_rows, listing_rows

from leadlens.operators import deliveries, listings, mart, staging
from leadlens.operators.skew import salted_join

GOOD = {"created_at": "2024-01-01", "updated_at": "2024-02-05"}


def test_latest_deliveries_are_found_without_sorting(spark):
    days = [{**GOOD, "listing_id": "a", "city": city, "feed_date": dt.date(2024, 1, day)} for city, day in (("old", 1), ("new", 2), ("new", 2), ("other", 2))]
    current = listings.current_listings(listing_rows(spark, days))
    assert "Sort" not in plan_of(current)
    assert sorted(r["city"] for r in current.collect()) == ["new", "other"]


def test_rows_stay_in_place_when_split_by_verdict(spark):
    rows = contact_rows(spark, [{"contact_id": str(n), "file_id": n} for n in (1, 2, 3)])
    verdicts = spark.createDataFrame([(1, True, []), (2, False, ["headers"])], "file_id long, accepted boolean, reasons array<string>").repartition(2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        admitted, quarantined = deliveries.split_rows(rows, verdicts)
        assert "SortMergeJoin" not in plan_of(admitted) + plan_of(quarantined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [r["file_id"] for r in admitted.collect()] == [1]
    assert sorted((r["file_id"], r["reasons"]) for r in quarantined.collect()) == [(2, ["headers"]), (3, ["unknown_file"])]


def test_salted_join_counts_equal_rows_once(spark):
    big = spark.createDataFrame([("x", "k"), ("x", "k"), ("y", "k"), ("z", None), ("z", None)], "id string, key string")
    small = spark.createDataFrame([("k", 1)], "key string, v int")
    joined = salted_join(big, small, "key", "id", "left", distinct=True)
    assert sorted((r["id"], r["v"] or 0) for r in joined.collect()) == [("x", 1), ("y", 1), ("z", 0)]


def test_monthly_subtotals_count_an_id_once_without_copying_rows(spark):
    # b is in two regions and c has two property types, so subtotals are smaller than the sum of their parts.
    listed = [{**GOOD, "listing_id": i, "region": r, "property_type": t} for i, r, t in (("a", "N", "house"), ("b", "N", "house"), ("b", "S", "house"), ("c", None, "house"), ("c", None, "parking"))]
    leads = [{"contact_id": "k", "listing_id": i, "contact_timestamp": "2024-01-03 10:00:00"} for i in "aabb"]
    summary = mart.monthly_summary(listings.current_listings(listing_rows(spark, listed)), staging.stage_contacts(contact_rows(spark, leads)))
    assert "Expand" not in plan_of(summary)
    january = {(r["level"], r["region"], r["property_type"]): (r["active_listing_count"], r["leads_count"]) for r in summary.where("month = '2024-01-01'").collect()}
    assert january == {
        ("segment", "N", "house"): (2, 1), ("segment", "S", "house"): (1, 1), ("segment", None, "house"): (1, 0), ("segment", None, "parking"): (1, 0),
        ("region", "N", None): (2, 1), ("region", "S", None): (1, 1), ("region", None, None): (1, 0),
        ("property_type", None, "house"): (3, 1), ("property_type", None, "parking"): (1, 0), ("all", None, None): (3, 1),
    }
