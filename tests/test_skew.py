"""The salted join returns exactly the plain join, with a key holding most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.operators import skew
from leadlens.operators.leads import lead_counts
from leadlens.operators.skew import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [(f"id{i}", "hot" if i % 3 else f"k{i % 11}") for i in range(600)] + [("idx", None)], "id string, key string"
    )
    small = spark.createDataFrame([("hot", "A"), ("hot", "B"), ("k1", "C"), ("k2", "D"), ("zz", "E")], "key string, v string")
    found = {r["key"] for r in hot_keys(big, "key", 0.01).collect()}
    assert "hot" in found and None not in found
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in big.join(small, "key", how).select("id", "key", "v").collect())
        salted = sorted(tuple(r) for r in salted_join(big, small, "key", "id", how, 0.01, 8).select("id", "key", "v").collect())
        assert salted == plain


def test_many_rows_are_joined_and_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    leads = spark.range(1000).selectExpr("concat('C', id) contact_id", "concat('L', id % 300) listing_id", "date'2025-01-01' contact_date")
    listings = spark.range(300).selectExpr("concat('L', id) listing_id", "'North' region", "'house' property_type")
    for group_by in ((), ("contact_id", "contact_date")):
        joined = salted_join(leads, listings, "listing_id", spread_by="contact_id", group_by=group_by)
        rows = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(rows) == 1000
        assert max(rows) <= 50
    assert [r["leads_count"] for r in lead_counts(leads, listings).collect()] == [1000]
