"""Trusted tables from made-up rows with one fault each."""

from __future__ import annotations

from leadlens.plans.trusted import build_trusted_tables
from leadlens.sources.store import read_published
from rows import contact_rows, listing_rows


def test_faulty_rows_are_set_aside_with_their_reasons(spark, tmp_path):
    root = str(tmp_path / "trusted")
    good = {"created_at": "2024-01-01", "updated_at": "2024-01-05", "property_type": "house"}
    listed = [{**good, "listing_id": "ok"}, {**good, "listing_id": "cheap", "price": "n/a"}, {**good, "listing_id": "boat", "property_type": "boat", "region": None}]
    listed += [{**good, "listing_id": "two", "city": c} for c in "ab"]
    at = "2024-01-03 10:00:00"
    leads = [("A", "ok", "paid", at), ("A", "ok", "paid", at), ("B", "ok", None, at), ("C", "ok", "fax", at), ("D", "two", "paid", at), ("E", "ok", "paid", "soon"), (None, None, "paid", at)]
    # F is used for two leads, G for a good and a faulty one.
    leads += [("F", "ok", "paid", at), ("F", "ok", "organic", at), ("G", "ok", "paid", at), ("G", "cheap", "paid", at)]
    contacts = contact_rows(spark, [dict(zip(("contact_id", "listing_id", "contact_source", "contact_timestamp"), lead, strict=True)) for lead in leads])
    trusted = build_trusted_tables(spark, listing_rows(spark, listed), contacts, root)
    assert sorted((r["contact_id"], r["listing_id"]) for r in trusted.collect()) == [("A", "ok"), ("B", "ok"), ("G", "ok")]
    assert [r["listing_id"] for r in read_published(spark, f"{root}/listings").collect()] == ["ok"]
    reasons = lambda name, key: sorted((str(r[key]), r["reasons"]) for r in read_published(spark, f"{root}/{name}_set_aside").collect())
    assert reasons("listings", "listing_id") == [
        ("boat", ["region not_null", "property_type accepted_values"]), ("cheap", ["price not_null"]), ("two", ["listing_id unique"]), ("two", ["listing_id unique"]),
    ]
    assert reasons("leads", "contact_id") == [
        ("C", ["contact_source accepted_values"]), ("D", ["listing_id relationships"]), ("E", ["contact_timestamp not_null"]),
        ("F", ["contact_id unique"]), ("F", ["contact_id unique"]), ("G", ["listing_id relationships"]), ("None", ["contact_id not_null", "listing_id relationships"]),
    ]
    report = read_published(spark, f"{root}/quality_report").collect()
    assert len(report) == 19 and all(r["passed"] for r in report)
