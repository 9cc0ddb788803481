"""Asking prices and the effect of changing them, worked out by hand on made-up listings."""

from __future__ import annotations

import datetime as dt

from leadlens.operators import prices, staging
from leadlens.plans.history import STATE
from rows import contact_rows

D, T = dt.date, dt.datetime


def history(spark, versions):
    """``versions``: id, region, price, created, updated, valid from, valid to."""
    rows = [(i, "house", "X", region, price, created, updated, "A1", start, end) for i, region, price, created, updated, start, end in versions]
    columns = [f.name for f in STATE if f.name not in ("run_date", "rows", "kind")]
    return spark.createDataFrame(rows, type(STATE)([STATE[c] for c in columns]))


def test_leads_around_a_price_change(spark):
    day = D(2024, 1, 1)
    table = history(spark, [
        ("a", "N", 100, day, day, T(2024, 1, 1), T(2024, 2, 1)),
        ("a", "N", 90, day, day, T(2024, 2, 1), T(2024, 2, 10)),
        ("a", "N", None, day, day, T(2024, 2, 10), None),
        ("b", "N", 5, day, day, T(2024, 1, 1), T(2024, 2, 1)),
        ("b", "N", 6, day, day, T(2024, 2, 1), None),
    ])
    leads = [("x", "2024-01-18"), ("x", "2024-01-19"), ("x", "2024-02-01"), ("y", "2024-01-17"), ("z", "2024-02-14"), ("z", "2024-02-14"), ("w", "2024-02-15"), (None, "2024-02-02"), ("v", "soon")]
    contacts = staging.stage_contacts(contact_rows(spark, [{"contact_id": c, "listing_id": "a", "contact_timestamp": f"{d} 10:00:00"} for c, d in leads]))
    got = sorted(map(tuple, prices.price_change_effect(table, contacts).collect()))
    assert got == [("a", T(2024, 2, 1), 100, 90, 1, 2), ("b", T(2024, 2, 1), 5, 6, 0, 0)]


def test_median_at_the_end_of_each_month(spark):
    old = D(2024, 1, 1)
    table = history(spark, [
        ("a", "N", 100, old, D(2024, 3, 1), T(2024, 1, 5), T(2024, 2, 29)),
        ("a", "N", 300, old, D(2024, 3, 1), T(2024, 2, 29), None),
        ("b", "N", 201, old, D(2024, 1, 1), T(2024, 1, 31), None),
        ("c", None, 7, D(2024, 2, 1), D(2024, 4, 1), T(2024, 1, 5), None),
        ("d", None, -7, old, D(2024, 4, 1), T(2024, 1, 5), None),
        ("e", "S", 9, old, D(2024, 1, 2), T(2024, 1, 2), T(2024, 1, 31)),
    ])
    got = {(r["month"], r["region"]): tuple(r)[3:] for r in prices.monthly_asking_prices(table, D(2024, 4, 29)).collect()}
    assert got == {
        (D(2024, 1, 1), "N"): (2, 150.5, None),
        (D(2024, 2, 1), "N"): (1, 300.0, 150.5),
        (D(2024, 3, 1), "N"): (1, 300.0, 300.0),
        (D(2024, 2, 1), None): (1, 7.0, None),
        (D(2024, 3, 1), None): (1, 7.0, 7.0),
    }
    assert prices.monthly_asking_prices(table.limit(0), None).count() == 0
