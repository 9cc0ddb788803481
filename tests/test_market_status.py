"""Withdrawals and monthly figures against day-by-day counting, on small random markets."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from leadlens.operators import listings, mart, staging
from leadlens.sources.tables import LISTING_STATUS_EVENTS_SCHEMA
from rows import contact_rows, listing_rows

FIRST = dt.date(2024, 1, 20)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def market(spark):
    """Current listings, staged leads, and both as plain rows; some listings have two segments."""
    pick = random.Random(4)
    listed, leads = [], []
    for i in range(40):
        start = pick.randint(0, 60)
        for region in pick.sample(["North", "South", None], pick.choice([1, 1, 2])):
            listed.append((f"L{i}", region, pick.choice(["house", "parking"]), day(start), day(start + pick.randint(0, 30))))
    for i in range(400):
        leads.append((None if i % 50 == 0 else f"C{pick.randint(0, 250)}", f"L{pick.randint(0, 44)}", day(pick.randint(0, 100))))
    raw = listing_rows(spark, [{"listing_id": i, "region": r, "property_type": t, "created_at": str(a), "updated_at": str(b)} for i, r, t, a, b in listed])
    contacts = contact_rows(spark, [{"contact_id": c, "listing_id": i, "contact_timestamp": f"{d} 10:00:00"} for c, i, d in leads])
    return listings.current_listings(raw), staging.stage_contacts(contacts), listed, leads


def active_days(listed, leads):
    """Every (day, listing, region, type) on which a listing is active."""
    last = max([b for *_, b in listed] + [d for *_, d in leads])
    return {(a + dt.timedelta(n), i, r, t) for i, r, t, a, b in listed for n in range((min(b + dt.timedelta(30), last) - a).days + 1)}


def half_up(a: int, b: int) -> float | None:
    return (20_000 * a + b) // (2 * b) / 10_000 if b else None


def test_withdrawn_listings_leave_the_ratio(spark, market):
    current, contacts, listed, leads = market
    pick = random.Random(5)
    notices = [(f"L{pick.randint(0, 42)}", pick.choice(["withdrawn", "relisted", "Withdrawn ", "reserved", None]), pick.randint(-5, 120)) for _ in range(150)]
    rows = [(f" {i}", s, str(day(n)), None) for i, s, n in notices]
    rows += [(None, "withdrawn", "2024-02-01", None), ("L1", "withdrawn", "2024/02/01", None), ("L2", "withdrawn", None, None), rows[0]]
    events = spark.createDataFrame(rows, LISTING_STATUS_EVENTS_SCHEMA)

    def withdrawn(listing, on):
        own = [(n, s.strip().lower() == "withdrawn") for i, s, n in notices if i == listing and s in ("withdrawn", "relisted", "Withdrawn ") and day(n) <= on]
        return bool(own) and max(own)[1]

    days = active_days(listed, leads)
    expected = {}
    for r in mart.leads_mart(current, contacts).collect():
        off = sum(withdrawn(i, d) for d, i, *segment in days if (d, *segment) == tuple(r)[:3])
        left = r["active_listing_count"] - off
        expected[tuple(r)[:3]] = (left, off, r["leads_count"], half_up(r["leads_count"], left))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in mart.leads_mart_with_withdrawals(current, contacts, events).collect()}
    assert got == expected
    assert {0, 1} <= {off for _, off, *_ in got.values()} and None in {r[3] for r in got.values()}


def test_monthly_figures_count_each_id_once(spark, market):
    current, contacts, listed, leads = market
    days = active_days(listed, leads)
    cells = {(d, r, t) for d, _, r, t in days if r is not None}
    attributed = {(d, c, r, t) for c, i, d in leads if c for j, r, t, *_ in listed if i == j and (d, r, t) in cells}
    levels = {"segment": (1, 1), "region": (1, 0), "property_type": (0, 1), "all": (0, 0)}

    def ids(rows):
        found = {}
        for d, i, r, t in rows:
            for level, (by_region, by_type) in levels.items():
                found.setdefault((d.replace(day=1), level, r if by_region else None, t if by_type else None), set()).add(i)
        return found

    supply, demand = ids(days), ids(attributed)
    expected = {}
    for key, active in supply.items():
        n = len(demand.get(key, ()))
        expected[key] = (len(active), n, half_up(n, len(active)))
    got = mart.monthly_summary(current, contacts).collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == expected
