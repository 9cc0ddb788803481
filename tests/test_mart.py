"""The daily mart on a hand-built edge case and against a brute-force count."""

from __future__ import annotations

import collections
import datetime as dt
import random

from rows import contact_rows, listing_rows

from leadlens.operators import activity, listings, mart, staging

D = dt.date


def _inputs(spark, lrows, crows):
    cur = listings.current_listings(listing_rows(spark, lrows))
    contacts = staging.stage_contacts(contact_rows(spark, crows))
    return cur, contacts


def edge_case(spark):
    lrows = [
        {"listing_id": "a1", "property_type": "Apartment", "region": "North", "created_at": "2024-01-01", "updated_at": "2024-01-01"},
        {"listing_id": "a2", "property_type": "apartment", "region": "North", "created_at": "2024-01-10", "updated_at": "2024-02-20"},
        {"listing_id": "h1", "property_type": "HOUSE", "region": "North", "created_at": "2024-01-05", "updated_at": "2024-01-05"},
        {"listing_id": "p1", "property_type": "parking", "region": "South", "created_at": "2024-02-15", "updated_at": "2024-01-01"},
    ]
    crows = [
        {"contact_id": "k1", "listing_id": "a1", "contact_timestamp": "2024-01-31 23:59:59"},
        {"contact_id": "k2", "listing_id": "a1", "contact_timestamp": "2024-02-01 00:00:00"},
        {"contact_id": "k3", "listing_id": "h1", "contact_timestamp": "2024-02-05 09:00:00"},
        {"contact_id": "k4", "listing_id": "zz", "contact_timestamp": "2024-02-22 09:00:00"},
        {"contact_id": "k5", "listing_id": "a2", "contact_timestamp": "2024-02-20 09:00:00"},
        {"contact_id": "k5", "listing_id": "a2", "contact_timestamp": "2024-02-20 10:00:00"},
    ]
    return _inputs(spark, lrows, crows)


def test_edge_case_calendar_bridge_and_mart(spark):
    cur, contacts = edge_case(spark)
    lo, hi = activity.date_bounds_values(cur, contacts)
    assert (lo, hi) == (D(2024, 1, 1), D(2024, 2, 22))
    assert activity.date_spine(spark, lo, hi).count() == 53
    assert activity.active_listings_by_day(cur, hi).count() == 106
    rows = mart.leads_mart(cur, contacts).collect()
    assert len(rows) == 84
    by_type = collections.Counter(r["property_type"] for r in rows)
    assert by_type == {"apartment": 53, "house": 31}
    with_leads = {
        r["metric_date"]: (r["active_listing_count"], r["leads_count"], r["leads_per_active_listing"])
        for r in rows
        if r["leads_count"] > 0
    }
    assert with_leads == {D(2024, 1, 31): (2, 1, 0.5), D(2024, 2, 1): (1, 1, 1.0), D(2024, 2, 20): (1, 1, 1.0)}


def brute_force(lrows, crows):
    """Counts straight from the definition: every calendar day against every listing row."""
    def date(s):
        try:
            return dt.date.fromisoformat(s) if s else None
        except ValueError:
            return None

    cur = {}
    for r in lrows:
        if r["listing_id"]:
            cur.setdefault(r["listing_id"], set()).add((r["listing_id"], r["region"], r["property_type"], date(r["created_at"]), date(r["updated_at"])))
    current = [row for rows in cur.values() for row in rows]
    c_dates = [date(c["contact_timestamp"][:10]) for c in crows]
    los = [r[3] for r in current if r[3]] + [d for d in c_dates if d]
    his = [r[4] for r in current if r[4]] + [d for d in c_dates if d]
    if not los or not his:
        return {}
    lo, hi = min(los), max(his)
    active = collections.defaultdict(set)
    day = lo
    while day <= hi:
        for lid, region, ptype, created, updated in current:
            if created and updated and created <= day <= updated + dt.timedelta(days=30):
                active[(day, region, ptype)].add(lid)
        day += dt.timedelta(days=1)
    leads = collections.defaultdict(set)
    for c, d in zip(crows, c_dates):
        for lid, region, ptype, _, _ in current:
            if c["contact_id"] and d and c["listing_id"] == lid:
                leads[(d, region, ptype)].add(c["contact_id"])
    out = {}
    for cell, ids in active.items():
        if cell[1] is None or cell[2] is None:
            n = 0
        else:
            n = len(leads.get(cell, ()))
        out[cell] = (len(ids), n)
    return out


def test_running_sum_matches_brute_force(spark):
    rng = random.Random(7)
    regions = ["North", "South", None]
    types = ["apartment", "house"]
    lrows, crows = [], []
    for i in range(60):
        lid = rng.choice([f"L{i}", f"L{i % 7}", None])
        created = D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
        updated = created + dt.timedelta(days=rng.randint(-40, 40))
        lrows.append(
            {
                "listing_id": lid,
                "region": rng.choice(regions),
                "property_type": rng.choice(types),
                "created_at": created.isoformat() if rng.random() > 0.05 else None,
                "updated_at": updated.isoformat() if rng.random() > 0.05 else "junk",
            }
        )
    for i in range(120):
        day = D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 90))
        crows.append(
            {
                "contact_id": rng.choice([f"C{i}", f"C{i % 30}", None]),
                "listing_id": rng.choice([f"L{rng.randint(0, 70)}", None]),
                "contact_timestamp": f"{day.isoformat()} 10:00:00",
            }
        )
    cur, contacts = _inputs(spark, lrows, crows)
    got = {
        (r["metric_date"], r["region"], r["property_type"]): (r["active_listing_count"], r["leads_count"])
        for r in mart.leads_mart(cur, contacts).collect()
    }
    expected = brute_force(
        [{**r, "property_type": r["property_type"]} for r in lrows],
        crows,
    )
    assert got == expected
