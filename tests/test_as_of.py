"""The month-bucketed as-of join equals a brute-force lookup of the valid version."""

from __future__ import annotations

import datetime as dt
import random

from leadlens.operators.history import as_of_join

T = dt.datetime


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)
    versions = []
    for lid in ("hot", "a", "b"):
        start = T(2024, 1, 1)
        for _ in range(rng.randint(1, 5)):
            end = start + dt.timedelta(days=rng.randint(1, 90))
            versions.append((lid, f"{lid}-{start:%m%d}", start, end))
            start = end
        versions.append((lid, f"{lid}-{start:%m%d}", start, None))
    events = [(f"e{i}", rng.choice(["hot", "hot", "hot", "a", "b", "zz"]), T(2023, 12, 20) + dt.timedelta(hours=rng.randint(0, 24 * 400))) for i in range(400)]
    events.append(("none", "hot", None))
    hist = spark.createDataFrame(versions, "listing_id string, region string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    ev = spark.createDataFrame(events, "event_id string, listing_id string, ts timestamp_ntz")
    horizon = max(e[2] for e in events if e[2] is not None)
    got = {r["event_id"]: r["v_region"] for r in as_of_join(ev, hist, "ts", ("region",), horizon).collect()}

    def lookup(lid, ts):
        if ts is None:
            return None
        for v_lid, region, start, end in versions:
            if v_lid == lid and start <= ts and (end is None or ts < end):
                return region
        return None

    assert got == {e: lookup(lid, ts) for e, lid, ts in events}
