"""Exact lead times, worked out by hand around both clock changes of 2025."""

from __future__ import annotations

import datetime as dt

from leadlens.operators.contact_times import contact_times, undefined_zones
from leadlens.sources.tables import DELIVERY_FILES_SCHEMA
from rows import contact_rows

PARIS, SYDNEY = "Europe/Paris", "Australia/Sydney"
ZONES = "feed string, source_code string, folder_date string, control_zone string, declared_zone string, passed boolean"


def test_moments_by_hand(spark):
    files = [(1, PARIS, "UTC"), (2, None, SYDNEY), (3, "Paris", PARIS), (4, "CET+1", "Mars/Base"), (5, "EST", None)]
    registry = spark.createDataFrame([(i, f"p{i}", "contacts", f"s{i}", "2025-01-01", "h", 1, None) for i, *_ in files], DELIVERY_FILES_SCHEMA)
    zones = spark.createDataFrame([("contacts", f"s{i}", "2025-01-01", control, declared, True) for i, control, declared in files], ZONES)
    cases = [
        # file, text, moment in UTC, source of the zone
        (1, "2025-01-15 12:00:00", "2025-01-15 11:00", "control"),
        (1, "2025-07-15 12:00", "2025-07-15 10:00", "control"),
        (1, "2025-03-30 02:30:00", "2025-03-30 01:30", "control"),  # skipped: still at +01:00
        (1, "2025-03-30 03:00:00", "2025-03-30 01:00", "control"),
        (1, "2025-10-26 02:30:00", "2025-10-26 00:30", "control"),  # repeated: still at +02:00
        (1, "2025-10-26 03:00:00", "2025-10-26 02:00", "control"),
        (1, " 2025-07-15T12:00:00Z ", "2025-07-15 12:00", "text"),
        (1, "2025-07-15 12:00:00-05:30", "2025-07-15 17:30", "text"),
        (1, "2025-07-15 12:00:00+18:30", "2025-07-15 10:00", "control"),  # no such offset
        (2, "2025-10-05 02:30:00", "2025-10-04 16:30", "declared"),  # skipped: still at +10:00
        (2, "2025-04-06 02:30:00", "2025-04-05 15:30", "declared"),  # repeated: still at +11:00
        (3, "2025-01-15 12:00:00", "2025-01-15 11:00", "declared"),
        (4, "2025-01-15 12:00:00", None, None),
        (4, "2025-01-15 12:00:00Z", "2025-01-15 12:00", "text"),
        (5, "2025-07-15 12:00:00", "2025-07-15 17:00", "control"),
        (5, "15/07/2025 12:00", None, None),
        (9, "2025-01-15 12:00:00", None, None),
    ]
    raw = contact_rows(spark, [{"contact_id": f" C{n}", "contact_timestamp": text, "file_id": i} for n, (i, text, *_) in enumerate(cases)])
    for session_zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            times = contact_times(raw, registry, zones)
            seconds = {r["contact_id"]: (r["s"], r["zone_source"]) for r in times.selectExpr("contact_id", "unix_seconds(contact_at) AS s", "zone_source").collect()}
            undefined = {r["source_code"]: (r["lines"], r["undefined_lines"]) for r in undefined_zones(times).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = lambda text: text and int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())
        assert seconds == {f"C{n}": (utc(moment), source) for n, (_, _, moment, source) in enumerate(cases)}
        assert undefined == {"s1": (9, 0), "s2": (2, 0), "s3": (1, 0), "s4": (2, 1), "s5": (2, 0), None: (1, 1)}
