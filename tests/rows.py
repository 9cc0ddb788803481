"""Builders of small landed row tables for tests (all text, as the feeds deliver it)."""

from __future__ import annotations

import datetime as dt

from leadlens.sources.tables import CONTACT_ROWS_SCHEMA, LISTING_ROWS_SCHEMA

LANDED = dt.datetime(2024, 1, 1, 6, 0, 0)


def listing_rows(spark, rows):
    """rows: dicts with any of the listing columns plus optional feed_date, file_id, landed_at."""
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r.get("listing_id"),
                r.get("property_type", "apartment"),
                r.get("city", "Somewhere"),
                r.get("region", "North"),
                r.get("price", "100"),
                r.get("created_at"),
                r.get("updated_at"),
                r.get("agent_id", "A1"),
                r.get("furnished_flag"),
                r.get("file_id", 1),
                r.get("feed_date", dt.date(2024, 1, 1)),
                r.get("landed_at", LANDED),
            )
        )
    return spark.createDataFrame(out, LISTING_ROWS_SCHEMA)


def contact_rows(spark, rows):
    out = []
    for r in rows:
        out.append(
            (
                r.get("contact_id"),
                r.get("listing_id"),
                r.get("contact_source", "organic"),
                r.get("contact_timestamp"),
                r.get("file_id", 2),
                r.get("feed_date", dt.date(2024, 1, 1)),
                r.get("landed_at", LANDED),
            )
        )
    return spark.createDataFrame(out, CONTACT_ROWS_SCHEMA)
