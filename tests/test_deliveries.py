"""Delivery checks and the gate on a small made-up landing registry."""

from __future__ import annotations

import datetime as dt

from rows import contact_rows

from leadlens.operators import deliveries
from leadlens.sources.tables import DELIVERY_CONTROLS_SCHEMA, DELIVERY_FILES_SCHEMA, FEED_SOURCES_SCHEMA

D = dt.date
UTC = dt.timezone.utc
HEADER = "contact_id,listing_id,contact_source,contact_timestamp"


NO_LISTINGS = (
    "listing_id string, property_type string, city string, region string, price string, created_at string, "
    "updated_at string, agent_id string, furnished_flag string, file_id long, feed_date date, landed_at timestamp"
)


def registry(spark):
    files = spark.createDataFrame(
        [
            (1, "contacts/2024-01-01/s1-001.csv", "contacts", "s1", "2024-01-01", HEADER, 100, dt.datetime(2024, 1, 2, 4, tzinfo=UTC)),
            (2, "contacts/2024-01-02/s1-001.csv", "contacts", "s1", "2024-01-02", HEADER.upper(), 100, dt.datetime(2024, 1, 3, 9, tzinfo=UTC)),
            (3, "contacts/2024-01-04/s1-001.csv", "contacts", "s1", "2024-01-04", "contact_id,listing_id", 100, dt.datetime(2024, 1, 5, 4, tzinfo=UTC)),
            (4, "contacts/latest/s1-001.csv", "contacts", "s1", "latest", None, 0, dt.datetime(2024, 1, 6, 4, tzinfo=UTC)),
        ],
        DELIVERY_FILES_SCHEMA,
    )
    controls = spark.createDataFrame(
        [
            ("contacts/2024-01-01/s1/control.json", "contacts", "s1", "2024-01-01", "v1", 1, 2, "UTC", dt.datetime(2024, 1, 2, 4, tzinfo=UTC)),
            ("contacts/2024-01-02/s1/control.json", "contacts", "s1", "2024-01-02", "v1", 1, 9, "UTC", dt.datetime(2024, 1, 3, 9, tzinfo=UTC)),
            ("contacts/2024-01-02/s1/control.json", "contacts", "s1", "2024-01-02", "v1", 1, 1, "UTC", dt.datetime(2024, 1, 3, 10, tzinfo=UTC)),
            ("contacts/2024-01-09/s1/control.json", "contacts", "s1", "2024-01-09", "v1", 1, 1, "UTC", dt.datetime(2024, 1, 9, 4, tzinfo=UTC)),
        ],
        DELIVERY_CONTROLS_SCHEMA,
    )
    rows = contact_rows(
        spark,
        [
            {"contact_id": "C1", "listing_id": "L1", "contact_timestamp": "2024-01-01 10:00:00", "file_id": 1},
            {"contact_id": "C1", "listing_id": "L1", "contact_timestamp": "2024-01-01 10:00:00", "file_id": 1},
            {"contact_id": "C2", "listing_id": "L1", "contact_timestamp": "junk", "contact_source": "email", "file_id": 2},
            {"contact_id": None, "listing_id": "L1", "contact_timestamp": "2024-01-04 10:00:00", "file_id": 3},
        ],
    )
    return files, controls, rows


def test_headers_manifest_volume_and_gate(spark):
    files, controls, rows = registry(spark)
    no_listings = spark.createDataFrame([], NO_LISTINGS)
    stats = deliveries.file_line_stats(no_listings, rows)
    headers = {r["file_id"]: r for r in deliveries.check_headers(files, stats).collect()}
    assert headers[1]["passed"] and headers[1]["exact_case"]
    assert headers[2]["passed"] and not headers[2]["exact_case"] and headers[2]["type_failures"] == 1
    assert headers[3]["missing_columns"] == ["contact_source", "contact_timestamp"] and not headers[3]["passed"]
    assert headers[4]["empty_file"] and not headers[4]["passed"]

    manifest = {r["folder_date"]: r for r in deliveries.check_manifest(files, controls, stats).collect()}
    assert manifest["2024-01-01"]["passed"]
    assert manifest["2024-01-02"]["rows_claimed"] == 1 and manifest["2024-01-02"]["passed"]
    assert not manifest["2024-01-09"]["passed"] and manifest["2024-01-09"]["files_seen"] == 0
    assert not manifest["latest"]["control_found"]

    volume = {r["data_date"]: (r["line_count"], r["previous_line_count"], r["passed"]) for r in deliveries.check_volume(files, stats).collect()}
    assert volume == {D(2024, 1, 1): (2, None, True), D(2024, 1, 2): (1, 2, True), D(2024, 1, 3): (0, 1, False), D(2024, 1, 4): (1, 0, True)}

    gate = deliveries.gate_deliveries(files, deliveries.check_manifest(files, controls, stats), deliveries.check_headers(files, stats), deliveries.check_volume(files, stats))
    verdicts = {r["folder_date"]: (r["accepted"], r["reasons"]) for r in gate.collect()}
    assert verdicts["2024-01-01"] == (True, [])
    assert verdicts["2024-01-04"] == (False, ["manifest", "headers"])
    assert verdicts["latest"] == (False, ["manifest", "headers", "volume"])


def test_row_contract_and_sla(spark):
    files, _, rows = registry(spark)
    no_listings = spark.createDataFrame([], NO_LISTINGS)
    contract = {(r["file_id"], r["rule"]): r["violations"] for r in deliveries.check_row_contract(deliveries.file_statistics(no_listings, rows)).collect()}
    assert contract == {(1, "duplicate_key"): 2, (2, "bad_timestamp"): 1, (2, "bad_enum"): 1, (3, "missing_key"): 1}
    sources = spark.createDataFrame([("s1", "Sender", "Europe/Paris", 6, D(2023, 1, 1))], FEED_SOURCES_SCHEMA)
    sla = {r["folder_date"]: r["status"] for r in deliveries.check_delivery_sla(files, sources).collect()}
    # Deadline 06:00 Paris = 05:00 UTC on the next day.
    assert sla == {"2024-01-01": "on_time", "2024-01-02": "late", "2024-01-03": "missing", "2024-01-04": "on_time", "latest": "misnamed"}


def test_time_zones_of_deliveries(spark):
    at = dt.datetime(2024, 1, 2, 3)
    files = spark.createDataFrame([("contacts", s, "2024-01-01") for s in ("same", "other", "none", "stranger", "silent")], "feed string, source_code string, folder_date string")
    later = at + dt.timedelta(hours=1)
    controls = [("same", "Europe/Rome", at), ("same", " Europe/Paris ", later), ("other", "Europe/Brussels", at), ("none", None, at), ("stranger", "Europe/Paris", at)]
    stated = spark.createDataFrame([(f"contacts/2024-01-01/{s}/control.json", "contacts", s, z, t) for s, z, t in controls], "control_path string, feed string, source_code string, time_zone string, landed_at timestamp")
    declared = spark.createDataFrame([(s, "Europe/Paris") for s in ("same", "other", "none", "silent")], "source_code string, time_zone string")
    got = {r["source_code"]: (r["control_zone"], r["declared_zone"], r["passed"]) for r in deliveries.check_time_zones(files, stated, declared).collect()}
    assert got == {
        "same": ("Europe/Paris", "Europe/Paris", True),
        "other": ("Europe/Brussels", "Europe/Paris", False),
        "none": (None, "Europe/Paris", False),
        "stranger": ("Europe/Paris", None, False),
        "silent": (None, "Europe/Paris", False),
    }


def test_columns_that_a_sender_adds_or_drops(spark):
    headers = [("2024-01-01", "b,A"), ("2024-01-03", " a ,b,b,"), ("2024-01-04", "a,b,c"), ("2024-01-04", "c,a"), ("2024-01-05", None), ("latest", "z"), ("2024-01-06", "a,c,d")]
    files = spark.createDataFrame([("contacts", "s1", *h) for h in headers], "feed string, source_code string, folder_date string, header string")
    got = [tuple(r)[2:] for r in deliveries.schema_drift_log(files).orderBy("data_date").collect()]
    assert got == [(D(2024, 1, 4), D(2024, 1, 3), ["c"], ["b"]), (D(2024, 1, 6), D(2024, 1, 4), ["d"], [])]
