"""The daily gate and the daily batch run.

``validate_and_gate`` runs every delivery check, stores the verdicts as an audit
trail and splits the landed rows into admitted and quarantined tables. Every
table is written as a new published version that replaces the previous one, so
re-running a day on the same deliveries produces the same tables and never loads
a row twice. ``daily_batch_run`` chains the gate, the build over admitted rows,
the data tests and one history step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import deliveries
from leadlens.operators.contact_times import contact_times, undefined_zones
from leadlens.plans.build import build_leads_mart
from leadlens.plans.history import snapshot_step
from leadlens.session import discard, materialize
from leadlens.sources.store import publish_table, read_published


@dataclass
class GateResult:
    admitted_listings: DataFrame
    admitted_contacts: DataFrame
    quarantined_listings: DataFrame
    quarantined_contacts: DataFrame
    gate: DataFrame


def publish_verdicts(spark: SparkSession, files: DataFrame, controls: DataFrame, stats: DataFrame, root: str) -> DataFrame:
    """Judge every delivery and keep the verdicts of the gate and of its three checks.

    Each run adds a version to the tables under ``root/audit``, so earlier verdicts stay.
    """
    checks = {
        "check_manifest": deliveries.check_manifest(files, controls, stats),
        "check_headers": deliveries.check_headers(files, stats),
        "check_volume": deliveries.check_volume(files, stats),
    }
    for name, verdicts in checks.items():
        publish_table(verdicts, f"{root}/audit/{name}")
    stored = [read_published(spark, f"{root}/audit/{name}") for name in checks]
    publish_table(deliveries.gate_deliveries(files, *stored), f"{root}/audit/gate")
    return read_published(spark, f"{root}/audit/gate")


def publish_contact_times(spark: SparkSession, contact_rows: DataFrame, files: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Store the exact moment of every lead, and per sender how many lines have no defined zone."""
    publish_table(contact_times(contact_rows, files, zones), f"{root}/contact_times")
    times = read_published(spark, f"{root}/contact_times")
    publish_table(undefined_zones(times), f"{root}/undefined_zones")
    return times


def validate_and_gate(
    spark: SparkSession,
    files: DataFrame,
    controls: DataFrame,
    listing_rows: DataFrame,
    contact_rows: DataFrame,
    sources: DataFrame,
    root: str,
) -> GateResult:
    """Run all delivery checks, store them, and store admitted and quarantined rows under ``root``."""
    stats = materialize(deliveries.file_statistics(listing_rows, contact_rows), "file-statistics")
    publish_table(deliveries.check_row_contract(stats), f"{root}/audit/check_row_contract")
    publish_table(deliveries.check_delivery_sla(files, sources), f"{root}/audit/check_delivery_sla")
    gate = publish_verdicts(spark, files, controls, stats, root)
    discard(stats)
    verdicts = materialize(deliveries.file_verdicts(files, gate), "file-verdicts")
    out = {}
    for feed, rows in (("listings", listing_rows), ("contacts", contact_rows)):
        admitted, quarantined = deliveries.split_rows(rows, verdicts)
        publish_table(admitted, f"{root}/admitted/{feed}")
        publish_table(quarantined, f"{root}/quarantine/{feed}")
        out[feed] = (read_published(spark, f"{root}/admitted/{feed}"), read_published(spark, f"{root}/quarantine/{feed}"))
    discard(verdicts)
    return GateResult(out["listings"][0], out["contacts"][0], out["listings"][1], out["contacts"][1], gate)


def daily_batch_run(
    spark: SparkSession,
    files: DataFrame,
    controls: DataFrame,
    listing_rows: DataFrame,
    contact_rows: DataFrame,
    sources: DataFrame,
    root: str,
) -> DataFrame:
    """Gate the deliveries, rebuild current listings and the mart from admitted rows, test, snapshot.

    Every step replaces its tables, and the history step skips runs already stored,
    so a failed run can simply be started again. Returns the stored mart.
    """
    gated = validate_and_gate(spark, files, controls, listing_rows, contact_rows, sources, f"{root}/gate")
    mart = build_leads_mart(spark, gated.admitted_listings, gated.admitted_contacts, f"{root}/warehouse")
    snapshot_step(spark, gated.admitted_listings, f"{root}/history")
    return mart
