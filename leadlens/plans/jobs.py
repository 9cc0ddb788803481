"""Runnable jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet tables
(``listing_rows``, ``contact_rows``, ``delivery_files``, ...) and returns the
result as a DataFrame. Jobs that must store something write under the session's
shared folder (``spark.checkpoint.dir``) in a fresh path per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import activity, leads, listings, mart, quality, reports, staging
from leadlens.session import materialize
from leadlens.sources import tables


# ----------------------------------------------------------------------------
# Inputs


def staged_listings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listing lines read from the landed listing table."""
    return staging.stage_listings(tables.listing_rows(spark, tables_dir))


def staged_contacts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed contact lines read from the landed contact table."""
    return staging.stage_contacts(tables.contact_rows(spark, tables_dir))


def current_listings_of(spark: SparkSession, tables_dir: str, promoted: tuple[str, ...] = ()) -> DataFrame:
    """Current listings from the landed listing change feed (lazy, not stored)."""
    return listings.current_listings(tables.listing_rows(spark, tables_dir), promoted)


def stored_contacts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged contacts materialized once (written to the shared folder and read back).

    Jobs that scan the contacts several times (calendar bounds, hot-key detection,
    the counts) then read typed rows instead of parsing the raw text each time.
    """
    return materialize(staged_contacts_of(spark, tables_dir), "staged-contacts")


def stored_listings_of(spark: SparkSession, tables_dir: str, promoted: tuple[str, ...] = ()) -> DataFrame:
    """Current listings materialized once, for jobs that use them several times."""
    return materialize(current_listings_of(spark, tables_dir, promoted), "current-listings")


def mart_of(spark: SparkSession, tables_dir: str, dims: tuple[str, ...] = activity.DEFAULT_DIMS) -> DataFrame:
    """The daily mart computed from the feeds and materialized once (reports take several passes over it)."""
    computed = mart.leads_mart(stored_listings_of(spark, tables_dir), stored_contacts_of(spark, tables_dir), dims)
    return materialize(computed, "mart")


# ----------------------------------------------------------------------------
# Staging, current state and the calendar


def stage_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and cleaned listing lines, one per raw line."""
    return staged_listings_of(spark, tables_dir)


def stage_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and cleaned lead lines with their contact date, one per raw line."""
    return staged_contacts_of(spark, tables_dir)


def load_with_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged listings with the promoted ``furnished`` flag."""
    return staging.stage_listings(tables.listing_rows(spark, tables_dir), promoted=("furnished_flag",))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day of the metric calendar."""
    return activity.date_bounds(current_listings_of(spark, tables_dir), staged_contacts_of(spark, tables_dir))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day between the metric bounds."""
    lo, hi = activity.date_bounds_values(current_listings_of(spark, tables_dir), staged_contacts_of(spark, tables_dir))
    return activity.date_spine(spark, lo, hi)


def listing_activity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed activity interval of every current listing row."""
    return listings.listing_activity_intervals(current_listings_of(spark, tables_dir))


def active_listings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing-day bridge: every calendar day each current listing is active, stored by month."""
    from leadlens.plans.build import read_listing_days, write_listing_days
    from leadlens.session import new_work_path

    cur = stored_listings_of(spark, tables_dir)
    _, hi = activity.date_bounds_values(cur, staged_contacts_of(spark, tables_dir))
    path = new_work_path(spark, "listing-days")
    write_listing_days(activity.active_listings_by_day(cur, hi), path)
    return read_listing_days(spark, path)


def active_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active listings per day, region and property type."""
    cur = stored_listings_of(spark, tables_dir)
    _, hi = activity.date_bounds_values(cur, staged_contacts_of(spark, tables_dir))
    return activity.active_listing_counts(cur, hi)


def approx_active_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active listings per day, region and property type."""
    cur = stored_listings_of(spark, tables_dir)
    _, hi = activity.date_bounds_values(cur, staged_contacts_of(spark, tables_dir))
    return mart.approx_active_listing_counts(cur, hi)


def attribute_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead with the current region and property type of its listing."""
    return leads.attribute_leads(stored_contacts_of(spark, tables_dir), stored_listings_of(spark, tables_dir))


def lead_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct leads per contact date, region and property type."""
    return leads.lead_counts(stored_contacts_of(spark, tables_dir), stored_listings_of(spark, tables_dir))


def approx_lead_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct leads per contact date, region and property type."""
    return leads.approx_lead_counts(stored_contacts_of(spark, tables_dir), stored_listings_of(spark, tables_dir))


def listing_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current listing: active days, leads received and leads per active day."""
    cur = stored_listings_of(spark, tables_dir)
    contacts = stored_contacts_of(spark, tables_dir)
    _, hi = activity.date_bounds_values(cur, contacts)
    return activity.listing_lifetime(cur, contacts, hi)


def leads_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct leads per contact date, region, property type and contact source."""
    return leads.leads_by_source(stored_contacts_of(spark, tables_dir), stored_listings_of(spark, tables_dir))


# ----------------------------------------------------------------------------
# Marts


def leads_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart by region and property type, computed and not stored."""
    return mart_of(spark, tables_dir)


def leads_mart_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's metric with city and property type as the segment."""
    return mart_of(spark, tables_dir, ("city", "property_type"))


def leads_mart_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's metric per agent."""
    return mart_of(spark, tables_dir, ("agent_id",))


def leads_mart_by_furnished(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's metric split further by the promoted furnished flag."""
    cur = stored_listings_of(spark, tables_dir, promoted=("furnished_flag",))
    return mart.leads_mart(cur, stored_contacts_of(spark, tables_dir), ("region", "property_type", "furnished"))


def leads_mart_with_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart with listings taken off the market counted apart."""
    return mart.leads_mart_with_withdrawals(
        stored_listings_of(spark, tables_dir), stored_contacts_of(spark, tables_dir), tables.listing_status_events(spark, tables_dir)
    )


def monthly_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly leads per active listing by segment, by region, by property type and overall."""
    return mart.monthly_summary(stored_listings_of(spark, tables_dir), stored_contacts_of(spark, tables_dir))


# ----------------------------------------------------------------------------
# Reports over the mart


def trailing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's rows of its last 14 calendar days."""
    return reports.trailing_window(mart_of(spark, tables_dir), 14)


def summarize_last_14d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments ranked by their mean daily leads per active listing over the last 14 days."""
    return reports.summarize_last_days(mart_of(spark, tables_dir), 14)


# Filter used by the dashboard's example view.
EXAMPLE_SLICE = {
    "start": dt.date(2025, 6, 1),
    "end": dt.date(2025, 6, 30),
    "regions": ["Val-d'Orbière", "Haute-Sorelle"],
    "types": None,
}


def slice_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's example filter: June 2025, two regions, every property type."""
    return reports.slice_mart(mart_of(spark, tables_dir), **EXAMPLE_SLICE)


def latest_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the filtered mart on its single latest date."""
    return reports.latest_slice(reports.slice_mart(mart_of(spark, tables_dir)))


def mart_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last dates of the mart, for the dashboard's date filter."""
    return reports.mart_date_range(mart_of(spark, tables_dir))


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and property-type choices for the dashboard's filters."""
    return reports.dimension_values(mart_of(spark, tables_dir))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest date, total leads that day and the mean leads per active listing."""
    return reports.headline_kpis(latest_slice(spark, tables_dir))


def format_headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figures as display text."""
    return reports.format_headline_kpis(headline_kpis(spark, tables_dir))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: summed active listings and leads over the filtered mart, and their ratio."""
    return reports.daily_trend(reports.slice_mart(mart_of(spark, tables_dir)))


def region_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions on the latest filtered day ranked by their ratio of summed leads to listings."""
    return reports.dimension_ranking(latest_slice(spark, tables_dir), "region")


def property_type_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property types on the latest filtered day ranked by their ratio of sums."""
    return reports.dimension_ranking(latest_slice(spark, tables_dir), "property_type")


def latest_kpi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's detail table: every segment of the latest day, best ratio first."""
    return reports.latest_kpi_table(latest_slice(spark, tables_dir))


def mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recent mart rows, newest day and best ratio first."""
    return reports.mart_preview(mart_of(spark, tables_dir), 100)


# ----------------------------------------------------------------------------
# Quality checks and lead diagnostics


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged contact rows without a usable contact timestamp."""
    return quality.check_not_null(staged_contacts_of(spark, tables_dir), "contact_timestamp")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact ids that occur on more than one staged row."""
    return quality.check_unique(staged_contacts_of(spark, tables_dir), "contact_id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged property types outside apartment, house and parking."""
    return quality.check_accepted_values(staged_listings_of(spark, tables_dir), "property_type", quality.PROPERTY_TYPES)


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged contacts whose listing id matches no current listing."""
    return quality.check_relationship(
        staged_contacts_of(spark, tables_dir),
        "listing_id",
        current_listings_of(spark, tables_dir),
        "listing_id",
        spread_by="contact_id",
    )


def orphan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unknown listing id: distinct leads and first and last contact dates."""
    return quality.orphan_leads(check_relationship(spark, tables_dir))


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared data tests on current listings, staged contacts and the mart, as one report."""
    cur = stored_listings_of(spark, tables_dir)
    contacts = stored_contacts_of(spark, tables_dir)
    return quality.quality_report(cur, contacts, mart.leads_mart(cur, contacts))


def duplicate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated contact ids: plain re-sends versus ids reused for different leads."""
    return quality.duplicate_contacts(staged_contacts_of(spark, tables_dir))


def inactive_listing_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mart cell, counted leads whose listing was not active on the lead date."""
    cur = stored_listings_of(spark, tables_dir)
    contacts = stored_contacts_of(spark, tables_dir)
    return quality.inactive_listing_leads(contacts, cur, mart.leads_mart(cur, contacts))


def dropped_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads on known listings that the mart cannot count (NULL segment or no active cell)."""
    cur = stored_listings_of(spark, tables_dir)
    contacts = stored_contacts_of(spark, tables_dir)
    return quality.dropped_leads(contacts, cur, mart.leads_mart(cur, contacts))


def late_lead_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact date, leads that first landed more than 14 days after they happened."""
    return quality.late_lead_report(staged_contacts_of(spark, tables_dir), 14)


# ----------------------------------------------------------------------------
# Listing history and as-was analysis

# Moment of the example point-in-time view.
EXAMPLE_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59)


def history_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every listing delivery day into a fresh history store and return the history."""
    from leadlens.plans.history import snapshot_step
    from leadlens.session import new_work_path

    return snapshot_step(spark, tables.listing_rows(spark, tables_dir), new_work_path(spark, "listing-history"))


def snapshot_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of listings over all delivery days."""
    return history_of(spark, tables_dir)


def listing_history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing as it was at the example moment, from the type-2 history."""
    from leadlens.operators import history

    return history.listing_history_as_of(history_of(spark, tables_dir), EXAMPLE_AS_OF)


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price moves between consecutive versions of each listing."""
    from leadlens.operators import history

    return history.listing_price_changes(history_of(spark, tables_dir))


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's leads in the 14 days before and from every change of its price."""
    from leadlens.operators import prices

    return prices.price_change_effect(history_of(spark, tables_dir), stored_contacts_of(spark, tables_dir), 14)


def monthly_asking_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median asking price per month, region and property type."""
    from leadlens.operators import prices

    latest = tables.listing_rows(spark, tables_dir).agg(F.max("feed_date")).first()[0]
    return prices.monthly_asking_prices(history_of(spark, tables_dir), latest)


def attribute_leads_as_was(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead with the listing attributes valid at its timestamp."""
    from leadlens.operators import history

    return history.attribute_leads_as_was(stored_contacts_of(spark, tables_dir), history_of(spark, tables_dir))


def as_was_vs_current_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and regions whose lead counts change between as-was and current attribution."""
    from leadlens.operators import history

    contacts = stored_contacts_of(spark, tables_dir)
    attributed = leads.attribute_leads(contacts, stored_listings_of(spark, tables_dir))
    as_was = history.attribute_leads_as_was(contacts, history_of(spark, tables_dir))
    return history.as_was_vs_current(attributed, as_was)


def leads_mart_as_was(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart with each listing's segment and dates as they were on each day."""
    from leadlens.operators import history

    contacts = stored_contacts_of(spark, tables_dir)
    lo, hi = activity.date_bounds_values(stored_listings_of(spark, tables_dir), contacts)
    versions = history_of(spark, tables_dir)
    as_was = history.attribute_leads_as_was(contacts, versions)
    return history.leads_mart_as_was(versions, as_was, lo, hi)


# ----------------------------------------------------------------------------
# Stored tables and files


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current-state listings table and return it read back."""
    from leadlens.plans.build import publish_current_listings
    from leadlens.session import new_work_path

    return publish_current_listings(spark, tables.listing_rows(spark, tables_dir), new_work_path(spark, "warehouse"))


def build_leads_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily build into a fresh warehouse folder; returns the stored mart."""
    from leadlens.plans.build import build_leads_mart as build
    from leadlens.session import new_work_path

    return build(
        spark,
        tables.listing_rows(spark, tables_dir),
        tables.contact_rows(spark, tables_dir),
        new_work_path(spark, "warehouse"),
    )


def build_trusted_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and leads that pass every data test, in a fresh folder; returns the leads."""
    from leadlens.plans.trusted import build_trusted_tables as build
    from leadlens.session import new_work_path

    return build(spark, tables.listing_rows(spark, tables_dir), tables.contact_rows(spark, tables_dir), new_work_path(spark, "trusted"))


def build_named_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All models under their names, the mart in a fresh folder; returns each one's kind and row count."""
    from leadlens.plans.build import build_named_relations as build
    from leadlens.session import new_work_path

    return build(spark, tables.listing_rows(spark, tables_dir), tables.contact_rows(spark, tables_dir), new_work_path(spark, "named-mart"))


def publish_mart_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mart as a month-partitioned table and return it read back."""
    from leadlens.plans.build import publish_mart
    from leadlens.session import new_work_path

    return publish_mart(spark, mart_of(spark, tables_dir), new_work_path(spark, "published-mart"))


def export_mart_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the mart as headed CSV and return the files read back."""
    from leadlens.session import new_work_path
    from leadlens.sources.mart_csv import export_csv, read_mart_csv

    path = new_work_path(spark, "mart-csv")
    export_csv(mart_of(spark, tables_dir), path)
    return read_mart_csv(spark, path)


# ----------------------------------------------------------------------------
# Delivery contracts and the gate


def _delivery_inputs(spark: SparkSession, tables_dir: str):
    """The landing registry and per-file line statistics of both row tables."""
    from leadlens.operators import deliveries

    files = tables.delivery_files(spark, tables_dir)
    stats = deliveries.file_line_stats(tables.listing_rows(spark, tables_dir), tables.contact_rows(spark, tables_dir))
    return files, stats


def _stored_file_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every file, stored once for jobs that run several checks."""
    from leadlens.operators import deliveries

    return materialize(deliveries.file_statistics(tables.listing_rows(spark, tables_dir), tables.contact_rows(spark, tables_dir)), "file-statistics")


def _gate_of(files: DataFrame, controls: DataFrame, stats: DataFrame) -> DataFrame:
    from leadlens.operators import deliveries

    return deliveries.gate_deliveries(
        files, deliveries.check_manifest(files, controls, stats), deliveries.check_headers(files, stats), deliveries.check_volume(files, stats)
    )


def check_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file's header checked against its feed's columns."""
    from leadlens.operators import deliveries

    files, stats = _delivery_inputs(spark, tables_dir)
    return deliveries.check_headers(files, stats)


def check_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's files, lines, date and schema version against its control file."""
    from leadlens.operators import deliveries

    files, stats = _delivery_inputs(spark, tables_dir)
    return deliveries.check_manifest(files, tables.delivery_controls(spark, tables_dir), stats)


def check_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and calendar day: lines delivered against the previous day, within tolerance."""
    from leadlens.operators import deliveries

    files, stats = _delivery_inputs(spark, tables_dir)
    return deliveries.check_volume(files, stats)


def check_row_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and rule, lines breaking the row-level data contract."""
    from leadlens.operators import deliveries

    return deliveries.check_row_contract(deliveries.file_statistics(tables.listing_rows(spark, tables_dir), tables.contact_rows(spark, tables_dir)))


def check_delivery_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and calendar day: on time, late or missing against the sender's deadline."""
    from leadlens.operators import deliveries

    return deliveries.check_delivery_sla(tables.delivery_files(spark, tables_dir), tables.feed_sources(spark, tables_dir))


def schema_drift_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose columns differ from those of the sender's previous one."""
    from leadlens.operators import deliveries

    return deliveries.schema_drift_log(tables.delivery_files(spark, tables_dir))


def check_time_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: whether its control states the time zone that its sender declared."""
    from leadlens.operators import deliveries

    return deliveries.check_time_zones(
        tables.delivery_files(spark, tables_dir), tables.delivery_controls(spark, tables_dir), tables.feed_sources(spark, tables_dir)
    )


def contact_times_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact moment of every lead; lines without a defined zone are reported per sender beside it."""
    from leadlens.plans.daily import publish_contact_times
    from leadlens.session import new_work_path

    zones = check_time_zones(spark, tables_dir)
    times = publish_contact_times(
        spark, tables.contact_rows(spark, tables_dir), tables.delivery_files(spark, tables_dir), zones, new_work_path(spark, "contact-times")
    )
    return times.select("contact_id", "contact_timestamp", "contact_at", "zone_source", "landed_at")


def gate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: admitted or quarantined, with the failing checks as reasons; all checks are stored."""
    from leadlens.plans.daily import publish_verdicts
    from leadlens.session import new_work_path

    files, stats = _delivery_inputs(spark, tables_dir)
    return publish_verdicts(spark, files, tables.delivery_controls(spark, tables_dir), materialize(stats, "file-lines"), new_work_path(spark, "gate"))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected deliveries with their reasons, files and lines."""
    from leadlens.operators import deliveries

    files, stats = _delivery_inputs(spark, tables_dir)
    stats = materialize(stats, "file-lines")
    return deliveries.quarantine_report(_gate_of(files, tables.delivery_controls(spark, tables_dir), stats), files, stats)


def sender_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly per sender and feed: deliveries, accepted, late, missing and contract violations."""
    from leadlens.operators import deliveries

    files, stats = tables.delivery_files(spark, tables_dir), _stored_file_statistics(spark, tables_dir)
    return deliveries.sender_scorecard(
        _gate_of(files, tables.delivery_controls(spark, tables_dir), stats),
        check_delivery_sla(spark, tables_dir),
        deliveries.check_row_contract(stats),
        files,
    )


def _gate_inputs(spark: SparkSession, tables_dir: str) -> dict:
    """The landed tables the gate reads."""
    return {
        "files": tables.delivery_files(spark, tables_dir),
        "controls": tables.delivery_controls(spark, tables_dir),
        "listing_rows": tables.listing_rows(spark, tables_dir),
        "contact_rows": tables.contact_rows(spark, tables_dir),
        "sources": tables.feed_sources(spark, tables_dir),
    }


def validate_and_gate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily gate into a fresh folder; returns the admitted contact rows, staged."""
    from leadlens.plans.daily import validate_and_gate
    from leadlens.session import new_work_path

    result = validate_and_gate(spark, root=new_work_path(spark, "gate"), **_gate_inputs(spark, tables_dir))
    return staging.stage_contacts(result.admitted_contacts)


def daily_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily run into a fresh folder; returns the mart built from admitted rows."""
    from leadlens.plans.daily import daily_batch_run as run
    from leadlens.session import new_work_path

    return run(spark, root=new_work_path(spark, "daily"), **_gate_inputs(spark, tables_dir))
