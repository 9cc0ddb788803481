"""Data-quality checks on the staged tables and the mart, and lead diagnostics.

Each check returns its violations and passes when there are none. The report
runs all declared tests at once; every test is a partially aggregated count, so
no check moves whole tables to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.metrics import is_active
from leadlens.functions.parse import utc_date
from leadlens.operators.activity import DEFAULT_DIMS
from leadlens.operators.skew import salted_join

# Accepted values of the enumerations, as declared by the data tests.
PROPERTY_TYPES = ("apartment", "house", "parking")
CONTACT_SOURCES = ("organic", "paid", "partner")

# The declared tests: (table, column, rule, argument).
DECLARED_TESTS = (
    ("listings", "listing_id", "not_null", None),
    ("listings", "property_type", "not_null", None),
    ("listings", "price", "not_null", None),
    ("listings", "created_at", "not_null", None),
    ("listings", "updated_at", "not_null", None),
    ("listings", "listing_id", "unique", None),
    ("listings", "property_type", "accepted_values", PROPERTY_TYPES),
    ("contacts", "contact_id", "not_null", None),
    ("contacts", "listing_id", "not_null", None),
    ("contacts", "contact_timestamp", "not_null", None),
    ("contacts", "contact_id", "unique", None),
    ("contacts", "contact_source", "accepted_values", CONTACT_SOURCES),
    ("contacts", "listing_id", "relationships", ("listings", "listing_id")),
    ("mart", "metric_date", "not_null", None),
    ("mart", "region", "not_null", None),
    ("mart", "property_type", "not_null", None),
    ("mart", "active_listing_count", "not_null", None),
    ("mart", "leads_count", "not_null", None),
    ("mart", "leads_per_active_listing", "not_null", None),
)

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` on more than one row, with ``n`` = their row count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
    """Non-null values of ``col`` outside ``values`` (exact comparison), with ``n`` = their row count."""
    bad = F.col(col).isNotNull() & ~F.col(col).isin(*values)
    return df.where(bad).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str, spread_by: str | None = None) -> DataFrame:
    """Child rows whose non-null ``col`` matches no parent ``key``; all child columns, repeats kept.

    With ``spread_by`` (a child column), hot values of ``col`` are salted so that a
    value holding a large share of the child rows does not land in one task.
    """
    keys = parent.select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct().withColumn("_found", F.lit(True))
    rows = child.where(F.col(col).isNotNull())
    if spread_by is None:
        return rows.join(keys.drop("_found"), col, "left_anti").select(*child.columns)
    matched = salted_join(rows, keys, col, spread_by, "left")
    return matched.where(F.col("_found").isNull()).select(*child.columns)


def _report_rows(table: str, checks: list[tuple[str, str, Column]], source: DataFrame) -> DataFrame:
    """One aggregate over ``source`` computing every (column, rule, failures) of one table."""
    agg = source.agg(*[expr.alias(f"_f{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_f{i}").cast("long").alias("failures"))
            for i, (col, rule, _) in enumerate(checks)
        ]
    )
    return agg.select(F.explode(rows).alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.failures"
    )


def quality_report(listings: DataFrame, contacts: DataFrame, mart: DataFrame) -> DataFrame:
    """All declared tests as one table: (table_name, column_name, rule, failures, passed).

    not_null counts NULL rows; unique counts distinct non-null values on more than one
    row; accepted_values counts rows with a non-null value outside the set;
    relationships counts rows with a non-null key absent from the parent.
    """
    tables = {"listings": listings, "contacts": contacts, "mart": mart}
    parts = []
    for name, df in tables.items():
        row_checks = []
        for table, col, rule, arg in DECLARED_TESTS:
            if table != name:
                continue
            if rule == "not_null":
                row_checks.append((col, rule, F.count_if(F.col(col).isNull())))
            elif rule == "accepted_values":
                row_checks.append((col, rule, F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*arg))))
        if row_checks:
            parts.append(_report_rows(name, row_checks, df))
    for table, col, rule, arg in DECLARED_TESTS:
        if rule == "unique":
            repeated = check_unique(tables[table], col).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(
                repeated.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), "failures")
            )
        elif rule == "relationships":
            parent, key = arg
            child = tables[table]
            # Counted per value first, so that the join gets one short row per value.
            values = child.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            orphans = check_relationship(values, col, tables[parent], key).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
            parts.append(
                orphans.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), "failures")
            )
    report = reduce(DataFrame.unionByName, parts)
    return report.select("table_name", "column_name", "rule", "failures", (F.col("failures") == 0).alias("passed"))


def orphan_leads(orphan_rows: DataFrame) -> DataFrame:
    """Per orphan listing id: distinct non-null contact ids and the first and last contact date."""
    return orphan_rows.groupBy("listing_id").agg(
        F.countDistinct("contact_id").alias("leads"),
        F.min("contact_date").alias("first_contact_date"),
        F.max("contact_date").alias("last_contact_date"),
    )


def duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Repeated contact ids: plain re-sends versus ids reused for different leads.

    ``versions`` counts distinct (listing_id, contact_source, contact_timestamp), NULL
    being a value; ``files`` the distinct files the id came in.
    """
    version = F.struct("listing_id", "contact_source", "contact_timestamp")
    return (
        contacts.where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(version).alias("versions"),
            F.countDistinct("file_id").alias("files"),
        )
        .where(F.col("row_count") > 1)
        .select("contact_id", "row_count", "versions", "files", (F.col("versions") > 1).alias("conflicting"))
    )


def _attributed_pairs(contacts: DataFrame, listings: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    leads = contacts.where(F.col("contact_id").isNotNull() & F.col("contact_date").isNotNull()).select(
        "contact_id", "listing_id", "contact_date"
    )
    return salted_join(leads, listings.select("listing_id", "created_at", "updated_at", *dims), "listing_id", "contact_id")


def _cells(mart: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    return mart.select(F.col("metric_date").alias("_m_date"), *[F.col(d).alias(f"_m_{d}") for d in dims])


def _cell_match(dims: tuple[str, ...]) -> Column:
    cond = F.col("contact_date") == F.col("_m_date")
    for d in dims:
        cond = cond & (F.col(d) == F.col(f"_m_{d}"))
    return cond


def inactive_listing_leads(
    contacts: DataFrame, listings: DataFrame, mart: DataFrame, dims: tuple[str, ...] = DEFAULT_DIMS
) -> DataFrame:
    """Per mart cell, distinct counted leads whose current listing row was not active that day."""
    pairs = _attributed_pairs(contacts, listings, dims).where(~is_active("contact_date", "created_at", "updated_at"))
    counted = pairs.join(_cells(mart, dims), _cell_match(dims), "left_semi")
    return counted.groupBy(F.col("contact_date").alias("metric_date"), *dims).agg(
        F.countDistinct("contact_id").alias("inactive_leads")
    )


def dropped_leads(
    contacts: DataFrame, listings: DataFrame, mart: DataFrame, dims: tuple[str, ...] = DEFAULT_DIMS
) -> DataFrame:
    """Leads on known listings that the mart does not count: NULL segment or no active cell."""
    pairs = _attributed_pairs(contacts, listings, dims)
    lost = pairs.join(_cells(mart, dims), _cell_match(dims), "left_anti")
    return lost.groupBy(F.col("contact_date").alias("metric_date"), *dims).agg(
        F.countDistinct("contact_id").alias("dropped_leads")
    )


def late_lead_report(contacts: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Per contact date, leads that first landed more than ``lookback_days`` after they happened.

    A lead is a distinct (contact_id, contact_date); it arrives on the UTC date of its
    earliest landing. Such leads cannot be caught by a backfill of that lookback.
    """
    units = (
        contacts.where(F.col("contact_id").isNotNull() & F.col("contact_date").isNotNull())
        .groupBy("contact_id", "contact_date")
        .agg(F.min("landed_at").alias("first_landed_at"))
        .select("contact_date", F.datediff(utc_date("first_landed_at"), F.col("contact_date")).alias("lag"))
        .where(F.col("lag") > lookback_days)
    )
    return units.groupBy("contact_date").agg(
        F.count(F.lit(1)).alias("late_leads"), F.max("lag").cast("int").alias("max_lag_days")
    )
