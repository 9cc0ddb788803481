"""Staging: type and clean raw feed lines, one output row per input row.

Staging never filters or removes duplicates; that is left to the steps that
need it, so data-quality checks can still see every delivered line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.parse import date_from_clean, parse_flag, price_from_clean, timestamp_from_clean
from leadlens.functions.text import clean_enum, clean_text

STAGED_LISTING_COLUMNS = (
    "listing_id",
    "property_type",
    "city",
    "region",
    "price",
    "created_at",
    "updated_at",
    "agent_id",
)

# Their types.
STAGED_LISTING_FIELDS = [
    T.StructField(c, {"price": T.LongType(), "created_at": T.DateType(), "updated_at": T.DateType()}.get(c, T.StringType())) for c in STAGED_LISTING_COLUMNS
]

STAGED_CONTACT_FIELDS = [
    *[T.StructField(c, T.StringType()) for c in ("contact_id", "listing_id", "contact_source")],
    T.StructField("contact_timestamp", T.TimestampNTZType()),
    T.StructField("contact_date", T.DateType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
]


def _cleaned_listing_text() -> list:
    """First pass: every listing text column trimmed (property type also lower-cased)."""
    return [
        clean_text("listing_id").alias("listing_id"),
        clean_enum("property_type").alias("property_type"),
        clean_text("city").alias("city"),
        clean_text("region").alias("region"),
        clean_text("price").alias("price"),
        clean_text("created_at").alias("created_at"),
        clean_text("updated_at").alias("updated_at"),
        clean_text("agent_id").alias("agent_id"),
    ]


def _typed_listing_columns() -> list:
    """Second pass: price and dates parsed from the trimmed text."""
    return [
        F.col("listing_id"),
        F.col("property_type"),
        F.col("city"),
        F.col("region"),
        price_from_clean(F.col("price")).alias("price"),
        date_from_clean(F.col("created_at")).alias("created_at"),
        date_from_clean(F.col("updated_at")).alias("updated_at"),
        F.col("agent_id"),
    ]


def stage_listings(raw: DataFrame, promoted: tuple[str, ...] = (), with_landed_at: bool = False) -> DataFrame:
    """Typed listings: ids and places trimmed, property type lower-cased, price and dates parsed.

    ``furnished_flag`` stays out unless promoted, in which case it becomes a boolean
    ``furnished`` column (NULL for files that never carried it). ``with_landed_at``
    keeps the landing time, which picking the latest delivery needs.
    """
    extra = [F.col("feed_date"), F.col("file_id")]
    if with_landed_at:
        extra.append(F.col("landed_at"))
    if "furnished_flag" in promoted:
        flag = F.col("furnished_flag") if "furnished_flag" in raw.columns else F.lit(None).cast("string")
        extra.append(parse_flag(flag).alias("furnished"))
    # Two projections: the trimmed text is computed once and then parsed (Spark does
    # not merge projections that would repeat a costly expression).
    cleaned = raw.select(*_cleaned_listing_text(), *extra)
    return cleaned.select(*_typed_listing_columns(), *[c for c in cleaned.columns if c not in STAGED_LISTING_COLUMNS])


def stage_contacts(raw: DataFrame) -> DataFrame:
    """Typed leads: ids trimmed, source lower-cased, wall-clock timestamp and its date."""
    cleaned = raw.select(
        clean_text("contact_id").alias("contact_id"),
        clean_text("listing_id").alias("listing_id"),
        clean_enum("contact_source").alias("contact_source"),
        clean_text("contact_timestamp").alias("contact_timestamp"),
        "file_id",
        "feed_date",
        "landed_at",
    )
    typed = cleaned.withColumn("contact_timestamp", timestamp_from_clean(F.col("contact_timestamp")))
    return typed.select(
        "contact_id",
        "listing_id",
        "contact_source",
        "contact_timestamp",
        F.to_date("contact_timestamp").alias("contact_date"),
        "file_id",
        "feed_date",
        "landed_at",
    )
