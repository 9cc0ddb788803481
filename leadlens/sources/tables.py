"""Readers for the landed feed tables.

The raw row tables hold every CSV field as text exactly as the sender wrote it,
plus the landing metadata of its file. They are read with explicit schemas so
a scan never infers types and only the named columns reach the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a listings file, in contract order.
LISTING_COLUMNS = (
    "listing_id",
    "property_type",
    "city",
    "region",
    "price",
    "created_at",
    "updated_at",
    "agent_id",
)
# Optional listings column that appears in newer files.
LISTING_OPTIONAL_COLUMNS = ("furnished_flag",)
# Columns of a contacts file, in contract order.
CONTACT_COLUMNS = ("contact_id", "listing_id", "contact_source", "contact_timestamp")

LANDING_FIELDS = [
    T.StructField("file_id", T.LongType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
]

LISTING_ROWS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LISTING_COLUMNS + LISTING_OPTIONAL_COLUMNS] + LANDING_FIELDS
)
CONTACT_ROWS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CONTACT_COLUMNS] + LANDING_FIELDS)

DELIVERY_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("source_code", T.StringType()),
        T.StructField("folder_date", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
DELIVERY_CONTROLS_SCHEMA = T.StructType(
    [
        T.StructField("control_path", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("source_code", T.StringType()),
        T.StructField("data_date", T.StringType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
FEED_SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("source_code", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("deadline_hour", T.IntegerType()),
        T.StructField("onboarded_on", T.DateType()),
    ]
)
LISTING_STATUS_EVENTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("listing_id", "status", "status_date")] + [T.StructField("landed_at", T.TimestampType())]
)

SCHEMAS = {
    "listing_rows": LISTING_ROWS_SCHEMA,
    "contact_rows": CONTACT_ROWS_SCHEMA,
    "delivery_files": DELIVERY_FILES_SCHEMA,
    "delivery_controls": DELIVERY_CONTROLS_SCHEMA,
    "feed_sources": FEED_SOURCES_SCHEMA,
    "listing_status_events": LISTING_STATUS_EVENTS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<tables_dir>/<name>.parquet`` under its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_rows")


def contact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_rows")


def delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_files")


def delivery_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_controls")


def feed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_sources")


def listing_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_status_events")
