"""Tables kept by key, of which a merge rewrites only the buckets that it touches.

Rows are dealt to a fixed number of buckets by a hash of their key. Each merge writes the new
contents of some buckets as one version; the table at a version is, for each bucket, what was
written last. A version counts once Spark has committed it, so a merge that dies leaves no trace,
and older versions stay readable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.sources.store import VERSION_PREFIX, list_children, published_versions

#: Buckets of a new table. Choose about one per 100 MB that the table will hold.
BUCKETS = 64


def _layout(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """Folder and number of buckets of a stored table."""
    found = [n for n in list_children(spark, root) if n.startswith("of=")]
    return (f"{root}/{found[0]}", int(found[0].removeprefix("of="))) if found else None


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_paths(spark: SparkSession, root: str, version: int | None = None) -> dict[int, str]:
    """Where the contents of each bucket are, now or as of an earlier version."""
    layout = _layout(spark, root)
    paths: dict[int, str] = {}
    if layout:
        for number in published_versions(spark, layout[0]):
            if version is None or number <= version:
                folder = f"{layout[0]}/{VERSION_PREFIX}{number:06d}"
                paths |= {int(n.removeprefix("bucket=")): f"{folder}/{n}" for n in list_children(spark, folder) if n.startswith("bucket=")}
    return paths


def bucket_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all merges so far."""
    layout = _layout(spark, root)
    return published_versions(spark, layout[0]) if layout else []


def read_buckets(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None, only: Iterable[int] | None = None) -> DataFrame:
    """The stored table, or some of its buckets; empty if nothing is stored."""
    paths = bucket_paths(spark, root, version)
    wanted = list(paths.values()) if only is None else [paths[b] for b in only if b in paths]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def touched_buckets(spark: SparkSession, root: str, rows: DataFrame, key: str, buckets: int = BUCKETS) -> list[int]:
    """Buckets to which the keys of ``rows`` belong."""
    layout = _layout(spark, root)
    return [r[0] for r in rows.select(bucket_of(key, layout[1] if layout else buckets)).distinct().collect()]


def merge_buckets(
    spark: SparkSession, root: str, rows: DataFrame, key: str, schema: T.StructType, merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS
) -> None:
    """Merge ``rows`` into the table, reading and rewriting only the buckets of their keys.

    ``merge`` gets the stored rows of those buckets and the new rows, and returns what the
    buckets hold from now on, in the columns of ``schema``. It may not leave a bucket empty that
    had rows. ``buckets`` counts when the table is new.
    """
    layout = _layout(spark, root) or (f"{root}/of={buckets}", buckets)
    touched = touched_buckets(spark, root, rows, key, buckets)
    if touched:
        merged = merge(read_buckets(spark, root, schema, only=touched), rows).select(*schema.fieldNames())
        number = max([int(n.removeprefix(VERSION_PREFIX)) for n in list_children(spark, layout[0]) if n.startswith(VERSION_PREFIX)], default=0) + 1
        # More tasks than buckets, so that few tasks have to sort several buckets.
        by_bucket = merged.withColumn("bucket", bucket_of(key, layout[1])).repartition(2 * len(touched), "bucket")
        by_bucket.write.partitionBy("bucket").parquet(f"{layout[0]}/{VERSION_PREFIX}{number:06d}")
