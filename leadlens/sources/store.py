"""Storing result tables as Parquet on any Hadoop-compatible file system.

Two layouts are used:

* **Published tables** are replaced in full on every run. Each run writes a new
  numbered version folder; a version becomes visible only once Spark's committer
  has written its ``_SUCCESS`` marker, and readers take the newest visible one.
  A failed or running write therefore never shows a half-written table.
* **Partitioned tables** (the mart by month) are refreshed in place with dynamic
  partition overwrite: only the partitions present in the new rows are replaced,
  everything else stays byte-for-byte as stored. A partition that must become
  empty is overwritten by an empty write, which Spark commits like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a relation without storing it, so later steps (and SQL) can scan it by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of a published table, oldest first."""
    out = []
    for name in list_children(spark, root):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX) :].isdigit():
            if path_exists(spark, f"{root}/{name}/{SUCCESS_MARKER}"):
                out.append(int(name[len(VERSION_PREFIX) :]))
    return sorted(out)


def _next_version(spark: SparkSession, root: str) -> int:
    taken = [
        int(n[len(VERSION_PREFIX) :])
        for n in list_children(spark, root)
        if n.startswith(VERSION_PREFIX) and n[len(VERSION_PREFIX) :].isdigit()
    ]
    return max(taken, default=0) + 1


def publish_table(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns the version path."""
    version = _next_version(df.sparkSession, root)
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{version:06d}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def read_published(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of a published table, or None if there is none."""
    versions = published_versions(spark, root)
    if not versions:
        return None
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{versions[-1]:06d}"
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def month_key(day_col: str) -> F.Column:
    """Partition value ``YYYY-MM`` of a date column."""
    return F.date_format(F.col(day_col), "yyyy-MM")


def overwrite_partitions(
    df: DataFrame,
    root: str,
    partition_col: str,
    clear: tuple[str, ...] = (),
) -> None:
    """Replace the partitions present in ``df`` and empty the partitions listed in ``clear``.

    Partitions not named anywhere are left untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(root)
    )
    empty = df.where(F.lit(False)).drop(partition_col)
    for value in clear:
        empty.coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{partition_col}={value}")


def partition_values(spark: SparkSession, root: str, partition_col: str) -> list[str]:
    """Values of the partitions stored under ``root``."""
    prefix = f"{partition_col}="
    return [n[len(prefix) :] for n in list_children(spark, root) if n.startswith(prefix)]


def read_partitioned(spark: SparkSession, root: str, schema=None) -> DataFrame:
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)
