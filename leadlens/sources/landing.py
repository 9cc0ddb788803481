"""Loading delivered CSV files from the landing area.

Deliveries land as ``FEED/YYYY-MM-DD/SOURCE-NNN.csv``. Senders reorder, upper-case,
drop or add columns, so every file is bound **by its own header**, ignoring case:

1. the executors list the files of each dated folder (zero-byte files included);
2. each file's header is its first record, of which the executors read only the first bytes;
3. data records are parsed by Spark's CSV reader into positional columns, then
   joined to their file's header (one row per file) and picked by name.

Everything stays distributed; the driver only sees file names.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.parse import parse_iso_date
from leadlens.session import materialize
from leadlens.sources.opening import list_folder, open_file
from leadlens.sources.tables import CONTACT_COLUMNS, LISTING_COLUMNS, LISTING_OPTIONAL_COLUMNS

FEED_COLUMNS = {"listings": LISTING_COLUMNS, "contacts": CONTACT_COLUMNS}
# Columns that some senders add and raw tables always have, so that they can be promoted later.
OPTIONAL_COLUMNS = {"listings": LISTING_OPTIONAL_COLUMNS, "contacts": ()}
# Files whose first bytes one task reads, about.
FILES_PER_TASK = 200
# Dated folders that one task lists, about.
FOLDERS_PER_TASK = 50
# Most tasks that Spark uses to look up given files. By default it takes one task a file, up to 10,000.
LOOKUP_TASKS = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
# What opening a file counts for when Spark deals files to tasks. By default a task gets 32 files at most.
OPENING_COST = ("spark.sql.files.openCostInBytes", "262144")
# Reader settings: doubled quotes, text kept exactly (no trimming), records that may hold line
# breaks between quotes. An empty field is NULL, and quotes with nothing between are empty text.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    # What the reader puts in place of an empty field; the default cannot be told from empty text.
    "nullValue": "\u0001",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Each file gets a buffer of its own. The default, a million characters, costs more than reading a small file.
    "inputBufferSize": "65536",
}


def relative_path(full_path: Column) -> Column:
    """``FEED/FOLDER/FILE`` from a full file URI (its last three segments)."""
    return F.substring_index(full_path, "/", -3)


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Reads run and streams started in this block look up and read many small files in few tasks."""
    settings = dict((LOOKUP_TASKS, OPENING_COST))
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def list_delivered_files(spark: SparkSession, root: str, feed: str, ending: str = ".csv") -> DataFrame:
    """Every file matching ``root/feed/*/*.csv``, zero-byte ones included: (path, file_path, size_bytes)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{feed}/*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [(s.getPath().toString(),) for s in fs.globStatus(pattern) or [] if s.isDirectory()]

    def files_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["folder"]:
                found = [(f"{folder}/{name}", size) for name, size in list_folder(folder) if name.endswith(ending)]
                yield pd.DataFrame(found, columns=["path", "size_bytes"])

    listed = spark.createDataFrame(folders, "folder string").repartition(len(folders) // FOLDERS_PER_TASK + 1)
    files = listed.mapInPandas(files_in, "path string, size_bytes long")
    return materialize(files.withColumn("file_path", relative_path(F.col("path"))), "files")


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file_path, names) of each file that is not empty: the fields of its first record, as written.

    Only the first bytes of each file are read, on the executors. ``file_path`` is relative
    (``FEED/FOLDER/FILE``), so it matches whatever URI form the listing gave.
    """

    def first_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = []
            for path in batch["path"]:
                with open_file(path) as file:
                    names.append(next(csv.reader(io.TextIOWrapper(file, "utf-8-sig", "replace", newline="")), None))
            yield pd.DataFrame({"path": batch["path"], "names": names})

    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(len(paths) // FILES_PER_TASK + 1)
    found = listed.mapInPandas(first_records, "path string, names array<string>").where("names is not null")
    return materialize(found.select(relative_path(F.col("path")).alias("file_path"), "names"), "headers")


def column_names(names: Column | str = "names") -> Column:
    """Names of a header trimmed and lower-cased, since senders write them in any case."""
    return F.transform(names, lambda x: F.lower(F.trim(x)))


def whole_folders(spark: SparkSession, paths: list[str], ending: str = ".csv") -> list[str]:
    """Paths to give to a reader for the files in ``paths``: a folder where at least half of its files are wanted.

    Spark looks up each given path by itself, so folders save most of that work. The reader
    then also finds the other files of those folders, which the caller has to leave out.
    """
    wanted: dict[str, list[str]] = {}
    for path in paths:
        wanted.setdefault(path.rpartition("/")[0], []).append(path)

    def count_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(files=[sum(name.endswith(ending) for name, _ in list_folder(f)) for f in batch["folder"]])

    folders = spark.createDataFrame([(f,) for f, files in wanted.items() if len(files) > 1], "folder string")
    counted = folders.repartition(len(wanted) // FOLDERS_PER_TASK + 1).mapInPandas(count_files, "folder string, files long")
    whole = {r["folder"] for r in counted.collect() if r["files"] <= 2 * len(wanted[r["folder"]])}
    return [path for folder, files in wanted.items() for path in ([folder] if folder in whole else files)]


def read_lines(spark: SparkSession, paths: list[str], width: int) -> DataFrame:
    """Data lines of the given CSV files as ``width`` positional text columns plus relative ``file_path``.

    Lines of other files in the same folders may come with them; see :func:`whole_folders`.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    if not paths:
        return spark.createDataFrame([], schema.add("file_path", T.StringType()))
    with many_files(spark):
        reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("pathGlobFilter", "*.csv")
        lines = reader.csv(whole_folders(spark, paths))
    return lines.withColumn("file_path", relative_path(F.col("_metadata.file_path")))


def bind_by_header(lines: DataFrame, headers: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Pick ``columns`` from positional lines by their file's header names; absent columns are NULL.

    Lines of files without a header in ``headers`` are left out. The place of each column and
    ``data_date`` are worked out once per file, not per line.
    """
    values = F.array(*[c for c in lines.columns if c.startswith("_c")])
    _, folder = delivery_of(F.col("file_path"))
    named = headers.select("file_path", column_names().alias("_names"), parse_iso_date(folder).alias("_date"))
    places = [(F.array_position("_names", F.lit(c)).cast("int") - 1).alias(f"_at{i}") for i, c in enumerate(columns)]
    bound = lines.join(named.select("file_path", "_date", *places), "file_path", "inner")
    picked = [F.get(values, F.col(f"_at{i}")).alias(c) for i, c in enumerate(columns)]
    return bound.select(*picked, F.col("_date").alias("data_date"), "file_path")


def load_feed(
    spark: SparkSession,
    root: str,
    feed: str,
    paths: list[str] | None = None,
    headers: DataFrame | None = None,
    keep_optional: bool = False,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Raw lines of a feed's files, bound by header name: the feed's columns as text,
    ``data_date`` (the folder name as a date, else NULL) and ``file_path`` relative to ``root``.

    ``paths`` limits the load to some files (e.g. those not loaded yet); ``headers`` is the
    table of :func:`file_headers` for just these, if it is known already. ``also`` names further columns.
    ``keep_optional`` also keeps every other column that a header names (NULL where a file
    lacks it); one named like a column added here gets ``_delivered`` appended.
    """
    if paths is None:
        paths = [r["path"] for r in list_delivered_files(spark, root, feed).where(F.col("size_bytes") > 0).collect()]
    heads = headers if headers is not None else file_headers(spark, paths)
    width = heads.agg(F.max(F.size("names"))).first()[0] or 1
    columns = FEED_COLUMNS[feed] + also
    if keep_optional:
        columns += OPTIONAL_COLUMNS[feed]
        delivered = heads.select(F.explode(column_names())).distinct().collect()
        columns += tuple(sorted({r[0] for r in delivered if r[0]} - {*columns}))
    bound = bind_by_header(read_lines(spark, paths, width), heads, columns)
    names = [f"{c}_delivered" if c in ("data_date", "file_path") else c for c in columns]
    return bound.toDF(*names, "data_date", "file_path")


def delivery_of(file_path: Column) -> tuple[Column, Column]:
    """(source_code, folder) of a relative ``FEED/FOLDER/SOURCE-NNN.csv`` path."""
    folder = F.regexp_extract(file_path, r"^[^/]+/([^/]+)/", 1)
    source = F.regexp_extract(file_path, r"/([^/-]+)-[^/]*$", 1)
    return source, folder
