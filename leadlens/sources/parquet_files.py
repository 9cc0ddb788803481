"""Schemas of delivered Parquet files, read from their footers.

Senders write files on their own, so no common schema can be assumed. Each file's footer
is read by itself on the executors; data pages stay unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leadlens.sources.landing import FILES_PER_TASK, list_delivered_files
from leadlens.sources.opening import open_file


def file_schemas(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Schema of every ``root/feed/*/*.parquet``.

    Returns ``file_path`` (relative to ``root``), ``feed``, ``readable`` (false for empty or
    broken files) and ``columns``: name and type in file order. Types are named as in Spark
    SQL; a column without any value may have the type void.
    """
    files = list_delivered_files(spark, root, feed, ".parquet")
    tasks = files.count() // FILES_PER_TASK + 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = [footer_columns(path) if size else None for path, size in zip(batch["path"], batch["size_bytes"], strict=True)]
            yield pd.DataFrame({"file_path": batch["file_path"], "feed": feed, "readable": [c is not None for c in columns], "columns": [c or [] for c in columns]})

    return files.repartition(tasks).mapInPandas(read, "file_path string, feed string, readable boolean, columns array<struct<name: string, type: string>>")


def footer_columns(uri: str) -> list[dict] | None:
    """Names and types of a Parquet file's columns; None if it is no whole Parquet file."""
    with open_file(uri) as file:
        try:
            return [{"name": f.name, "type": type_name(f.type)} for f in pq.read_schema(file)]
        except pa.ArrowInvalid:
            return None
        except OSError as error:
            # PyArrow reports a damaged footer as an input error; others are failures of the store.
            if "thrift" in str(error).lower():
                return None
            raise


def type_name(kind: pa.DataType) -> str:
    """The Spark SQL name of the types that deliveries use; PyArrow's name of others."""
    if pa.types.is_dictionary(kind):
        kind = kind.value_type
    names = ((pa.types.is_timestamp, "timestamp"), (pa.types.is_date, "date"), (pa.types.is_int64, "bigint"), (pa.types.is_null, "void"))
    return next((name for fits, name in (*names, (pa.types.is_string, "string"), (pa.types.is_large_string, "string")) if fits(kind)), str(kind))
