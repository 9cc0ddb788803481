"""Streams equal the batch result, also when stopped and restarted between arrivals."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from rows import contact_rows, listing_rows
from leadlens.sources.buckets import bucket_paths, merge_buckets, read_buckets, touched_buckets

D = dt.date


def test_a_merge_rewrites_only_touched_buckets(spark, tmp_path):
    root, schema = str(tmp_path / "table"), T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    table = lambda rows: spark.createDataFrame(rows, schema)
    larger = lambda stored, new: stored.unionByName(new).groupBy("id").agg(F.max("n").alias("n"))
    merge_buckets(spark, root, table([(f"k{i}", i) for i in range(50)]), "id", schema, larger, buckets=8)
    before = bucket_paths(spark, root)
    merge_buckets(spark, root, table([("k3", 100), ("k4", 1), ("new", 5)]), "id", schema, larger)
    after = bucket_paths(spark, root)
    touched = touched_buckets(spark, root, table([("k3", 0), ("k4", 0), ("new", 0)]), "id")
    assert len(before) == 8 and {b for b in after if after[b] != before[b]} == set(touched)
    expected = {f"k{i}": i for i in range(50)}
    assert dict(map(tuple, read_buckets(spark, root, schema, version=1).collect())) == expected
    assert dict(map(tuple, read_buckets(spark, root, schema).collect())) == expected | {"k3": 100, "new": 5}
