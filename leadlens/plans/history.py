"""Stored type-2 listing history: replay, resume and as-was jobs.

The state is one table in buckets by listing id under ``ROOT/history``, with three kinds of rows:

* ``row``: every distinct listing row of every run, the source of all else,
* ``version``: the history of versions that follows from them,
* ``skipped``: keys skipped in a run because their rows disagreed.

All three are committed together, so a stopped step leaves no trace and can be repeated; a step
rewrites only the buckets of its listings. ``ROOT/runs`` holds what each run opened and closed,
from which the history can be read as it was after any run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.operators import history as hist
from leadlens.operators.staging import STAGED_LISTING_COLUMNS, STAGED_LISTING_FIELDS, stage_listings
from leadlens.session import discard, materialize
from leadlens.sources.buckets import BUCKETS, bucket_versions, merge_buckets, read_buckets, touched_buckets
from leadlens.sources.store import overwrite_partitions, partition_values, publish_table, read_published

ROW_COLUMNS = (*STAGED_LISTING_COLUMNS, "run_date")
SKIPPED_COLUMNS = ("listing_id", "run_date", "rows")
VALID = [T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())]
STATE = T.StructType([*STAGED_LISTING_FIELDS, T.StructField("run_date", T.DateType()), *VALID, T.StructField("rows", T.LongType()), T.StructField("kind", T.StringType())])
RUNS = T.StructType([*STAGED_LISTING_FIELDS, *VALID, T.StructField("run_date", T.DateType())])
KINDS = {"row": ROW_COLUMNS, "version": hist.HISTORY_COLUMNS, "skipped": SKIPPED_COLUMNS}


def _of_kind(state: DataFrame, kind: str) -> DataFrame:
    return state.where(F.col("kind") == kind).select(*KINDS[kind])


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions so far."""
    return _of_kind(read_buckets(spark, f"{root}/history", STATE), "version")


def skipped_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys skipped for conflicting rows: (listing_id, run_date, rows)."""
    return _of_kind(read_buckets(spark, f"{root}/history", STATE), "skipped")


def history_after(spark: SparkSession, root: str, run: dt.date) -> DataFrame:
    """The history as it was after the run of a day: later versions and closings are left out."""
    changes = spark.read.schema(RUNS).parquet(f"{root}/runs").where(F.col("run_date") <= F.lit(run))
    latest = changes.groupBy("listing_id", "valid_from").agg(F.max_by(F.struct(*hist.HISTORY_COLUMNS), F.struct("run_date", F.col("valid_to").isNotNull())).alias("v"))
    return latest.select("v.*")


def _apply(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """State of some buckets after new run rows: the history of their listings is derived again from all of their rows.

    It is derived in as many tasks as there are buckets, so that a task holds about one bucket
    of rows. Spark would otherwise join small partitions up to a few large tasks.
    """
    everything = _of_kind(stored, "row").unionByName(fresh)
    accepted, conflicts = hist.run_sources(everything.repartition(BUCKETS, "listing_id"), "run_date")
    parts = {"row": everything, "version": hist.snapshot_history(accepted), "skipped": conflicts}
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [part.withColumn("kind", F.lit(kind)) for kind, part in parts.items()])


def snapshot_step(
    spark: SparkSession,
    raw_listings: DataFrame,
    root: str,
    run_col: str = "feed_date",
    staged: DataFrame | None = None,
    max_runs: int | None = None,
) -> DataFrame:
    """Take in every listing row not yet stored (or those of the next ``max_runs`` runs) and store a new version.

    ``raw_listings`` are landed listing lines (or ``staged`` rows carrying ``run_col``).
    Rows may come in any order and in any number of steps: the history of each listing that
    gets a new row is derived again from all of its rows, so further rows of a stored run and
    late rows of an earlier one end up as if all had been there at once. Repeating rows
    changes nothing. Returns the stored history.
    """
    rows = materialize(hist.run_rows(staged if staged is not None else stage_listings(raw_listings), run_col), "run-rows")
    state = f"{root}/history"
    known = read_buckets(spark, state, STATE, only=touched_buckets(spark, state, rows, "listing_id"))
    stored = _of_kind(known, "row").toDF(*[f"_stored_{c}" for c in ROW_COLUMNS])
    # The rows are distinct already, which a set difference would find out again.
    new = rows.join(stored, [rows[c].eqNullSafe(stored[f"_stored_{c}"]) for c in ROW_COLUMNS], "left_anti")
    if max_runs is not None:
        until = new.select("run_date").distinct().orderBy("run_date").limit(max_runs).agg(F.max("run_date").alias("d")).first()["d"]
        new = new.where(F.col("run_date") <= F.lit(until))
    fresh = materialize(new, "new-runs")
    # Where a step was stopped between the two tables, the next one makes up for its runs.
    unfinished = read_published(spark, f"{root}/unfinished")
    starts = [t.agg(F.min("run_date")).first()[0] for t in (fresh, unfinished) if t is not None]
    since = min((d for d in starts if d is not None), default=None)
    if since is not None:
        publish_table(spark.createDataFrame([(since,)], "run_date date"), f"{root}/unfinished")
        merge_buckets(spark, state, fresh, "listing_id", STATE, _apply)
        _store_runs(spark, root, since)
        publish_table(spark.createDataFrame([(None,)], "run_date date"), f"{root}/unfinished")
    discard(fresh)
    discard(rows)
    return stored_history(spark, root)


def _store_runs(spark: SparkSession, root: str, since: dt.date) -> None:
    """Store again what each run from ``since`` on opened and closed; earlier runs stay as they are."""
    changes = materialize(hist.run_changes(stored_history(spark, root)).where(F.col("run_date") >= F.lit(since)), "run-changes")
    runs = {str(r[0]) for r in changes.select("run_date").distinct().collect()}
    gone = tuple(d for d in partition_values(spark, f"{root}/runs", "run_date") if d >= str(since) and d not in runs)
    overwrite_partitions(changes.repartition("run_date"), f"{root}/runs", "run_date", clear=gone)
    discard(changes)


def replay_history(spark: SparkSession, raw_listings: DataFrame, root: str, runs_per_step: int = 1) -> DataFrame:
    """Replay all runs, storing a new history version after every ``runs_per_step`` runs.

    A stopped replay goes on after its last stored version.
    """
    while True:
        before = bucket_versions(spark, f"{root}/history")
        history = snapshot_step(spark, raw_listings, root, max_runs=runs_per_step)
        if bucket_versions(spark, f"{root}/history") == before:
            return history
