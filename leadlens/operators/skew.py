"""Joins that stay balanced when one key holds a large share of the rows.

A featured listing can draw a tenth of all leads or more; joined by listing id, all
its leads would meet in one task. Hot keys are found first with a one-pass
frequent-items summary (their number is bounded by ``1 / hot_share``, so the list
is small by construction and safe to broadcast). Rows of hot keys on the big side get
a salt in ``0 .. salts - 1`` taken from a hash of another column; the small side's
rows of hot keys are copied once per salt. The join on (key, salt) then spreads a
hot key over ``salts`` tasks, and cold keys join exactly as before.

The pass that finds hot keys also counts the rows, so that large inputs are joined in
more tasks than the session's setting and the memory of a task does not grow with them.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the big side's rows.
HOT_SHARE = 0.001
# Tasks a hot key is spread over.
SALTS = 64
# Rows of the big side that one task gets, about, where the session's number of tasks would give it more.
ROWS_PER_TASK = 500_000


def hot_keys(big: DataFrame, key: str, hot_share: float = HOT_SHARE, seen: Observation | None = None) -> DataFrame:
    """Keys that may hold at least ``hot_share`` of ``big``'s rows (at most ``1 / hot_share`` of them).

    One pass with Spark's frequent-items summary: per-partition counters are merged
    without shuffling the keys, and no key holding that share is ever missed. A few
    keys below the share may be reported as well; salting them costs nothing in
    correctness. ``seen`` gets the number of rows, as ``rows``.
    """
    keys = big.select(key).observe(seen or Observation(), F.count(F.lit(1)).alias("rows"))
    row = keys.where(F.col(key).isNotNull()).freqItems([key], support=hot_share).first()
    hot = [k for k in (row[0] if row is not None else None) or [] if k is not None]
    return big.sparkSession.createDataFrame([(k,) for k in hot], f"{key} string")


def in_enough_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` if ``rows`` rows are too many for the session's number of tasks, else as it is."""
    tasks = ceil(rows / ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    hot_share: float = HOT_SHARE,
    salts: int = SALTS,
    distinct: bool = False,
    group_by: tuple[str, ...] = (),
) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` spread over ``salts`` tasks.

    ``spread_by`` is a column of ``big`` whose hash picks the salt (e.g. the lead id).
    ``how`` is ``inner`` or ``left`` (rows of ``big`` are never duplicated or lost).
    Rows without a key match nothing and are spread too. With ``distinct``, equal rows of
    the result count once; they are in one task already, so this moves no data. ``group_by``
    names the columns by which the caller groups the result next, so that this also gets enough tasks.
    """
    seen = Observation()
    hot = F.broadcast(hot_keys(big, key, hot_share, seen).withColumn("_hot", F.lit(True)))
    rows = seen.get.get("rows", 0)
    salt = F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts))).otherwise(F.lit(0))
    big_salted = big.join(hot, key, "left").withColumn("_salt", salt.cast("int")).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    small_salted = small.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    joined = in_enough_tasks(big_salted, rows, key, "_salt").join(small_salted, [key, "_salt"], how)
    joined = (joined.distinct() if distinct else joined).drop("_salt")
    return in_enough_tasks(joined, rows, *group_by) if group_by else joined
