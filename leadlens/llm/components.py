"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``a``, ``b``: long) the smallest id it can reach.

    Returns ``node``, ``component`` for nodes that differ from their component's smallest
    id. Each round hangs all neighbours of a node below its smallest neighbour, first for
    larger and then for smaller ones, which shortens paths by half or more. Links with a
    null end are ignored; no links give an empty table.
    """
    edges = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (
            larger.join(lowest, "a")
            .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a > b")
            .distinct()
        )
        following = _stored(smaller)
        discard(edges)
        edges, before, state = following, state, _state(following)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges, "links")


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the links: equal in two rounds once nothing changes."""
    return tuple(edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())
