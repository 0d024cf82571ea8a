"""Connected components by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.sources.tables import cut_lineage


def _only_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one edge and no ``b`` is an ``a`` itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("n"), F.lit(0).alias("centre")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("id").agg((F.sum("n") + F.max("centre")).alias("n"))
    return (ends.agg(F.max("n")).first()[0] or 0) <= 1


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id of ``edges`` (``a``, ``b``).

    Each round links the larger neighbours of every id, then the smaller ones,
    to the smallest neighbour, until only stars are left. The number of rounds
    grows with the logarithm of the size, and no round has more rows than edges.
    """
    pairs = edges.filter(F.col("a") != F.col("b"))
    state = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _only_stars(state):
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        larger = (both.filter(F.col("b") > F.col("a")).join(least, F.col("a") == F.col("u"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        joined = larger.join(least, F.col("a") == F.col("u"))
        state = cut_lineage(joined.select("a", F.col("m").alias("b")).union(
            joined.filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
    return state.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        state.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
