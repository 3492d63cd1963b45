"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteworks.llm.texts import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``low``, the smallest of a and all its neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a").withColumn("low", F.least("a", "low"))


def components(edges: DataFrame) -> DataFrame:
    """One row (``node``, ``root``) for each node of the edges (``a``, ``b``); root is the smallest node reachable.

    Parallel union-find: every round hooks the neighbours of each node to the smallest of them,
    first the larger neighbours and then the smaller ones, which also shortens the paths (the
    large-star and small-star steps of Kiveris et al., 2014). The number of rounds grows with the
    logarithm of the longest path. Each round is written to the shared folder; only a checksum
    comes to the driver.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _lowest(large.distinct())
        hooked = small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        edges = stored(hooked.select("e.a", F.col("e.low").alias("b")).where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = now
