"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (u, v: bigint); root is the smallest node it can reach.

    Alternates two rewrites until nothing changes: each node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows.  The number of passes grows with the
    logarithm of the longest chain, and no pass holds a component in one task.  Each pass is
    checkpointed.  Loops (u = v) are ignored; no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    order = F.struct(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = edges.where("u != v").select(order.alias("e")).select("e.*").distinct().checkpoint()
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct())
        edges = smaller.checkpoint()
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
