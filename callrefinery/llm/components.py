"""Connected components of a large undirected graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _to_least(edges: DataFrame, every: bool) -> DataFrame:
    """Tie neighbours to the least node around each node: the larger neighbours, or (``every``) the smaller ones and itself."""
    near = edges.select("u", "v") if every else edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    tied = near.join(least, "u")
    if every:
        pairs = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    else:
        pairs = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return pairs.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; a component is named by its least node.

    ``edges`` has two columns of one orderable type.  Alternating star steps end after a
    number of rounds that grows with the logarithm of the longest chain.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "edges")
    sign = None
    while True:
        total = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if tuple(total) == sign or not total[0]:
            break
        sign = tuple(total)
        now = stored(_to_least(_to_least(now, every=False), every=True), "edges")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
