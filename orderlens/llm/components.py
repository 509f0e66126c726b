"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every linked node, where the root is the component's smallest node.

    Each step links a node's larger neighbours to its smallest one, then its smaller
    neighbours too, which turns every component into a star after a number of steps that
    grows with the logarithm of its size. Steps are written to the checkpoint folder. Self links
    and nulls are ignored; an empty table gives an empty result.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = materialize(edges.where("high > low and low is not null").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        large = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        large = large.distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(smallest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = materialize(small.unionByName(smallest.select("high", F.col("root").alias("low"))).distinct())
