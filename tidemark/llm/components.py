"""Connected components of a large graph, as joins and aggregates.

Alternates two steps until nothing changes: every node hands its larger
neighbours to its smallest neighbour, then its smaller ones.  The graph turns
into stars around the smallest node of each component after a number of rounds
that grows with the logarithm of the longest path.  Each round is written to
the shared folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_workspace


def _least(edges: DataFrame) -> DataFrame:
    """The smallest of each node ``u`` and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("least"))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for every node that ``links`` (``a``, ``b``) names.

    ``component`` is the smallest node that can be reached.  Nodes are numbers.
    """
    root = new_workspace(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    before = None
    step = 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        # These all point from a larger to a smaller node.
        smaller = larger.join(_least(larger), "u")
        stars = smaller.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
            F.struct("u", F.col("least").alias("v")))).alias("e")).select("e.*").where("u > v").distinct()
        path = f"{root}/{step}"
        stars.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        step += 1
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
