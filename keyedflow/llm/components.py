"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import shared_dir


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b): the root is its component's smallest node.

    Each round hangs every node's larger neighbours onto its smallest one, then the node and its
    smaller neighbours onto the smallest of those. The rounds end when the links stay the same,
    after a number that grows with the logarithm of the longest path. Rounds are checkpointed to the
    shared folder. Neighbours are never gathered in a list, and the joins are ones that Spark can
    split where a node has very many links.
    """
    shared_dir(spark)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v")
    edges = edges.distinct().checkpoint()
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        edges = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = moved.union(smallest).distinct().checkpoint()
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and checksum of the links, which tell whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
