"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two bigint columns ``a``, ``b``).

    ``component`` is the smallest node reachable. Rounds of the alternating
    star algorithm: every node hands its smallest neighbour first to its larger
    and then to its smaller neighbours, until all links point at the smallest
    node. The number of rounds grows with the logarithm of the graph, not with
    its diameter. Links to itself and null ends are ignored; each round is
    checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    edges = _downhill(links.select("a", "b")).checkpoint()
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _downhill(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _downhill(smaller.union(least)).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)


def _downhill(edges: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links: two equal ones in a row end the rounds."""
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest), F.sum(F.col("b").cast("decimal(38,0)"))).first())
