"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisieve.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """For every node with a link, the smallest node that it reaches: ``node``, ``root``.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; direction, repeated links
    and links of a node to itself do not matter, and links with a null end are left out. Each
    pass points every node at the smallest of its neighbours, first from the larger
    neighbours' side and then from the smaller ones', until nothing changes; the number of
    passes grows with the logarithm of the longest path. Every pass is written to shared
    storage, so a lost executor repeats one pass and not all of them. Nodes with very many
    neighbours are only ever summed up by ``min`` or joined, so no task gathers them.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stage(
        links.where("a != b").select(high.alias("a"), low.alias("b")).distinct(), "component-links"
    )
    before = _summary(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        outward = (
            both.join(nearest, "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        outward = stage(outward, "component-links")
        smallest = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stage(
            inward.where("a != b").union(smallest.select("a", F.col("least").alias("b"))).distinct(), "component-links"
        )
        after = _summary(edges)
        if after == before:
            break
        before = after
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _summary(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum that tell whether a pass changed anything."""
    return tuple(edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first())
