"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import reliable_checkpoint


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per node the smallest node it is linked to; links lead from ``node`` to ``near``."""
    return links.groupBy("node").agg(F.min("near").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b``, in any direction, repeats allowed.
    Returns ``node`` and ``component`` for each node with a link to another
    one; the smallest node of a component is labelled with itself.

    Each pass first moves the larger neighbours of a node to its smallest one,
    then the smaller ones, until every component is a star around its smallest
    node. The number of passes grows with the logarithm of the longest path,
    and a node with very many links is only ever aggregated or joined, never
    gathered.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    edges = reliable_checkpoint(edges.where("node > near").distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        both = edges.union(edges.select("near", "node"))
        least = _least_neighbour(both).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        large = large.distinct()
        small = large.join(_least_neighbour(large), "node")
        edges = reliable_checkpoint(
            small.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
            .where("node > near").distinct()
        )
    roots = edges.select("near").distinct()
    return edges.union(roots.select("near", "near")).toDF("node", "component")
