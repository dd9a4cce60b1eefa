"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (columns a and b) with the smallest node that it reaches.

    Each pass hangs every node below its smallest neighbour, shortens the chains to their roots and keeps
    only links between different roots. Passes shrink the table fast; nothing is gathered on the driver.
    Returns node and component. Links from a node to itself, repeated links and nulls are harmless.
    """
    links = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent")), "up")
        while True:
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
            raised = stored(parents.join(above, "parent").select("node", "parent", "top"), "up")
            parents = raised.select("node", F.col("top").alias("parent"))
            if raised.filter("top <> parent").isEmpty():
                break
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            higher = parents.select(F.col("node").alias("component"), F.col("parent").alias("top"))
            labels = stored(
                labels.join(higher, "component", "left").select(
                    "node", F.coalesce("top", "component").alias("component")
                ),
                "labels",
            )
        a = parents.select(F.col("node").alias("a"), F.col("parent").alias("ra"))
        b = parents.select(F.col("node").alias("b"), F.col("parent").alias("rb"))
        links = links.join(a, "a").join(b, "b").filter("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        links = stored(links.distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
