"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.tables import stored


def _shuffled(node: str, seed: int) -> Column:
    """Sorts nodes in an order of their own for each seed."""
    return F.struct(F.xxhash64(F.lit(seed), node).alias("h"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Returns ``(node, component)``, one row per node that has a link to another node.
    Each round gives the nodes a random order, points every node at its first neighbour
    in that order, and contracts the graph: links become links between the nodes pointed
    at. A constant share of the nodes goes in each round, whatever the shape of the
    graph. Firsts are pre-aggregated before each shuffle, so a node with very many links
    costs one row per task.
    """
    links = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    labels, rounds = None, 0
    while links.take(1):
        rounds += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min(_shuffled("b", rounds)).alias("first"))
        step = stored(
            step.select(F.col("a").alias("node"), F.least(_shuffled("a", rounds), "first")["node"].alias("to")), "components-step"
        )
        if labels is None:
            labels = step.withColumnRenamed("to", "component")
        else:
            moved = step.withColumnRenamed("node", "component")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
            labels = stored(labels, "components")
        links = stored(
            links.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .filter("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
