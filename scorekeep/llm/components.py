"""Connected components of a graph held in a table of links (union-find in rounds)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` has the columns ``a`` and ``b`` (long). In each round every node points to its
    smallest neighbour if that is smaller than itself, paths are shortened until all nodes point to
    a root, and the links are redrawn between roots. The rounds end when no link is left; each
    starts from a saved table. Repeated links and links of a node to itself do no harm.
    """
    nodes = None
    links = saved(links.select("a", "b"), "links")
    while True:
        both = links.where("a != b").unionByName(links.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("b"))
        roots = saved(smallest.select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
        if roots.isEmpty():
            break
        roots = _shortened(roots)
        nodes = roots if nodes is None else saved(_followed(nodes, roots).unionByName(_missing(roots, nodes)), "components")
        ends = roots.select(F.col("node").alias("end"), F.col("root").alias("to"))
        redrawn = links.join(ends, F.col("a") == F.col("end")).select(F.col("to").alias("a"), "b")
        redrawn = redrawn.join(ends, F.col("b") == F.col("end")).select("a", F.col("to").alias("b"))
        links = saved(redrawn.where("a != b").distinct(), "links")
    if nodes is None:
        nodes = roots
    return nodes.select("node", F.col("root").alias("component"))


def _followed(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Each node with the root of its root, where that has one."""
    further = roots.select(F.col("node").alias("via"), F.col("root").alias("further"))
    return nodes.join(further, F.col("root") == F.col("via"), "left").select(
        "node", F.coalesce("further", "root").alias("root")
    )


def _shortened(roots: DataFrame) -> DataFrame:
    while True:
        shorter = saved(_followed(roots, roots).withColumnRenamed("root", "next").join(roots, "node"), "roots")
        if shorter.where("next != root").isEmpty():
            return roots
        roots = shorter.select("node", F.col("next").alias("root"))


def _missing(roots: DataFrame, nodes: DataFrame) -> DataFrame:
    return roots.join(nodes.select("node"), "node", "left_anti")
