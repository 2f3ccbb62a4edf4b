"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    The component is its smallest node.  Each round lets every node point to its
    smallest neighbour, follows the pointers to their roots by doubling, and
    keeps only the links between different roots, so the graph at least halves.
    Joins match a table with one row per node, so a hub with very many links can
    be split over tasks.  Nodes without a link are not listed.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    members = None
    while members is None or not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
        roots = _roots(up.select("node", F.least("node", "up").alias("root")))
        if members is None:
            members = roots.withColumnRenamed("root", "component")
        else:
            moved = members.join(roots, F.col("component") == roots["node"], "left")
            members = moved.select(members["node"], F.coalesce("root", "component").alias("component"))
        members = stored(members, "components")
        of = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        merged = links.join(of("a"), "a").join(of("b"), "b").where("a_root <> b_root")
        links = stored(merged.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "links")
    return members


def _roots(pointers: DataFrame) -> DataFrame:
    """Follow ``(node, root)`` pointers to their end, doubling the step each time."""
    pointers = stored(pointers, "pointers")
    while True:
        above = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        step = stored(pointers.join(above, "root").select("node", "root", "next"), "pointers")
        pointers = step.select("node", F.col("next").alias("root"))
        if step.where("root <> next").isEmpty():
            return pointers
