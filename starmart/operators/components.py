"""Connected components of a graph held as a table of links.

Each round moves links towards smaller nodes in two steps.  First every node hands
its larger neighbours to the smallest node it knows; then every node hands all its
neighbours to its smallest one.  The links of a component end up as a star around its
smallest node, after a number of rounds that grows with the logarithm of the longest
path.  No step gathers the neighbours of a node: minima are combined before they are
shuffled, and joins have one row per node on one side, so a node with very many links
can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is linked to a smaller one.

    ``links`` has two columns of one ordered type, in any direction; repeated links,
    links to oneself and nulls don't matter.  A component is named by its smallest
    node, which has no row itself, like nodes without links.
    """
    a, b = (F.col(c) for c in links.columns)
    low_first = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    stars, mark = _settled(low_first)
    while True:
        stars, new_mark = _settled(_to_own_smallest(_larger_to_smallest(stars)))
        if new_mark == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = new_mark


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Distinct links, written so that a lost executor costs no earlier round, and their fingerprint."""
    links = links.where("a <> b").distinct().checkpoint(eager=True)
    pair = F.xxhash64("a", "b").cast("decimal(38,0)")
    return links, tuple(links.agg(F.count("*"), F.sum(pair)).first())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node it knows, itself included."""
    known = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = known.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    # links run from the larger node to the smaller, so b's larger neighbours are its a
    return links.join(smallest, F.col("b") == F.col("n")).select("a", F.col("m").alias("b")).distinct()


def _to_own_smallest(links: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node, to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest.withColumnRenamed("a", "n"), F.col("a") == F.col("n"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.withColumnRenamed("m", "b"))
