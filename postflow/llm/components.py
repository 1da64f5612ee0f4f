"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import staged


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them or the node itself.

    With ``larger_only`` only larger neighbours move (their links to smaller
    ones stay as they are); otherwise the node and its smaller neighbours do.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = links.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select("a", F.col("root").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node that isn't its own root.

    ``links`` has the columns ``a`` and ``b`` of one orderable type. Alternates
    moving larger and smaller neighbours to the smallest one until every
    component is a star; the number of rounds grows with the logarithm of the
    largest component's diameter. Minima are combined before the shuffle and
    the links are written after each round, so neither a hub nor a lost executor
    needs one task to hold a component.
    """
    links = staged(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    state = None
    while True:
        links = staged(_to_smallest(_to_smallest(links, True), False), "links")
        found = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first())
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
