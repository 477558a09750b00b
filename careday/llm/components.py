"""Connected components of a graph given as links, found by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careday.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two long columns, the ends of each link; direction, repeats
    and self-links do not matter, and links with a null end are ignored.  Returns ``node``, ``component``.
    Nodes without a link to another node are left out.

    Each round hooks every node's neighbours onto the smallest neighbour, first
    the larger ones and then the smaller ones (the large-star and small-star
    steps of Kiveris et al., 2014), until all links point at the smallest node.
    The rounds grow with the logarithm of the graph.  No neighbourhood is
    gathered in one place: the smallest neighbour is a partial aggregate, joined
    back to the links.  Every round is stored in the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    first, second = (F.col(f"`{name}`").cast("long") for name in links.columns)
    stars = (links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("to"))
             .where((first != second) & first.isNotNull() & second.isNotNull()).distinct().checkpoint())
    seen = _digest(stars)
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = _digest(stars)
        if now == seen:
            return stars.select("node", F.col("to").alias("component"))
        seen = now


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Hook every node's larger neighbours onto the smallest node around it."""
    both = links.union(links.select("to", "node"))
    least = both.groupBy("node").agg(F.min("to").alias("low"))
    hub = F.least("node", "low")
    return (both.join(least, "node").where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), hub.alias("to")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hook every node and its smaller neighbours onto the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("low"))
    moved = links.join(least, "node").where(F.col("to") != F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to"))
    return least.select("node", F.col("low").alias("to")).union(moved).distinct()
