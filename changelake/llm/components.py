"""Connected components of a link table by star contraction, entirely in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.workspace import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from each linked id: node, component.

    Links with a null end and links of an id to itself say nothing and are left
    out. Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest neighbour, until the links are stars around the smallest
    ids; the number of rounds grows with the logarithm of the longest chain. Hubs
    are aggregated before the shuffle and joined, never gathered.
    """
    checkpoint_dir(links.sparkSession)
    stars = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct()
            )
        seen = state
        stars = _small_star(_large_star(stars)).checkpoint()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    # A node's larger neighbours are the `high` ends of links whose `low` end it is.
    hung = links.join(smallest, F.col("low") == F.col("node"), "left")
    return hung.select("high", F.coalesce("root", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    joined = links.join(smallest, F.col("high") == F.col("node"))
    moved = joined.where(F.col("low") != F.col("root")).select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(smallest.select("node", "root")).distinct()
