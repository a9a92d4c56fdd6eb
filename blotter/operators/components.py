"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources import sinks, storage


def _stored(links: DataFrame) -> DataFrame:
    """``links`` written once to the shared folder, so that no later pass computes them again."""
    return sinks.materialize(links, storage.run_folder(links.sparkSession, "links"))


def _star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the least node around it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _fold(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them; wants ``a > b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns node, root: the least node that each linked node can reach.

    ``links`` has two columns a and b of one orderable type; direction, repeats
    and links of a node to itself don't matter, links with a null are ignored.
    The least node of a component has no row, and neither has an unlinked node.
    Alternating the two steps above shrinks every component to a star around its
    least node in about log(size) passes, whatever its shape.
    """
    now = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = _stored(_fold(_star(now)))
