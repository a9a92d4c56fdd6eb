"""Join texts that share most of their character pairs, without comparing all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def character_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring characters of a text; none under two characters."""
    places = F.sequence(F.lit(1), F.length(text) - 1)
    pairs = F.array_distinct(F.transform(places, lambda at: F.substring(text, at, F.lit(2))))
    return F.when(F.length(text) > 1, pairs).otherwise(F.array().cast("array<string>"))


def _prefixes(sets: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """Each set (id, items) with its rarest items: of two similar sets at least one is in both prefixes."""
    ordered = (sets.select("id", F.explode("items").alias("item")).join(counts, "item").groupBy("id")
               .agg(F.array_sort(F.collect_list(F.struct("n", "item")))["item"].alias("items")))
    size = F.size("items")
    length = size - F.ceil(size * least).cast("int") + 1
    return ordered.withColumn("item", F.explode(F.slice("items", F.lit(1), length)))


def similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs left_id, right_id whose sets share at least ``least`` of their joint items, and that similarity.

    Both tables have a row for each set: id and items (distinct). Two sets can only be
    that similar if they share one of their few rarest items, so sets are compared
    only where such an item brings them together.
    """
    items = left.select(F.explode("items").alias("item")).unionByName(right.select(F.explode("items").alias("item")))
    counts = items.groupBy("item").agg(F.count("*").alias("n"))
    a = _prefixes(left, counts, least).select("item", F.col("id").alias("left_id"), F.col("items").alias("a"))
    b = _prefixes(right, counts, least).select("item", F.col("id").alias("right_id"), F.col("items").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    return (a.join(b, "item").drop("item").dropDuplicates(["left_id", "right_id"])
            .withColumn("similarity", shared / (F.size("a") + F.size("b") - shared))
            .where(F.col("similarity") >= least).select("left_id", "right_id", "similarity"))
