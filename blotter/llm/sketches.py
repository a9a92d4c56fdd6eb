"""Document fingerprints: the k least hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole. From two of them follow
the resemblance of the texts (shared over joint shingles), how much of one the
other contains, and from each the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Hashes in a sketch: estimates err by about 1 / (2 sqrt(k)).
K = 128
#: Hashes have 48 bits, eight characters in base 64.
TOP = 1 << 48
_BLANKS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text; of null or blank text, none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(_BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def sketch(of_words: Column, k: int = K) -> Column:
    """Sketch of a column made by ``words``; keep that in a column of its own.

    Texts under five words are one shingle, an empty one has an empty sketch.
    """
    last = F.greatest(F.size(of_words) - SHINGLE_WORDS, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *(F.get(of_words, i + n) for n in range(SHINGLE_WORDS))).bitwiseAND(F.lit(TOP - 1)))
    least = F.slice(F.array_distinct(F.sort_array(hashes)), 1, k)
    return F.when(F.size(of_words) > 0, least).otherwise(F.array().cast("array<bigint>"))


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merged_by(sketches: DataFrame, by: list[str], k: int = K) -> DataFrame:
    """One sketch for each group of rows with a column ``sketch``.

    Each task keeps the k least hashes of a group, so no group is gathered whole.
    Groups of empty sketches have no row.
    """
    first = F.row_number().over(Window.partitionBy(*by).orderBy("hash"))
    return (sketches.select(*by, F.explode("sketch").alias("hash")).distinct().withColumn("nth", first)
            .where(F.col("nth") <= k).groupBy(*by).agg(F.sort_array(F.collect_list("hash")).alias("sketch")))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the joint shingles that both texts have; 1 for two empty texts."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * float(TOP) / (F.element_at(a, -1) + 1))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as one string."""
    parts = F.transform(a, lambda h: F.lpad(F.hex(h), 12, "0"))
    return F.translate(F.base64(F.unhex(F.array_join(parts, ""))), "\r\n", "")


def compared(docs: DataFrame, names: list[str]) -> DataFrame:
    """``docs`` with each text column in ``names`` replaced by its sketch."""
    for name in names:
        docs = docs.withColumn(name, words(F.col(name)))
    return docs.withColumns({name: sketch(F.col(name)) for name in names})
