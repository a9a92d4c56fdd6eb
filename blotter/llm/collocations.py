"""Phrases whose words occur together far more often than apart.

Phrases of one to three words are counted, those of three only where both pairs
of words in them are frequent. The counts lie as one stream in
prefix order, where a phrase comes right after its beginnings, and as one in
suffix order, where it comes right after its endings. Reading a stream once
gives each phrase the counts of its parts on that side, and of the longer
phrases that extend it; nothing is looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import tables

WORDS = ("w1", "w2", "w3")
MIN_COUNT = 10
#: Percent of a phrase's occurrences inside one longer candidate from which on only the longer one counts.
INSIDE_PERCENT = 50
PHRASES = 2000
UNKNOWN = "und"
#: Size of the filter that says which pairs of words may be frequent. Errors only cost time.
FILTER_BITS = 1 << 25
HASH_SEED = 42  # that of Spark's xxhash64
#: Text that is counted at once.
PART_BYTES = 2_000_000

_PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]+")
_STOP = b"\xff"  # stands between pieces: no UTF-8 text holds it


class Words:
    """The words of some texts by number, in order; 0 stands between pieces."""

    def __init__(self, texts: list[bytes]):
        numbers = tables.numbering([_STOP])
        words = _PIECE_END.sub(b" \xff ", b"\n".join(texts).lower()).split()  # lower() leaves all but A-Z
        self.at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.spelled = list(numbers)

    def count(self, begins: np.ndarray, length: int) -> pa.Table:
        """Columns phrase and n: the distinct phrases of ``length`` words among those that begin there."""
        words = [self.at[begins + k] for k in range(length)]
        code = words[0]
        for k, word in enumerate(words[1:]):
            if k:  # renumbered, so that the code stays within 64 bits
                code = np.unique(code, return_inverse=True)[1]
            code = code * len(self.spelled) + word
        _, first, times = np.unique(code, return_index=True, return_counts=True)
        spelled = pa.array(self.spelled, pa.binary())
        parts = [spelled.take(pa.array(word[first])) for word in words]
        return pa.table({"phrase": pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0], "n": times})

    def phrases(self, length: int) -> np.ndarray:
        """Where the phrases of ``length`` words begin."""
        inside = self.at > 0
        whole = inside[:max(0, len(inside) - length + 1)]
        for k in range(1, length):
            whole = whole & inside[k:len(inside) - length + 1 + k]
        return np.flatnonzero(whole)


def short_phrases(texts: list[bytes]) -> list[pa.Table]:
    """Counts of all words and pairs of words."""
    words = Words(texts)
    return [words.count(words.phrases(length), length) for length in (1, 2)]


def long_phrases(texts: list[bytes], often: np.ndarray) -> list[pa.Table]:
    """Counts of the phrases of three words whose both pairs may be frequent, by the bits of ``often``."""
    words = Words(texts)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in words.spelled), np.uint64, len(words.spelled))
    hashes = hashes[words.at]
    slot = (hashes[:-1] ^ (hashes[1:] << np.uint64(1))) & np.uint64(FILTER_BITS - 1)
    known = (often[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
    begins = words.phrases(3)
    return [words.count(begins[known[begins] & known[begins + 1]], 3)]


def frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """A filter of fixed size that has a bit set for each of ``pairs`` (phrase), and by chance for few others."""
    word = lambda k: F.xxhash64(F.split("phrase", " ")[k])
    slot = word(0).bitwiseXOR(F.shiftleft(word(1), 1)).bitwiseAND(F.lit(FILTER_BITS - 1))
    cells = (pairs.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toPandas())
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def phrase_counts(docs: DataFrame, count: Callable[[list[bytes]], list[pa.Table]]) -> DataFrame:
    """lang, phrase and n: what ``count`` finds in the texts of ``docs`` (lang, text), added up."""
    def search(batches):
        for batch in batches:
            lang = batch["lang"].to_pandas()
            size = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64)) // PART_BYTES
            for (name, _), rows in lang.groupby([lang, size]).indices.items():
                for found in count(batch["text"].take(pa.array(rows)).to_pylist()):
                    yield from found.add_column(0, "lang", pa.array([name] * len(found), pa.string())).to_batches()

    given = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = given.mapInArrow(search, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.withColumn("phrase", F.col("phrase").cast("string"))


def _beside(counts: DataFrame, first: Column, second: Column, third: Column, names: tuple[str, str, str]) -> DataFrame:
    """``counts`` with the counts of each phrase's one- and two-word parts on one side, and of its longest extension.

    ``first`` to ``third`` are a phrase's words from that side on, null past its
    end. In their order each part comes before the phrases that go on from it.
    """
    one, two, longer = names
    ordered = (counts.withColumns({"k1": first, "k2": second, "k3": third})
               .repartitionByRange("lang", "k1"))
    so_far = (Window.partitionBy("lang", "k1").orderBy("k2", "k3")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ahead = Window.partitionBy("lang", "k1", "k2")
    return ordered.withColumns({
        one: F.last(F.when(F.col("k2").isNull(), F.col("n")), ignorenulls=True).over(so_far),
        two: F.last(F.when(F.col("k2").isNotNull() & F.col("k3").isNull(), F.col("n")), ignorenulls=True).over(so_far),
        longer: F.max(F.when(F.col("k3").isNotNull(), F.col("n"))).over(ahead)}).drop("k1", "k2", "k3")


def score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down; exact for counts below 10^16."""
    wide = lambda c: c.cast("decimal(16,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, inside_percent: int = INSIDE_PERCENT,
                 phrases: int = PHRASES) -> DataFrame:
    """The best phrases of each language in ``docs`` (lang, text).

    Returns lang, rank, phrase, a (its count), l and r (the counts of its two parts
    at the cut that scores least), n (all words of the language) and score.
    Phrases don't cross punctuation or line breaks. One that mostly occurs inside a
    longer candidate is left out. Null languages count as ``und``, null texts as empty.
    """
    is_pair = F.col("phrase").contains(" ")
    short = tables.stored(phrase_counts(docs, short_phrases).where(~is_pair | (F.col("n") >= min_count)), "short_phrases")
    words = short.where(~is_pair).groupBy("lang").agg(F.sum("n").alias("words"))
    often = frequent_pairs(short.where(is_pair))
    long = phrase_counts(docs, lambda texts: long_phrases(texts, often))
    often = tables.stored(short.unionByName(long).where(F.col("n") >= min_count).select(
        "lang", *(F.get(F.split("phrase", " "), k).alias(w) for k, w in enumerate(WORDS)), "n"), "frequent_phrases")
    w1, w2, w3 = map(F.col, WORDS)
    by_start = _beside(often, w1, w2, w3, ("first", "first_two", "goes_on"))
    by_end = _beside(by_start, F.coalesce(w3, w2, w1), F.when(w3.isNotNull(), w2).when(w2.isNotNull(), w1),
                     F.when(w3.isNotNull(), w1), ("last", "last_two", "goes_back"))
    cut = lambda k, left, right: F.struct(score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
                                          F.col(left).alias("l"), F.col(right).alias("r"))
    least = F.when(w3.isNull(), cut(1, "first", "last")).otherwise(
        F.least(cut(1, "first", "last_two"), cut(2, "first_two", "last")))
    inside = F.greatest("goes_on", "goes_back") * 100 >= F.col("n") * inside_percent
    kept = by_end.where(w2.isNotNull() & (w3.isNotNull() | ~F.coalesce(inside, F.lit(False)))).select(
        "lang", F.concat_ws(" ", *WORDS).alias("phrase"), F.col("n").alias("a"), least.alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= phrases).join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    F.col("words").alias("n"), "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the corpus."""
    return collocations(tables.documents(spark, data_dir))
