"""Mix text sources to target weights, word for word, into shuffled output shards.

Every source is laid out as one stream of words: its documents in a random but
repeatable order, the whole stream repeated as often as the target needs and cut
at the target. The streams are cut into blocks of equal size. A splitting tree
halves the set of output shards again and again and draws, by the multivariate
hypergeometric distribution, how many blocks of each source go to either half,
so shards hold random yet exact quotas whose sums are the targets. The blocks of
a source are then dealt in permuted order, each to one shard.
"""

from __future__ import annotations

import re
from collections import deque
from itertools import islice
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import tables

WEIGHTS = (5, 2, 1)
#: A source's target is at most this many times its size.
MAX_REPEATS = 3
BLOCK_WORDS = 8192
SHARD_BLOCKS = 4096
#: Blocks that one splitting tree deals; numpy draws from fewer than 10^9.
TREE_BLOCKS = 500_000_000
SEED = 42
WORDS = re.compile(tables.WORD)
#: Documents of a source in one group, for running totals that no single task makes.
GROUP_ROWS = 2_000


def targets(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, no target above ``max_repeats`` times its size.

    What a source can't take is shared by weight among the others until none is above.
    """
    out, left, total = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left:
        unit = total / sum(weights[i] for i in left)
        full = {i for i in left if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or left:
            out[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        total -= sum(out[i] for i in full)
        left = left - full if full else set()
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's number of blocks to ``shards`` shards of equal size: sources x shards."""
    if shards == 1:
        return quotas[:, None]
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.hstack([split_quotas(drawn, half, rng), split_quotas(quotas - drawn, shards - half, rng)])


def deal_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator, tree_blocks: int = TREE_BLOCKS) -> np.ndarray:
    """Deal each source's number of blocks to ``shards`` shards, however many there are: sources x shards.

    Above ``tree_blocks`` blocks, all sources are first cut into equal parts, and each part has a tree of its own.
    """
    trees = min(shards, max(1, -(-int(quotas.sum()) // tree_blocks)))  # one shard needs no draw
    ends = [(quotas * (k / trees)).astype(np.int64) if k < trees else quotas for k in range(trees + 1)]
    return np.hstack([split_quotas(ends[k + 1] - ends[k], shards * (k + 1) // trees - shards * k // trees, rng)
                      for k in range(trees)])


def permuted(blocks: int, rng: np.random.Generator) -> tuple[int, int]:
    """Step and start of a permutation ``(step * i + start) % blocks``."""
    step = int(rng.integers(blocks // 3 + 1, blocks + 1))
    while gcd(step, blocks) > 1:
        step += 1
    return step, int(rng.integers(blocks))


def _running_words(docs: DataFrame) -> DataFrame:
    """Adds ``at``: the words of the source's documents before this one in its random order.

    ``groups`` says how many parts to count a source in, so that none is too large for a task.
    """
    docs = docs.withColumn("group", F.expr("pmod(order, groups)"))
    earlier = Window.partitionBy("k").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = (docs.groupBy("k", "group").agg(F.sum("size").alias("words"))
              .select("k", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")))
    inside = (Window.partitionBy("k", "group").orderBy("order", "id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (docs.withColumn("at", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(before, ["k", "group"])
            .withColumn("at", F.col("at") + F.col("before")).drop("before", "order", "group", "groups"))


def mixture(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS,
            block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of ``docs`` (columns row, id, text, source); ``row`` is a number that no other row has.

    Returns the documents (id, size, source, source_size, target, row) and the
    pieces of the mix: row, id, shard, position (random inside the shard), first
    (the piece's first word in its document, from 0) and words. Sources by code
    point, null last, take the weights in turn. A null or empty text has size 0
    and no piece. Reruns give the same words of the same documents, however the rows
    are numbered or dealt to partitions.

    The table of sources is held on the driver: one line for each source.
    """
    sized = tables.stored(docs.select("row", "id", "source", tables.word_count(F.col("text")).alias("size"),
                                      F.xxhash64("id", "text", F.lit(seed)).alias("order")), "document_sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in found]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], max_repeats)
    words = [min(round(g), max_repeats * s) for g, s in zip(goals, sizes)]
    rng = np.random.default_rng(seed)
    quotas = np.array([-(-w // block_words) for w in words], dtype=np.int64)
    shards = max(1, -(-int(quotas.sum()) // SHARD_BLOCKS))
    ends = np.cumsum(deal_quotas(quotas, shards, rng), axis=1) if len(found) else np.zeros((0, 1))
    deal = [permuted(int(q), rng) if q else (1, 0) for q in quotas]

    info = sized.sparkSession.createDataFrame(
        [(i, r.source, s, g, w, -(-r["rows"] // GROUP_ROWS))
         for i, (r, s, g, w) in enumerate(zip(found, sizes, goals, words))],
        "k int, name string, source_size long, target double, cut long, groups long")
    placed = _running_words(sized.join(info, F.col("source").eqNullSafe(F.col("name"))).drop("name"))

    @F.pandas_udf("int")
    def shard_of(source: pd.Series, block: pd.Series) -> pd.Series:
        out = np.zeros(len(block), np.int32)
        for k in source.unique():
            rows = (source == k).to_numpy()
            step, start = deal[k]
            # Python's integers: the product may pass 64 bits.
            place = (block[rows].to_numpy().astype(object) * step + start) % int(quotas[k])
            out[rows] = np.searchsorted(ends[k], place.astype(np.int64), side="right")
        return pd.Series(out)

    # The stream's words [pass * source_size + at, + size) that lie before the cut, by block.
    start = F.col("pass") * F.col("source_size") + F.col("at")
    stop = F.least(start + F.col("size"), F.col("cut"))
    begin = F.greatest("start", F.col("block") * block_words)
    pieces = (placed.where("size > 0")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("start", start).withColumn("stop", stop).where("start < stop")
              .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")))
              .select("row", "id", shard_of("k", "block").alias("shard"),
                      F.xxhash64("k", "block", "start", F.lit(seed)).alias("position"),
                      (begin - F.col("start")).alias("first"),
                      (F.least("stop", (F.col("block") + 1) * block_words) - begin).alias("words")))
    return placed.select("row", "id", "size", "source", "source_size", "target"), pieces


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of the corpus the mix takes, repeats counted."""
    docs = tables.documents(spark, data_dir).select(F.monotonically_increasing_id().alias("row"),
                                                    F.col("doc_id").alias("id"), "text", "source")
    sized, pieces = mixture(docs)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.countDistinct("shard").alias("shards"))
    return (sized.join(taken, "row", "left")
            .select(F.col("id").alias("doc_id"), "size", "source", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("shards", F.lit(0)).alias("shards")))


def _words_of(text: str, first: int, words: int) -> str:
    """``words`` words of a text from word ``first`` on, and the white space between them."""
    spans = islice(WORDS.finditer(text), first, first + words)
    start = next(spans)
    return text[start.start():deque(spans, maxlen=1).pop().end() if words > 1 else start.end()]


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: a row for each piece of text, shard by shard in random order.

    ``docs`` has the columns of documents. Returns doc_id, text, lang, source and
    n_chars (text and code points of the piece), shard and position. A piece that
    takes all words of a document has its whole text; others are cut at words.
    """
    given = tables.stored(docs.select("doc_id", "text", "lang", "source")
                          .withColumn("row", F.monotonically_increasing_id()), "mix_input")
    sized, pieces = mixture(given.select("row", F.col("doc_id").alias("id"), "text", "source"))
    pieces = pieces.drop("id").join(sized.select("row", "size"), "row")

    @F.pandas_udf("string")
    def cut(text: pd.Series, first: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _words_of(t, int(a), int(n)) for t, a, n in zip(text, first, words)],
                         dtype=object)

    part = cut(F.when(F.col("words") < F.col("size"), F.col("text")), "first", "words")
    return (given.join(pieces, "row").withColumn("text", F.coalesce(part, "text"))
            .select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"), "shard",
                    "position")
            .repartition("shard", F.pmod("position", F.lit(16))).sortWithinPartitions("shard", "position"))
