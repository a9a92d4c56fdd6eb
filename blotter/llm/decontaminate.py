"""Find evaluation items in a corpus, whole or slightly edited.

Each document is compared with an item in windows that hold as many word
shingles as the item. A window's rarest shingles and the blocks of its SimHash
fingerprint look up the items of that size within a number of bits; the
similarity of the shingles themselves then decides.

A window can only be similar if most of its shingles occur in some item, and
moving a window on to its first such shingle never lowers the similarity. So it
is enough to look at windows that start with a shingle of an item of that size.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import tables
from blotter.llm.simhash import simhash

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 about 10 of 64 bits differ, hardly ever over 20.
RADIUS = 20
BLOCKS = 8
#: Items that one pass over the corpus looks for; a larger benchmark takes several.
PASS_ITEMS = 50_000
#: Text that is cut into words at once.
CHUNK_BYTES = 8_000_000

_MIX = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], dtype=np.uint64)
# Anything but letters and digits parts words; bytes from 128 on belong to other letters.
_PARTS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_END = b"\xff"  # stands between texts: no UTF-8 text holds it


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(of_words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words, from those of the words."""
    count = max(0, len(of_words) - SHINGLE_WORDS + 1)
    out = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        out += of_words[k:k + count] * _MIX[k]
    return out ^ (out >> np.uint64(29))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return (text or "").lower().encode().translate(_PARTS).split()


def similarity(a: Counter, b: Counter) -> float:
    """Shared over joint shingles, each weighted by how often it occurs."""
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


class SameSizeItems:
    """Items with one number of shingles, found by rare shingles and by fingerprints within RADIUS bits.

    A window that is similar enough shares at least SIMILARITY of an item's
    shingles, so it holds one of the rarest of the rest and one more. ``rare``
    lists the items by those shingles.

    If two fingerprints differ in at most RADIUS bits, some of their BLOCKS
    blocks differ in at most RADIUS / BLOCKS bits. ``near`` tells for each value
    and item, a bit for each block, whether the item is that close there.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [i for i, _ in items]
        self.hashes = np.array([h for _, h in items])
        self.shingles, number = np.unique(self.hashes, return_inverse=True)
        number = np.sort(number.reshape(self.hashes.shape), axis=1)
        new = np.diff(number, axis=1, prepend=-1) != 0
        holders = np.bincount(number[new], minlength=len(self.shingles))
        size = number.shape[1]
        depth = size - int(np.ceil(SIMILARITY * size - 1e-9)) + 1
        order = np.argsort(holders[number] * len(self.shingles) + number, axis=1)[:, :depth]
        rarest = np.take_along_axis(number, order, axis=1).ravel()
        by_shingle = np.argsort(rarest, kind="stable")
        self.rare = (by_shingle // depth).astype(np.int32)
        self.rare_ends = np.searchsorted(rarest[by_shingle], np.arange(len(self.shingles) + 1))

        self.prints = np.array([simhash(h) for h in self.hashes], np.int64).view(np.uint64)
        parts = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        self.near = np.zeros((256, len(items)), np.uint8)
        for block in range(BLOCKS):
            apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ parts[:, block])
            self.near |= (apart <= RADIUS // BLOCKS).astype(np.uint8) << block

    def candidates(self, window: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Places of the items to compare a window with; ``known`` are its shingles' places in ``shingles``."""
        lists = [self.rare[self.rare_ends[k]:self.rare_ends[k + 1]] for k in np.unique(known)]
        some = np.unique(np.concatenate(lists))
        own = np.array([simhash(window)], np.int64)
        close = self.near[own.view(np.uint8)[:, None], some] >> np.arange(BLOCKS, dtype=np.uint8)[:, None] & 1
        some = some[close.any(axis=0)]
        return some[np.bitwise_count(own.view(np.uint64) ^ self.prints[some]) <= RADIUS]

    def search(self, window: np.ndarray, known: np.ndarray):
        """Pairs (item id, similarity) of the items that the window matches."""
        if len(some := self.candidates(window, known)):
            held = Counter(window.tolist())
            for k in some:
                if (alike := similarity(held, Counter(self.hashes[k].tolist()))) >= SIMILARITY:
                    yield self.ids[k], alike


class Benchmark:
    """What a pass over the corpus needs to know about the items."""

    def __init__(self, items: list[tuple[int, str | None]]):
        by_size = defaultdict(list)
        for item, text in items:
            if len(hashes := shingle_hashes(word_hashes(words_of(text)))):
                by_size[len(hashes)].append((item, hashes))
        self.sizes = {n: SameSizeItems(same) for n, same in sorted(by_size.items())}
        every = [same.shingles for same in self.sizes.values()]
        self.shingles = np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.shingles >> np.uint64(42)] = True

    def matches(self, texts: list[str | None]):
        """(text number, item id, first word, similarity) of the best match of each text and item."""
        parts = [(t or "").lower().encode().translate(_PARTS) for t in texts]
        of_words = word_hashes((b" " + _END + b" ").join([*parts, b""]).split())
        hashes = shingle_hashes(of_words)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        at = at[np.isin(hashes[at], self.shingles)]
        if not len(at):
            return
        ends = np.flatnonzero(of_words == np.uint64(xxhash.xxh3_64_intdigest(_END)))
        best = {}
        for size, items in self.sizes.items():
            own = at[np.isin(hashes[at], items.shingles)]
            known = np.searchsorted(items.shingles, hashes[own])
            text = np.searchsorted(ends, own)
            stop = np.minimum(own + size, ends[text] - SHINGLE_WORDS + 1)
            # At most the known shingles are shared, which bounds the similarity.
            shared = np.searchsorted(own, stop) - np.arange(len(own))
            for k in np.flatnonzero(shared >= SIMILARITY * (size + stop - own - shared)):
                for item, alike in items.search(hashes[own[k]:stop[k]], known[k:k + shared[k]]):
                    key = (int(text[k]), item)
                    first = int(own[k] - (ends[key[0] - 1] + 1 if key[0] else 0))
                    best[key] = max(best.get(key, (0.0, 0)), (alike, -first))
        for (k, item), (alike, first) in best.items():
            yield k, item, -first, alike


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where texts of ``docs`` (doc_id, text) hold ``items`` (item_id, text).

    One row for each document row and item found: doc_id, item_id, first_word
    (its place in the document, from 0) and similarity, of the best window; the
    first one if several are as good. Case, white space and punctuation don't
    matter. Null texts match nothing, and neither do items of fewer than five
    words, which common speech can't be told from. Other columns aren't read.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    passes = max(1, -(-items.count() // PASS_ITEMS))
    found = None
    for n in range(passes):
        known = Benchmark(items.where(F.expr(f"pmod(xxhash64(item_id), {passes}) = {n}")).collect())

        def search(batches, known=known):
            for batch in batches:
                size = batch["text"].fillna("").str.len().cumsum() // CHUNK_BYTES
                for _, part in batch.groupby(size):
                    rows = list(known.matches([None if pd.isna(t) else t for t in part["text"]]))
                    ids = part["doc_id"].to_numpy()
                    yield pd.DataFrame({"doc_id": [ids[r[0]] for r in rows], "item_id": [r[1] for r in rows],
                                        "first_word": [r[2] for r in rows], "similarity": [r[3] for r in rows]})

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            search, "doc_id long, item_id long, first_word long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the corpus, and where."""
    return leaks(tables.documents(spark, data_dir), tables.benchmark(spark, data_dir))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item; rows without doc_id stay."""
    return docs.join(leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")
