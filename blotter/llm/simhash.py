"""Near-duplicate texts by SimHash fingerprints a few bits apart.

A text's 64-bit fingerprint has a bit set where more than half of its shingles'
hashes have it, so texts that share most shingles differ in few bits. Pairs
within ``radius`` bits are found by a generalised pigeonhole search: the bits
are split into groups, group i may differ in up to t(i) bits, and if the
t(i) + 1 sum to radius + 1 every close pair agrees that well in some group.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import tables
from blotter.operators.components import components

BITS = 64
HASH_SEED = 42
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_PLACE = np.arange(8) * 256


def shingles(text: bytes, size: int):
    """Space-joined runs of ``size`` words, A-Z lower-cased; a shorter text is one shingle."""
    words = text.translate(_LOWER).split()
    if len(words) > size:
        return map(b" ".join, zip(*(words[i:] for i in range(size))))
    return [b" ".join(words)] if words else []


def simhash(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are set in over half of the hashes; 0 without any."""
    per_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048)
    majority = 2 * (per_byte.reshape(8, 256) @ _BYTE_BITS) > len(hashes)
    return int(np.packbits(majority.ravel(), bitorder="little").view(np.int64)[0])


def fingerprint(text: bytes | None, size: int) -> int:
    """SimHash of a UTF-8 text's shingles; 0 if it has no word."""
    return simhash(np.fromiter(map(xxhash.xxh64_intdigest, shingles(text or b"", size), repeat(HASH_SEED)),
                               np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Columns id, fp for every row of ``docs`` (columns id, text)."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("id", of(F.col("text").cast("binary")).alias("fp"))


@dataclass(frozen=True)
class Probe:
    """A group of bits and how many of them may differ between partners."""

    bits: tuple[int, ...]
    differ: int

    @property
    def flips(self) -> int:
        """Partners that differ in n bits meet at a value within n/2 flips of both."""
        return (self.differ + 1) // 2

    @property
    def patterns(self) -> list[int]:
        """What to flip for each value that a fingerprint is filed under."""
        return [_signed(sum(1 << b for b in some)) for n in range(self.flips + 1)
                for some in combinations(self.bits, n)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def bit_counts(prints: DataFrame) -> np.ndarray:
    """For each two bits, how many rows have both set, over all rows of column fp."""
    def partial(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fp"].to_numpy(np.int64).reshape(-1, 1).view(np.uint8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel()})

    out = np.zeros(BITS * BITS)
    for cell, n in prints.select("fp").mapInPandas(partial, "cell int, n double").groupBy("cell").sum("n").collect():
        out[cell] = n
    return out.reshape(BITS, BITS)


def _agreement(both: np.ndarray, rows: int) -> np.ndarray:
    """Chance that two random fingerprints agree in bit i and in bit j."""
    one = np.diag(both)
    cells = (both, one[:, None] - both, one[None, :] - both, rows - one[:, None] - one[None, :] + both)
    return sum((c / rows) ** 2 for c in cells).clip(1e-9, 1)


def _groups(agree: np.ndarray, count: int) -> list[tuple[int, ...]]:
    """``count`` groups of bits, the most dependent ones together."""
    alone = np.diag(agree)
    tied = np.log(agree / alone[:, None] / alone[None, :])
    np.fill_diagonal(tied, 0)
    left, out = list(range(BITS)), []
    for k in range(count, 0, -1):
        group = [max(left, key=lambda b: tied[b, left].sum())]
        left.remove(group[0])
        while len(group) < (len(left) + len(group)) // k:
            group.append(max(left, key=lambda b: tied[b, group].max()))
            left.remove(group[-1])
        out.append(tuple(group))
    return out


def _pair_chance(agree: np.ndarray, group: tuple[int, ...], differ: int) -> float:
    """Estimated chance that two fingerprints differ in at most ``differ`` bits of the group.

    Each bit is taken as dependent on the earlier bit that it is tied to most.
    """
    ways = np.zeros(differ + 1)
    ways[0] = 1
    for k, b in enumerate(group):
        same = agree[b, b] if not k else max(agree[b, c] / agree[c, c] for c in group[:k])
        same = min(same, 1.0)
        ways = ways * same + np.append(0, ways[:-1]) * (1 - same)
    return float(ways.sum())


def plan_probes(both: np.ndarray, rows: int, radius: int) -> list[Probe]:
    """The cheapest set of probes that finds every pair within ``radius`` bits.

    For each number of groups, dynamic programming shares radius + 1 units out:
    a group with u units may differ in u - 1 bits, one with none isn't probed.
    Cost: filed values, plus estimated pairs that meet under one of them.
    """
    agree, best = _agreement(both, max(rows, 1)), (float("inf"), [])
    for count in range(1, radius + 2):
        shared = {0: (0.0, [])}
        for group in _groups(agree, count):
            options = [(0, 0.0, [])]
            for units in range(1, radius + 2):
                probe = Probe(group, units - 1)
                cost = rows * len(probe.patterns) + rows * rows / 2 * _pair_chance(agree, group, 2 * probe.flips)
                options.append((units, cost, [probe]))
            shared = {total: min(((shared[total - u][0] + cost, shared[total - u][1] + probe)
                                  for u, cost, probe in options if total - u in shared), key=lambda x: x[0])
                      for total in range(radius + 2)}
        best = min(best, shared[radius + 1], key=lambda x: x[0])
    return best[1]


def _filed(prints: DataFrame, probes: list[Probe]) -> DataFrame:
    """One row for each value that a fingerprint is filed under: probe, value, id, fp."""
    out = None
    for k, probe in enumerate(probes):
        mask = _signed(sum(1 << b for b in probe.bits))
        value = F.col("fp").bitwiseAND(F.lit(mask).cast("long"))
        if probe.flips:
            flips = F.explode(F.array(*(F.lit(p).cast("long") for p in probe.patterns)))
            rows = prints.withColumn("flip", flips).withColumn("value", value.bitwiseXOR(F.col("flip"))).drop("flip")
        else:
            rows = prints.withColumn("value", value)
        rows = rows.withColumn("probe", F.lit(k))
        out = rows if out is None else out.unionByName(rows)
    return out


def _links(groups: DataFrame, radius: int) -> DataFrame:
    """Links a, b between the ids of each row's members that are within ``radius`` bits."""
    return (groups.select("members", F.explode("members").alias("x"))
            .select("x", F.explode(F.filter("members", lambda y: (y["fp"] > F.col("x.fp")) & (
                F.bit_count(y["fp"].bitwiseXOR(F.col("x.fp"))) <= radius))).alias("y"))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b that join all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one row for each fingerprint: id, fp. Where more fingerprints
    meet under a value than they have neighbouring values, they are filed anew
    under all values within half the radius. There at most a ball's worth can
    meet, so no group grows with the data; each is tied to its first member.
    """
    rows = prints.count()
    if rows < 2:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    whole = Probe(tuple(range(BITS)), radius)
    probes = plan_probes(bit_counts(prints), rows, radius)
    member = F.struct("fp", "id")
    filed = _filed(prints, probes)
    met = filed.groupBy("probe", "value").agg(F.count("*").alias("met")).where("met > 1")
    filed = filed.join(met, ["probe", "value"])
    few = filed.where(F.col("met") <= 2 * len(whole.patterns)).groupBy("probe", "value")
    links = _links(few.agg(F.collect_list(member).alias("members")), radius)
    many = filed.where(F.col("met") > 2 * len(whole.patterns)).select("id", "fp").distinct()
    balls = (_filed(many, [whole]).groupBy("value").agg(F.collect_list(member).alias("members"))
             .where(F.size("members") > 1))
    if radius % 2:
        return links.unionByName(_links(balls, radius))
    tied = balls.select(F.array_min("members")["id"].alias("a"), F.explode("members.id").alias("b")).where("a <> b")
    return links.unionByName(tied)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints link at ``radius`` or fewer differing bits.

    Returns a row for each row of ``docs``: the id, fingerprint (16 hex digits) and
    component_id, the smallest id reachable over links. Null texts and texts
    without words have fingerprint zero and link like any other; repeated ids
    keep their rows. A row without id gets its fingerprint's component, or null
    where no row with that fingerprint has an id. Other columns are not read.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = tables.stored(fingerprints(given, shingle_words), "fingerprints")
    distinct = tables.stored(prints.groupBy("fp").agg(F.min("id").alias("id")).where("id is not null"),
                             "fingerprints_distinct")
    # One id can head several fingerprints where ids repeat; those belong together.
    roots = components(close_links(distinct, radius))
    grouped = (distinct.join(roots, distinct["id"] == roots["node"], "left")
               .select("fp", F.coalesce("root", "id").alias("component_id")))
    return (prints.join(grouped, "fp", "left")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus: three-word shingles, two bits."""
    return near_duplicates(tables.documents(spark, data_dir), shingle_words=3, radius=2)


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller doc_id.

    Rows that repeat a doc_id are one document and stay or go together; rows
    without doc_id stay.
    """
    found = near_duplicates(docs, shingle_words, radius)
    extra = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")
