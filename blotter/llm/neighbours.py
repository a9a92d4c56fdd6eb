"""Approximate nearest neighbours by cosine, by counting hash collisions.

Each vector is projected on a number of fixed directions, and the projections on
one direction are kept in one sorted array. A query's windows lie around its own
projections; a vector inside a window collides with the query there. Vectors
close to the query collide in most directions, so those with enough collisions
are compared exactly. The windows start narrow and widen, counting only what is
new in them, until they are as wide as the distance of the last neighbour found.

All vectors are indexed, in blocks of bounded size. Every block is searched for
every query, and the best of all blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import tables

NEIGHBOURS = 5
QUERY_EVERY = 50
#: Vectors in a block at most, about; and blocks at least, to share the work among tasks.
BLOCK_ROWS, BLOCKS = 50_000, 8
DIRECTIONS = 64
#: Half a window's width for neighbours at distance 1, in standard deviations of their projections' differences.
WIDTH = 1.15
#: Collisions that make a candidate, as a share of the directions. Three in four are expected at the windows' distance.
COLLISIONS = 0.68
#: Distances of unit vectors that the windows are made for, one after the other.
FIRST_DISTANCE, WIDER = 0.5, 1.5
SEED = 42
#: Queries that are searched side by side in a block.
TOGETHER = 64


def directions(length: int, count: int = DIRECTIONS, seed: int = SEED) -> np.ndarray:
    """``count`` random directions as columns, in groups at right angles, scaled so that projections keep distances."""
    rng, out = np.random.default_rng(seed), []
    while sum(d.shape[1] for d in out) < count:
        out.append(np.linalg.qr(rng.normal(size=(length, length)))[0] * np.sqrt(length))
    return np.hstack(out)[:, :count]


class Block:
    """The index of some vectors: for each direction, their projections in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int = DIRECTIONS):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.onto = directions(vectors.shape[1], count)
        places = ((vectors / self.norms[:, None]) @ self.onto).T
        self.order = np.argsort(places, axis=1).astype(np.int32)
        self.places = np.take_along_axis(places, self.order, axis=1)
        self.enough = int(np.ceil(COLLISIONS * count))

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        """query (its place in ``ids``), vec_id and score of the ``k`` nearest vectors with another id, for each query."""
        parts = [self._nearest(ids[at:at + TOGETHER], queries[at:at + TOGETHER], k).assign(at=at)
                 for at in range(0, len(ids), TOGETHER)]
        found = pd.concat(parts, ignore_index=True)
        return found.assign(query=found["query"] + found["at"])[["query", "vec_id", "score"]]

    def _nearest(self, ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        norms = np.sqrt((queries * queries).sum(axis=1))
        centres = ((queries / norms[:, None]) @ self.onto).T
        hits = np.zeros((len(ids), len(self.ids)), np.int32)
        done = self.ids == ids[:, None]
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in ids]
        left = right = np.stack([p.searchsorted(c) for p, c in zip(self.places, centres)])
        distance, last = np.full(len(ids), FIRST_DISTANCE), np.zeros(len(ids), bool)
        open_ones = np.arange(len(ids))
        while len(open_ones):
            half = WIDTH * distance
            wider = (np.minimum(left, np.stack([p.searchsorted(c) for p, c in zip(self.places, centres - half)])),
                     np.maximum(right, np.stack([p.searchsorted(c, "right") for p, c in zip(self.places, centres + half)])))
            for q in open_ones:
                new = [o[a:b] for o, a, b in zip(self.order, wider[0][:, q], left[:, q])]
                new += [o[a:b] for o, a, b in zip(self.order, right[:, q], wider[1][:, q])]
                hits[q] += np.bincount(np.concatenate(new), minlength=len(self.ids))
                everything = distance[q] >= 2  # no two unit vectors are further apart
                close = np.flatnonzero(~done[q] & ((hits[q] >= self.enough) | everything))
                done[q, close] = True
                rows = np.append(best[q][0], close)
                scores = np.append(best[q][1], (self.vectors[close] * queries[q]).sum(axis=1) / (self.norms[close] * norms[q]))
                top = np.lexsort((self.ids[rows], -scores))[:k]
                best[q] = rows[top], scores[top]
                reached = np.sqrt(max(0.0, 2 - 2 * scores[top[-1]])) if len(top) == k else np.inf
                last[q] |= everything or reached <= distance[q]
                distance[q] = min(WIDER * distance[q], reached)
            left, right = wider
            open_ones = open_ones[~last[open_ones]]
        return pd.DataFrame({"query": np.repeat(np.arange(len(ids)), [len(rows) for rows, _ in best]),
                             "vec_id": self.ids[np.concatenate([rows for rows, _ in best])],
                             "score": np.concatenate([scores for _, scores in best])})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: some component isn't zero, none is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _found(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search blocks that come one after the other, each with its vectors before its queries."""
    block, held, index = None, [], None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("size", "block", "is_query")], axis=1).astype(np.int64)
        ends = np.append(np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1, len(keys))
        for start, end in zip(np.append(0, ends[:-1]), ends) if len(keys) else ():
            part, (size, number, is_query) = batch.slice(start, end - start), keys[start]
            if (size, number) != block:
                block, held, index = (size, number), [], None
            ids, vectors = part["id"].to_numpy(), part["vector"].flatten().to_numpy().reshape(-1, size)
            if not is_query:
                held.append((ids, vectors))
            elif held or index:
                if index is None:
                    index, held = Block(*map(np.concatenate, zip(*held))), []
                near = index.nearest(ids, vectors, k)
                yield pa.RecordBatch.from_pydict({"query_id": ids[near["query"]], "asked": part["asked"].to_numpy()[near["query"]],
                                                  "vec_id": near["vec_id"], "score": near["score"]})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors nearest to each query: query_id, rank (from 1), vec_id and score, the cosine.

    Both tables have columns id and vector. A query isn't compared with vectors of
    its own id or of another length. Vectors that are null, zero or hold a null,
    infinite or undefined component take no part, and neither do rows without id.
    Ties go to the smaller id. Equal queries with one id are asked once.
    """
    clean = lambda df: (df.select("id", F.col("vector").cast("array<double>").alias("vector"))
                        .where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector")))
    rows, asked = clean(vectors), clean(queries).distinct()
    blocks = max(BLOCKS, -(-rows.count() // block_rows))
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "is_query": F.lit(0),
                              "asked": F.lit(0).cast("long")})
    everywhere = asked.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "is_query": F.lit(1),
                                    "asked": F.xxhash64("vector")})
    together = (dealt.unionByName(everywhere).repartitionById(blocks, F.col("block"))
                .sortWithinPartitions("size", "block", "is_query"))
    found = together.mapInArrow(lambda batches: _found(batches, k), "query_id long, asked long, vec_id long, score double")
    best = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours, among all embeddings, of each one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
