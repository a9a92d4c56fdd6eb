"""Relational building blocks shared by the jobs.

They are thin compositions of DataFrame operators chosen for how they scale:

* a dimension is broadcast or inlined only after its size is checked, and the
  check has a shuffle-join path beyond it;
* per-key winners are picked with ``min``/``max`` over a struct, which Spark
  aggregates partially before the shuffle, so a key holding a large share of
  the rows never lands in one task;
* top-N per group runs on already aggregated rows, where Spark's window group
  limit keeps only N candidates per partition before the exchange.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources import sinks, storage

# Largest dimension (rows) that is inlined into an expression or broadcast.
# Police stations and the MO dictionary are a few hundred rows; the bound
# guards against a mis-pointed input turning a broadcast into an outage.
MAX_INLINE_ROWS = 50_000
MAX_BROADCAST_ROWS = 1_000_000


def bounded_rows(df: DataFrame, max_rows: int = MAX_INLINE_ROWS) -> list | None:
    """Collect ``df`` only if it has at most ``max_rows`` rows, else return None.

    At most ``max_rows + 1`` rows ever reach the driver, so the check itself is
    bounded whatever the input size.
    """
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


def bounded_values(df: DataFrame, column: str, max_rows: int = MAX_INLINE_ROWS) -> list | None:
    """Distinct non-null values of one column, or None when there are more than ``max_rows``."""
    rows = bounded_rows(df.select(column).where(F.col(column).isNotNull()).distinct(), max_rows)
    return None if rows is None else sorted(r[0] for r in rows)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the side is proven to have at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted and Spark plans a
    shuffle join (AQE may still convert it at run time from real sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def flag_membership(df: DataFrame, column: str, lookup: DataFrame, ref_column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[column]`` is among ``lookup[ref_column]``.

    A join with the distinct lookup values; Spark broadcasts them if they are small."""
    keys = (lookup.select(F.col(ref_column).alias("__ref_key")).where(F.col("__ref_key").isNotNull())
            .distinct().withColumn("__hit", F.lit(True)))
    joined = df.join(keys, F.col(column) == F.col("__ref_key"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__ref_key", "__hit")


def conditional_counts(df: DataFrame, keys: Sequence[str | Column], predicate: Column,
                       total: str, matching: str) -> DataFrame:
    """Rows per key and rows per key where ``predicate`` holds, in one pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total),
                                 F.count_if(F.coalesce(predicate, F.lit(False))).alias(matching))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n without shared ranks.

    ``order`` should end with a tie-breaker that makes it total so that reruns
    pick the same rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def least_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[Column], name: str = "best") -> DataFrame:
    """Per key, the row that is least by ``order`` (compared left to right), with ``payload``.

    Uses ``min`` over a struct, which aggregates partially on each partition,
    instead of a window that would sort every row of a key in one task.
    ``order`` expressions must be non-null for a NULLS LAST effect; wrap
    nullable ones with a leading ``isNull()`` flag.
    """
    fields = [c for c in order] + [c for c in payload]
    return df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(name))


def greatest_row_per_key(df: DataFrame, key: str, columns: Sequence[str],
                         name: str = "row") -> DataFrame:
    """Per key, the greatest row comparing ``columns`` left to right (text in code-point order, NULL lowest)."""
    return df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in columns])).alias(name))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unpivot_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   name: str, value: str) -> DataFrame:
    """Turn one count column per category into (category, count) rows."""
    return df.unpivot(list(keys), list(columns), name, value)


def tag_matching_tokens(df: DataFrame, tokens: str, codes: DataFrame, code: str, out: str,
                        max_inline: int = MAX_INLINE_ROWS) -> DataFrame:
    """Add ``out``: the distinct elements of array column ``tokens`` found in
    ``codes[code]``, sorted (empty when none; NULL tokens give an empty array).

    A code set of at most ``max_inline`` values is inlined as a hash-set
    ``isin`` in the projection: no shuffle. A larger set takes an exact shuffle
    path: the rows are written once with an id each, their distinct tokens are
    joined to the code set, the hits are gathered per row id (bounded by the
    row's own token count) and joined back.
    """
    values = bounded_values(codes, code, max_inline)
    if values is not None:
        hits = (F.filter(F.col(tokens), lambda t: t.isin(values)) if values
                else F.array().cast("array<string>"))
        return df.withColumn(out, F.array_sort(F.array_distinct(F.coalesce(hits, F.array().cast("array<string>")))))
    with_id = sinks.materialize(df.withColumn("__row_id", F.monotonically_increasing_id()),
                                storage.run_folder(df.sparkSession, "numbered_rows"))
    exploded = with_id.select("__row_id", F.explode(F.array_distinct(F.col(tokens))).alias("__token"))
    keys = codes.select(F.col(code).alias("__token")).where(F.col("__token").isNotNull()).distinct()
    per_row = (exploded.join(keys, "__token").groupBy("__row_id")
               .agg(F.array_sort(F.collect_set("__token")).alias(out)))
    joined = with_id.join(per_row, "__row_id", "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>"))).drop("__row_id")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on several key columns where a NULL key part matches NULL (``<=>``).

    The right side's key columns are dropped so each key appears once."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def union_by_position(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by position, keeping duplicates, after checking that every
    frame has the same column names in the same order (a reordered input fails
    loudly instead of silently mixing up columns)."""
    frames = list(frames)
    names = frames[0].columns
    for f in frames[1:]:
        if f.columns != names:
            raise ValueError(f"column order differs: {f.columns} vs {names}")
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def top_k_from_list(df: DataFrame, values: str, k: int, value: str = "value",
                    rank: str = "rank") -> DataFrame:
    """One row per element among the first ``k`` of each row's sorted array column,
    with a 1-based ``rank``. Sort the array by a struct whose first fields are the
    negated score and a tie-breaker to rank by score descending. Works within a
    row, so its cost is bounded by the array's own length."""
    top = F.slice(F.sort_array(F.col(values)), 1, k)
    rest = [c for c in df.columns if c != values]
    out = df.select(*rest, F.posexplode(top).alias("__pos", value))
    return out.withColumn(rank, (F.col("__pos") + 1).cast("int")).drop("__pos")
