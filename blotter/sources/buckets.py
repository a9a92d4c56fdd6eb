"""Tables that are kept in buckets, so that a change rewrites only the buckets it touches.

Rows are dealt to a fixed number of buckets by a hash of their key. A merge
writes the touched buckets to a new folder, whose completion marker lists where
every bucket of the table now lies; the files of other buckets stay as they are.
Readers take the newest complete list, so a stopped merge changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources import storage

#: Buckets of a new table. A power of two: Spark deals rows to shuffle partitions by the
#: same hash, so each writing task then holds few buckets and makes few files.
BUCKETS = 32


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a row."""
    return F.pmod(F.hash(key), F.lit(buckets))


def layout(spark: SparkSession, table_dir: str) -> dict | None:
    """The number of buckets and the folder of each one with rows, or None without a complete merge."""
    newest = storage.latest_complete(spark, table_dir)
    note = storage.completion_note(spark, newest) if newest else ""
    return json.loads(note) if note else None


def read(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current rows of a bucketed table, or None if it has no complete merge."""
    now = layout(spark, table_dir)
    if now is None:
        return None
    return _read(spark, table_dir, now, list(now["folders"]))


def _read(spark: SparkSession, table_dir: str, now: dict, buckets: list[str]) -> DataFrame:
    if not buckets:
        return spark.createDataFrame([], now["schema"])
    files = spark.read.schema(now["schema"])
    return files.parquet(*(f"{table_dir.rstrip('/')}/{now['folders'][b]}/bucket={b}" for b in buckets))


def merge(spark: SparkSession, table_dir: str, key: str, incoming: DataFrame,
          combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> str:
    """Merge ``incoming`` into the table and return the folder with the buckets it touched.

    ``combine`` turns the old and new rows of some keys into those to keep, with
    the columns of ``incoming``. ``buckets`` counts for a new table only.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in incoming.schema)
    now = layout(spark, table_dir) or {"buckets": buckets, "folders": {}, "schema": schema}
    number = bucket_of(key, now["buckets"])
    touched = {str(r[0]) for r in incoming.select(number).distinct().collect()}  # at most one row a bucket
    old = sorted(touched & now["folders"].keys())
    rows = _read(spark, table_dir, now, old).unionByName(incoming) if old else incoming
    run = storage.new_run_id(spark)
    folder = f"{table_dir.rstrip('/')}/{run}"
    combine(rows).withColumn("bucket", number).write.partitionBy("bucket").parquet(folder)
    written = {name.partition("=")[2]: run for name in storage.child_folders(spark, folder) if name.startswith("bucket=")}
    kept = {b: f for b, f in now["folders"].items() if b not in touched}
    storage.mark_complete(spark, folder, json.dumps(now | {"folders": kept | written}))
    return folder
