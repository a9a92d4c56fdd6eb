"""Result sinks: Parquet datasets, CSV reports and single-file text listings.

Writers never overwrite or delete: each target is a fresh folder (see
:func:`blotter.sources.storage.run_folder`). A result that is both written
and returned is first materialised as Parquet in its run folder and read back,
so the plan runs once, its lineage is cut, and the report file and the
returned DataFrame come from the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources import storage

# CSV options that keep text exactly as it is: no trimming of leading or
# trailing spaces, and an empty string written as "" so it stays distinct from NULL.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet dataset at ``folder`` and return it read back."""
    write_parquet(df, folder)
    return df.sparkSession.read.parquet(folder)


def write_parquet(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Write a new Parquet dataset; fails if ``folder`` already exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(folder)
    return folder


def append_csv(df: DataFrame, folder: str) -> str:
    """Append rows as CSV with a header to ``folder``."""
    df.write.mode("append").options(**CSV_WRITE_OPTIONS).csv(folder)
    return folder


def write_csv(df: DataFrame, folder: str) -> str:
    """Write rows as CSV with a header into a new ``folder`` (fails if it exists)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(folder)
    return folder


def tuple_line(*cols: Column) -> Column:
    """Render a row as one ``(a, b, 'text', 1.5)`` line: text quoted, numbers as Spark prints them."""
    return F.concat(F.lit("("), F.concat_ws(", ", *cols), F.lit(")"))


def quoted(c: Column) -> Column:
    """Text in single quotes for a listing line; NULL prints as None."""
    return F.when(c.isNull(), F.lit("None")).otherwise(F.concat(F.lit("'"), c, F.lit("'")))


def write_single_text(df: DataFrame, line: Column, order: Sequence[Column], folder: str) -> str:
    """Write ``line`` per row, globally ordered by ``order``, as one text part file.

    The sort is a range-partitioned global sort; ``coalesce(1)`` then joins the
    sorted partitions in order without another shuffle. Meant for final
    reports whose size is bounded (for example a few rows per year).
    """
    (df.orderBy(*order).select(line.alias("value")).coalesce(1)
       .write.mode("errorifexists").text(folder))
    return folder
