"""Readers for raw CSV and text inputs as they are published.

Published CSV headers are spelled like ``DR_NO``, ``AREA NAME``, ``Status Desc`` or
``Part 1-2``. They are read with the header, every value kept as text (no schema
inference, no trimming), and the headers normalised to snake case so the rest of
the library sees the same column names as in the Parquet tables. The MO dictionary
is a plain text file with one line per row in a ``value`` column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def normalize_header(name: str) -> str:
    """``'AREA NAME'`` -> ``'area_name'``, ``'Part 1-2'`` -> ``'part_1_2'``, ``'AREA '`` -> ``'area'``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header row; every column text, headers normalised.

    Quotes inside a value are doubled, outer spaces stay, an empty field is NULL."""
    df = spark.read.options(header=True, inferSchema=False, escape='"').csv(path)
    names = [normalize_header(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"headers collide after normalising: {df.columns}")
    return df.toDF(*names).replace("", None)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a ``value`` column."""
    return spark.read.text(path)


def read_raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read one raw input: ``fmt`` is ``csv``, ``text`` or ``parquet``."""
    if fmt == "csv":
        return read_csv(spark, path)
    if fmt == "text":
        return read_text_lines(spark, path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unknown raw format {fmt!r}")
