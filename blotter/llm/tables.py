"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources import storage

#: A word: a run of anything but blank, tab, line and page breaks.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled pages: page_id, url, html."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation items: item_id, text."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    It cuts the lineage, so that later steps neither compute ``df`` again nor
    lose it with an executor, and gives Spark the table's true size to plan with.
    """
    spark = df.sparkSession
    path = storage.run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbering(first: list) -> defaultdict:
    """A dictionary that gives each new key the next number, from 0; ``first`` are there already."""
    return defaultdict(count(len(first)).__next__, {key: k for k, key in enumerate(first)})
