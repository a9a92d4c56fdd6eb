"""Prepare the text corpus for training: five stages, each written before the next reads it."""

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decontaminate, language, mixing, secrets, simhash, tables


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are in some language."""
    return language.in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs, shingle_words=3, radius=2)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no evaluation item."""
    return decontaminate.without_leaks(docs, tables.benchmark(spark, sf_dir))


def live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, live-looking credentials masked."""
    return secrets.without_live_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: pieces of text by output shard, sources at their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("live_secrets", live_secrets),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
