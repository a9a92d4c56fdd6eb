"""Copy the raw inputs into Parquet datasets, text kept as text.

One dataset per input is written into a folder unique to the run; a completion
marker is written last, so a reader (see :func:`latest_copies`) never sees a
half-written set, and a rerun supersedes the previous copies without deleting
them. The MO dictionary is the only input that changes shape: each line is
split at its first space into ``mo_code`` and ``description``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.relational import union_all
from blotter.sources import raw, sinks, storage, tables

# Output dataset name for each raw input, in the order they are written.
DATASETS = {
    "crimes_2010_2019": "crimes_2010_2019",
    "crimes_2020_present": "crimes_2020_present",
    "police_stations": "police_stations",
    "mo_codes": "mo_lines",
    "zip_income": "zip_income",
    "zip_population": "zip_population",
}

JOB = "ingest_to_parquet"


def raw_input(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """One raw input as it is copied: the MO dictionary split into code and description."""
    return (tables.read_mo_codes(spark, data_dir) if dataset == "mo_codes"
            else tables.read_table(spark, data_dir, DATASETS[dataset]))


def source_state(spark: SparkSession, data_dir: str) -> str:
    """Path, size and time of every input file, to tell whether copies are still current."""
    found = [tables.find_table(spark, data_dir, table) or tables.find_table(spark, data_dir, copy)
             for copy, table in DATASETS.items()]
    return "\n".join(f for path, _ in filter(None, found) for f in storage.file_states(spark, path))


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write all datasets into a new run folder and mark it complete.

    Returns the run folder. Plain scans and writes: no shuffle, one task per
    input split, so the copy scales with the cluster.
    """
    folder = storage.run_folder(spark, JOB, out_dir)
    state = source_state(spark, data_dir)
    for name in DATASETS:
        sinks.write_parquet(raw_input(spark, data_dir, name), f"{folder}/{name}")
    storage.mark_complete(spark, folder, state)
    return folder


def current_copies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """The newest copies if the inputs haven't changed since, else new ones."""
    folder = latest_copies(spark, out_dir)
    if folder and storage.completion_note(spark, folder) == source_state(spark, data_dir):
        return folder
    return ingest(spark, data_dir, out_dir)


def ingest_files(spark: SparkSession, files: dict[str, tuple[str, str]],
                 out_dir: str | None = None) -> str:
    """Copy raw published files to Parquet: ``files`` maps a dataset name (see
    :data:`DATASETS`) to ``(path, format)`` with format ``csv``, ``text`` or
    ``parquet``. CSV headers are normalised; the MO dictionary lines are split
    into code and description. Returns the run folder; it only counts as
    complete, and so as the current copies, if it has all datasets."""
    folder = storage.run_folder(spark, JOB, out_dir)
    for name, (path, fmt) in files.items():
        df = raw.read_raw(spark, path, fmt)
        sinks.write_parquet(tables.mo_code_lines(df) if name == "mo_codes" else df, f"{folder}/{name}")
    if set(files) == set(DATASETS):
        storage.mark_complete(spark, folder)
    return folder


def latest_copies(spark: SparkSession, out_dir: str | None = None) -> str | None:
    """The newest complete run folder of :func:`ingest`, if any."""
    root = (out_dir or storage.work_root(spark)).rstrip("/")
    return storage.latest_complete(spark, f"{root}/{JOB}")


def written_counts(spark: SparkSession, folder: str, datasets: Sequence[str]) -> DataFrame:
    """Rows per written dataset, counted from the Parquet copies themselves."""
    return union_all(
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dataset"), "rows")
        for name in datasets)


def ingest_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all six raw inputs to Parquet; one row per dataset with its row count."""
    folder = ingest(spark, data_dir)
    return written_counts(spark, folder, list(DATASETS))


# DuckDB SQL over views named after the raw tables,: rows written
# per dataset equal the rows of each input.
INGEST_TO_PARQUET_DUCKDB = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, COUNT(*) AS rows FROM {table}" for name, table in DATASETS.items())
