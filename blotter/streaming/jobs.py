"""Structured Streaming jobs over arriving incident extract files.

Files are read with the declared all-text incident schema (a file stream
cannot infer one), a bounded number of files per micro-batch, and the
``extract`` label taken from the table name in each file's path. Every job keeps its progress in
a checkpoint folder, so a stopped job resumes where it left off: the source
log records which files were processed and the sinks are idempotent per
micro-batch, so no file is read twice and no row is counted twice.

* :func:`ingest_stream` appends typed rows through the exactly-once file sink.
* :func:`aggregate_stream` keeps running counts (state bounded by the number of
  groups) and writes each micro-batch's complete result as a new version of a
  small result table; replaying a batch after a failure rewrites the same rows.
* :func:`first_seen_stream` emits each report number once with streaming
  de-duplication; its state holds every emitted key, so on a large cluster
  the RocksDB state store provider is the one to configure.

The ``(spark, data_dir)`` functions at the bottom run each job to completion
over the extracts in ``data_dir`` (``availableNow`` trigger) in a folder unique
to the call, and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parse import integer_text
from blotter.functions.rates import band, percent_half_up
from blotter.functions.text import any_token_in, mentions
from blotter.plans import closure as closure_plans
from blotter.plans import duckdb_prelude as duck
from blotter.plans import victims as victim_plans
from blotter.plans.closure import is_closed
from blotter.operators.relational import MAX_INLINE_ROWS, bounded_values
from blotter.plans.codes import weapon_code_frame
from blotter.plans.quality import read_latest, write_version
from blotter.plans.victims import ASSAULT_PHRASE
from blotter.sources import storage
from blotter.sources.incidents import typed
from blotter.sources.tables import EXTRACTS, INCIDENT_COLUMNS, INCIDENT_SCHEMA

# Files taken per micro-batch: bounds each batch (and its state update) while
# keeping the number of batches small on a large backlog.
FILES_PER_TRIGGER = 1000

# A file is taken however old it is: the source would skip files a week older than the newest.
MAX_FILE_AGE = "36500d"

STREAM_COLUMNS = ("extract", "dr_no", "date_occ", "area_name", "crm_cd", "status_desc",
                  "vict_age", "lat", "lon", "mo_codes")


def extract_label(file_path: Column, extracts: dict[str, str] = EXTRACTS) -> Column:
    """The extract a file belongs to, from the last file or folder name in its path
    that starts with a table name. A file without one stops the query."""
    table = F.regexp_extract(file_path, f".*/({'|'.join(extracts.values())})[^/]*", 1)
    label = F.raise_error(F.concat(F.lit("no incident extract is named in "), file_path)).cast("string")
    for lab, name in extracts.items():
        label = F.when(table == name, F.lit(lab)).otherwise(label)
    return label


def extract_stream(spark: SparkSession, source: str, max_files: int = FILES_PER_TRIGGER) -> DataFrame:
    """Raw incident rows from files arriving under ``source`` (a folder or glob)."""
    raw = (spark.readStream.schema(INCIDENT_SCHEMA).option("maxFilesPerTrigger", max_files)
           .option("maxFileAge", MAX_FILE_AGE).parquet(source))
    return raw.select(extract_label(F.col("_metadata.file_path")).alias("extract"), *INCIDENT_COLUMNS)


def ingest_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                  max_files: int = FILES_PER_TRIGGER) -> None:
    """Append typed rows of every arriving file to the Parquet table at ``table_dir``."""
    rows = typed(extract_stream(spark, source, max_files)).select(*STREAM_COLUMNS)
    q = (rows.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table_dir))
    q.awaitTermination()


def aggregate_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                     build: Callable[[DataFrame], DataFrame], max_files: int = FILES_PER_TRIGGER) -> None:
    """Maintain ``build(stream)`` (an aggregation) and write each micro-batch's
    complete result as a new version of the table at ``table_dir``."""
    result = build(extract_stream(spark, source, max_files))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.sparkSession, batch, table_dir)

    q = (result.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def first_seen_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                      qualifies: Callable[[DataFrame], DataFrame], key: str = "dr_no",
                      max_files: int = FILES_PER_TRIGGER) -> None:
    """Append each ``key`` once, when its first qualifying row arrives.

    ``qualifies`` maps the typed stream to the rows (or keys) that qualify."""
    rows = qualifies(typed(extract_stream(spark, source, max_files))).select(key)
    q = (rows.dropDuplicates([key]).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table_dir))
    q.awaitTermination()


def closure_counts(stream: DataFrame) -> DataFrame:
    """Running closure counts and rate per (year, area) of a raw incident stream."""
    rows = typed(stream).where(F.col("year").isNotNull() & F.col("area_name").isNotNull())
    counts = rows.groupBy("year", "area_name").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.coalesce(is_closed(), F.lit(False))).alias("closed_cases"))
    return counts.withColumn("close_rate", percent_half_up("closed_cases", "total_cases"))


def age_band_counts(stream: DataFrame) -> DataFrame:
    """Running aggravated-assault victim counts per age band of a raw incident stream."""
    rows = stream.where(mentions("crm_cd_desc", ASSAULT_PHRASE)).select(
        integer_text("vict_age", "double").alias("age")).where(F.col("age").isNotNull())
    return rows.groupBy(band("age").alias("age_group")).agg(F.count(F.lit(1)).alias("victims"))


def weapon_rows(codes: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Located rows listing one of ``codes`` (a small, size-checked list inlined as a hash set)."""
    def keep(df: DataFrame) -> DataFrame:
        return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                        & any_token_in(F.col("mo_codes"), codes))
    return keep


def weapon_rows_joined(codes: DataFrame, code: str = "mo_code") -> Callable[[DataFrame], DataFrame]:
    """Report numbers of located rows listing a code of ``codes``, by a stream-static
    join of each row's distinct tokens with the code table: the exact path for a
    code set too large to inline."""
    keys = codes.select(F.col(code).alias("__token")).where(F.col("__token").isNotNull()).distinct()

    def keep(df: DataFrame) -> DataFrame:
        located = df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        tokens = located.select("dr_no", F.explode(F.array_distinct("mo_codes")).alias("__token"))
        return tokens.join(keys, "__token").select("dr_no")
    return keep


def weapon_filter(spark: SparkSession, data_dir: str,
                  max_inline: int = MAX_INLINE_ROWS) -> Callable[[DataFrame], DataFrame]:
    """The weapon-row filter: inlined code set when small, stream-static join beyond."""
    frame = weapon_code_frame(spark, data_dir)
    values = bounded_values(frame, "mo_code", max_inline)
    return weapon_rows(values) if values is not None else weapon_rows_joined(frame)


def extract_files(data_dir: str) -> str:
    """Glob matching the incident extract files of a data folder."""
    return f"{data_dir.rstrip('/')}/crimes_*.parquet"


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = storage.run_folder(spark, job)
    return f"{run}/table", f"{run}/checkpoint"


def incidents_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both extracts into a typed table and return it."""
    table, ck = _folders(spark, "incidents_stream_ingest")
    ingest_stream(spark, extract_files(data_dir), table, ck)
    return spark.read.parquet(table).select(*STREAM_COLUMNS)


def closure_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running closure counts and rate per (year, area) over the streamed extracts."""
    table, ck = _folders(spark, "closure_counts_stream")
    aggregate_stream(spark, extract_files(data_dir), table, ck, closure_counts)
    return read_latest(spark, table).select("year", "area_name", "total_cases", "closed_cases",
                                            "close_rate")


def age_groups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running aggravated-assault victim counts per age band over the streamed extracts."""
    table, ck = _folders(spark, "age_groups_stream")
    aggregate_stream(spark, extract_files(data_dir), table, ck, age_band_counts)
    return read_latest(spark, table).select("age_group", "victims")


def weapon_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weapon report number once, as its first qualifying row arrives."""
    table, ck = _folders(spark, "weapon_incidents_stream")
    first_seen_stream(spark, extract_files(data_dir), table, ck, weapon_filter(spark, data_dir))
    return spark.read.parquet(table).select("dr_no")


# DuckDB SQL over views named after the raw tables, stating the
# final table of each streaming job; the test suite compares the jobs with it.
INCIDENTS_STREAM_INGEST_DUCKDB = duck.with_ctes(duck.INCIDENTS, body="""
SELECT extract, dr_no, occ AS date_occ, area_name, crm_cd, status_desc, age AS vict_age,
       lat_d AS lat, lon_d AS lon, codes AS mo_codes
FROM inc""")

CLOSURE_COUNTS_STREAM_DUCKDB = closure_plans.CLOSURE_RATE_BY_YEAR_AREA_DUCKDB

AGE_GROUPS_STREAM_DUCKDB = victim_plans.AGE_GROUPS_DUCKDB

WEAPON_INCIDENTS_STREAM_DUCKDB = duck.with_ctes(duck.INCIDENTS, duck.DICTIONARY, body=f"""
SELECT DISTINCT dr_no FROM inc
WHERE lat_d IS NOT NULL AND lon_d IS NOT NULL AND {duck.IS_WEAPON_ROW_SQL}""")
