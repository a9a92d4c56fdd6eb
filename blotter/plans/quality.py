"""Data-quality jobs: the typed incident table, the quarantine, validation counts,
and the merged current row per report number.

Tables are written as new versions (a fresh folder per run plus a completion
marker); readers take the newest complete version. A rerun therefore
replaces what readers see without deleting the previous version, and a run
stopped half-way leaves the last complete version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.relational import greatest_row_per_key, unpivot_counts
from blotter.plans import duckdb_prelude as duck
from blotter.sources import buckets, sinks, storage, tables
from blotter.sources.incidents import TYPED_COLUMNS, problem_rules, problems, typed, typed_schema
from blotter.sources.tables import EXTRACTS, INCIDENT_COLUMNS


def write_version(spark: SparkSession, df: DataFrame, table_dir: str,
                  partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new complete version of the table under ``table_dir``.

    With ``partition_by`` rows are first dealt out by those columns in parts of
    even size, so the number of files follows the data, not tasks times values."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    folder = f"{table_dir.rstrip('/')}/{storage.new_run_id(spark)}"
    sinks.write_parquet(df, folder, partition_by)
    storage.mark_complete(spark, folder)
    return folder


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a table folder, or None when there is none yet."""
    if buckets.layout(spark, table_dir):
        return buckets.read(spark, table_dir)
    folder = storage.latest_complete(spark, table_dir)
    return None if folder is None else spark.read.parquet(folder)


def incidents_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both extracts as one typed table (one row per input row), written as a new
    version of the ``incidents_typed`` table and read back from it.

    The table is partitioned by occurrence year, so analyses that later read it
    with a year condition skip whole folders at the scan (rows without a valid
    year land in the default partition and read back with a NULL year)."""
    root = (out_dir or storage.work_root(spark)).rstrip("/")
    folder = write_version(spark, typed(tables.read_incidents(spark, data_dir)),
                           f"{root}/incidents_typed", partition_by=("year",))
    return spark.read.schema(typed_schema(spark)).parquet(folder).select(*TYPED_COLUMNS)


def read_typed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of a typed incident table, in its column order."""
    folder = storage.latest_complete(spark, table_dir)
    if folder is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.schema(typed_schema(spark)).parquet(folder).select(*TYPED_COLUMNS)


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident rows with the array of validation problems each fails."""
    return tables.read_incidents(spark, data_dir).withColumn("problems", problems())


def incident_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split incidents into a quarantine (failing rows with all raw columns, one row
    per problem) and the clean typed table (rows with no problem), a new version
    of ``incidents_clean`` that :func:`read_typed` opens; returns (extract, dr_no, problem) from the quarantine."""
    root = (out_dir or storage.work_root(spark)).rstrip("/")
    run = storage.run_folder(spark, "incident_quarantine", root)
    flagged = flagged_rows(spark, data_dir)
    failing = flagged.where(F.size("problems") > 0).select(
        "extract", *INCIDENT_COLUMNS, F.explode("problems").alias("problem"))
    sinks.write_parquet(failing, f"{run}/quarantine")
    clean = typed(flagged.where(F.size("problems") == 0).drop("problems"))
    write_version(spark, clean, f"{root}/incidents_clean", partition_by=("year",))
    storage.mark_complete(spark, run)
    return spark.read.parquet(f"{run}/quarantine").select("extract", "dr_no", "problem")


def incident_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per extract and problem. One conditional count per rule in a
    single aggregation, then unpivoted; rules with no failing row give no row."""
    rules = problem_rules()
    counts = tables.read_incidents(spark, data_dir).groupBy("extract").agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    long = unpivot_counts(counts, ["extract"], list(rules), "problem", "failing_rows")
    return long.where(F.col("failing_rows") > 0)


# Order in which extracts are applied: a later extract replaces earlier versions.
EXTRACT_RANK = {label: i for i, label in enumerate(EXTRACTS)}
LATEST_COLUMNS = ("dr_no", "extract", "date_rptd", "date_occ", "area_name", "crm_cd",
                  "mocodes", "status", "status_desc")


def _ranked(df: DataFrame) -> DataFrame:
    rank = F.lit(None).cast("int")
    for label, i in EXTRACT_RANK.items():
        rank = F.when(F.col("extract") == label, F.lit(i)).otherwise(rank)
    return df.withColumn("extract_rank", rank)


def merge_extract(spark: SparkSession, table_dir: str, extract: DataFrame) -> str:
    """Upsert one labelled extract into the kept table keyed by ``dr_no``.

    Per report number the kept row is the greatest by (extract order, then all
    raw columns in table order as text, NULL lowest). Taking a maximum makes
    the merge idempotent and order-free: merging an extract twice, or rerunning
    after an interrupted merge, ends in the same table. The maximum is a
    partial aggregation, so repeated copies of a report collapse before the
    shuffle. Only the buckets that hold the extract's report numbers are
    rewritten. Returns the folder with those buckets.
    """
    stored = ["extract_rank", "extract", *INCIDENT_COLUMNS]
    order = ["extract_rank", *INCIDENT_COLUMNS, "extract"]

    def newest(rows: DataFrame) -> DataFrame:
        best = greatest_row_per_key(rows, "dr_no", order, name="r")
        return best.select(*[F.col("r")[c].alias(c) for c in stored])

    return buckets.merge(spark, table_dir, "dr_no", _ranked(extract).select(*stored), newest)


def incidents_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the early then the recent extract into a table keyed by report number
    and return its current rows. With ``out_dir`` the table is
    ``<out_dir>/incidents_latest`` and keeps what earlier runs merged; otherwise
    it is unique to this run."""
    table_dir = (f"{out_dir.rstrip('/')}/incidents_latest" if out_dir
                 else storage.run_folder(spark, "incidents_latest"))
    for label in EXTRACTS:
        merge_extract(spark, table_dir, tables.read_extract(spark, data_dir, label))
    return buckets.read(spark, table_dir).select(*LATEST_COLUMNS)


# DuckDB SQL over views named after the raw tables, stating what
# each quality job returns; the test suite compares the jobs with it.
_TIME_SQL = (f"CASE WHEN {duck.int_sql('time_occ')} BETWEEN 0 AND 2359 "
             f"AND {duck.int_sql('time_occ')} % 100 < 60 THEN {duck.int_sql('time_occ')} END")

INCIDENTS_TYPED_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT extract, dr_no, rptd AS date_rptd, occ AS date_occ, yr AS year, {_TIME_SQL} AS time_occ,
       area_name, crm_cd, crm_cd_desc, codes AS mo_codes, age AS vict_age, vict_sex, status,
       status_desc, lat_d AS lat, lon_d AS lon
FROM inc""")

_PROBLEMS = f"""probs AS (
  SELECT extract, dr_no, unnest(list_filter([
    CASE WHEN occ IS NULL THEN 'bad_date' END,
    CASE WHEN area_name IS NULL THEN 'no_area' END,
    CASE WHEN vict_age IS NOT NULL AND NOT regexp_full_match(vict_age, '{duck.INTEGER_REGEX}')
         THEN 'bad_age' END,
    CASE WHEN lat_d IS NULL OR lon_d IS NULL THEN 'bad_location' END,
    CASE WHEN status_desc IS NULL THEN 'no_status' END], lambda x: x IS NOT NULL)) AS problem
  FROM inc
)"""

INCIDENT_QUARANTINE_DUCKDB = duck.with_ctes(duck.INCIDENTS, _PROBLEMS, body="""
SELECT extract, dr_no, problem FROM probs""")

INCIDENT_VALIDATION_COUNTS_DUCKDB = duck.with_ctes(duck.INCIDENTS, _PROBLEMS, body="""
SELECT extract, problem, COUNT(*) AS failing_rows FROM probs GROUP BY 1, 2""")

INCIDENTS_LATEST_DUCKDB = duck.with_ctes(duck.RAW_INCIDENTS, body=f"""
SELECT {", ".join(LATEST_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dr_no
    ORDER BY extract DESC, {", ".join(c + " DESC NULLS LAST" for c in INCIDENT_COLUMNS)}) AS rn
  FROM raw
) WHERE rn = 1""")
