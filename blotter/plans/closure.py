"""Case-closure rates: per year and area, per area, per crime code, and top three per year.

A case is closed when its status text is exactly one of the four arrest or
"other" outcomes; any other status, NULL included, counts only in the total.
Counting is one aggregation with a conditional count (partial aggregation
before the shuffle), and the rate is rounded half up in exact integer
arithmetic. Ranking runs on the aggregated (year, area) rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.rates import percent_half_up, ratio_percent
from blotter.plans import duckdb_prelude as duck
from blotter.operators.relational import conditional_counts, top_n_per_group
from blotter.sources import sinks, storage, tables
from blotter.sources.incidents import incidents

# Status texts that mark a case as closed, matched exactly (case and spaces count).
CLOSED_STATUSES = ("Juv Arrest", "Juv Other", "Adult Arrest", "Adult Other")


def is_closed(status_desc: str = "status_desc"):
    """True when the status text is exactly one of the closed outcomes (NULL is not closed)."""
    return F.col(status_desc).isin(list(CLOSED_STATUSES))


def closure_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """``total_cases``, ``closed_cases`` and the 2-decimal ``close_rate`` per key."""
    counts = conditional_counts(df, keys, is_closed(), "total_cases", "closed_cases")
    return counts.withColumn("close_rate", percent_half_up("closed_cases", "total_cases"))


def dated_area_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows with a real occurrence year and a non-null area name."""
    return (incidents(spark, data_dir)
            .where(F.col("area_name").isNotNull() & F.col("year").isNotNull())
            .select("year", "area_name", "status_desc"))


def closure_by_year_area(df: DataFrame) -> DataFrame:
    """Closure counts and rate per (year, area) of rows that carry both."""
    return closure_counts(df, ["year", "area_name"]).select(
        "year", "area_name", "total_cases", "closed_cases", "close_rate")


def closure_rate_by_year_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure counts and rate for every (occurrence year, area)."""
    return closure_by_year_area(dated_area_incidents(spark, data_dir))


def closure_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure counts and rate per area over all incidents; dates play no part."""
    df = incidents(spark, data_dir).where(F.col("area_name").isNotNull())
    return closure_counts(df, ["area_name"]).select(
        "area_name", "total_cases", "closed_cases", "close_rate")


def closure_rate_by_crime_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure counts and rate per crime code; a NULL code is its own group."""
    return closure_counts(incidents(spark, data_dir), ["crm_cd"]).select(
        "crm_cd", "total_cases", "closed_cases", "close_rate")


def closure_rate_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and occurrence year: closure counts and rate, the area's rate in the
    previous calendar year (NULL when it had no dated incidents then), and the
    change in percentage points. The window runs over the aggregated
    (area, year) rows only."""
    summary = closure_rate_by_year_area(spark, data_dir)
    w = Window.partitionBy("area_name").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("close_rate").over(w))
    trend = summary.withColumn("previous_rate", prev)
    return trend.withColumn("rate_change", F.round(F.col("close_rate") - F.col("previous_rate"), 2))


def closure_forecast(spark: SparkSession, data_dir: str, prior_rows: int = 100) -> DataFrame:
    """For each report of the later extract, how likely it is to be closed.

    Learned from the earlier extract as closed shares, from coarse to fine: all
    rows, rows of the crime code, rows of the code in the division. A finer share
    counts as if ``prior_rows`` more rows had the coarser one, so that few rows
    change little. Where a report has several rows, the lowest value counts.
    """
    early, late = tables.EXTRACTS
    # The extracts write division 8 as '8' and '08'.
    division = F.coalesce(F.ltrim(F.lit("0"), F.trim("area")), F.lit(""))
    code = F.coalesce("crm_cd", F.lit(""))
    rows = tables.read_incidents(spark, data_dir).select(
        "extract", "dr_no", code.alias("code"), division.alias("division"),
        F.coalesce(is_closed(), F.lit(False)).cast("long").alias("closed"))
    fine = (rows.where(F.col("extract") == early).groupBy("code", "division")
            .agg(F.sum("closed").alias("closed"), F.count("*").alias("rows")))
    fine = sinks.materialize(fine, storage.run_folder(spark, "closure_shares"))
    closed, total = fine.agg(F.coalesce(F.sum("closed"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    overall = (closed + 1) / (total + 2)

    def share(coarser: Column) -> Column:
        return (F.sum("closed") + prior_rows * coarser) / (F.sum("rows") + prior_rows)

    of_code = fine.groupBy("code").agg(share(F.lit(overall)).alias("of_code"))
    of_both = (fine.join(of_code, "code").groupBy("code", "division", "of_code")
               .agg(share(F.col("of_code")).alias("of_both")).drop("of_code"))
    return (rows.where(F.col("extract") == late).select("dr_no", "code", "division").distinct()
            .join(of_code, "code", "left").join(of_both, ["code", "division"], "left")
            .groupBy("dr_no").agg(F.min(F.coalesce("of_both", "of_code", F.lit(overall))).alias("closure_probability")))


def top_closure(summary: DataFrame, n: int = 3, drop_zero: bool = False,
                rank_on_rounded: bool = True) -> DataFrame:
    """Top ``n`` areas per year of a (year, area) closure summary.

    Ranked by the rounded close rate (or, with ``rank_on_rounded=False``, by the
    exact ratio), ties broken by the exact ratio and then the area name so reruns
    pick the same rows. Areas with no closed case stay unless ``drop_zero``."""
    if drop_zero:
        summary = summary.where(F.col("closed_cases") > 0)
    exact = (F.col("closed_cases") / F.col("total_cases")).desc()
    order = ([F.col("close_rate").desc()] if rank_on_rounded else []) + [exact, F.col("area_name").asc()]
    ranked = top_n_per_group(summary, ["year"], order, n)
    return ranked.select("year", "area_name", "total_cases", "closed_cases", "close_rate",
                         F.col("rank").cast("int").alias("rank"))


def closure_top_n(spark: SparkSession, data_dir: str, n: int = 3, drop_zero: bool = False,
                  rank_on_rounded: bool = True) -> DataFrame:
    """Top ``n`` areas per occurrence year by closure rate (see :func:`top_closure`)."""
    summary = closure_by_year_area(dated_area_incidents(spark, data_dir))
    return top_closure(summary, n, drop_zero, rank_on_rounded)


def closure_top3(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship report: per occurrence year the three areas with the highest
    closure rate. The rows are appended as CSV with a header to a folder unique
    to the run, and returned."""
    run = storage.run_folder(spark, "closure_top3", out_dir)
    result = sinks.materialize(closure_top_n(spark, data_dir), f"{run}/result")
    sinks.append_csv(result.orderBy("year", "rank"), f"{run}/report")
    return result


def closure_top3_exact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per year the three areas with the highest unrounded closed share; areas with
    nothing closed are left out. Written as one text file, one tuple per line,
    ordered by year and rank, into a folder unique to the run."""
    top = closure_top_n(spark, data_dir, 3, drop_zero=True, rank_on_rounded=False)
    ranked = top.select("year", "rank", "area_name",
                        ratio_percent("closed_cases", "total_cases").alias("percent"))
    run = storage.run_folder(spark, "closure_top3_exact", out_dir)
    result = sinks.materialize(ranked, f"{run}/result")
    line = sinks.tuple_line(F.col("year").cast("string"), F.col("rank").cast("string"),
                            sinks.quoted(F.col("area_name")), F.col("percent").cast("string"))
    sinks.write_single_text(result, line, [F.col("year"), F.col("rank")], f"{run}/report")
    return result


# The closure top three as SQL over named temporary views: a per-(year, area)
# summary, then a ranking over it.
CLOSURE_SUMMARY_SQL = """
SELECT year, area_name,
       COUNT(*) AS total_cases,
       COUNT_IF(status_desc IN ('Juv Arrest', 'Juv Other', 'Adult Arrest', 'Adult Other')) AS closed_cases
FROM {incidents}
WHERE area_name IS NOT NULL AND year IS NOT NULL
GROUP BY year, area_name
"""

CLOSURE_RANKING_SQL = """
SELECT year, area_name, total_cases, closed_cases, close_rate, CAST(rank AS INT) AS rank
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year
                               ORDER BY close_rate DESC, closed_cases / total_cases DESC,
                                        area_name ASC) AS rank
  FROM (
    SELECT *, CAST(((closed_cases * 20000 + total_cases)
                    - pmod(closed_cases * 20000 + total_cases, 2 * total_cases))
                   DIV (2 * total_cases) AS DOUBLE) / 100 AS close_rate
    FROM {summary}
  )
)
WHERE rank <= 3
"""


def closure_top3_sql(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The closure top three written as SQL text over named temporary views; same
    rows as :func:`closure_top3`. Appends CSV with a header to a run-unique folder."""
    run = storage.new_run_id(spark).replace("-", "_")
    incidents_view, summary_view = f"closure_incidents_{run}", f"closure_summary_{run}"
    dated_area_incidents(spark, data_dir).createOrReplaceTempView(incidents_view)
    spark.sql(CLOSURE_SUMMARY_SQL.format(incidents=incidents_view)).createOrReplaceTempView(summary_view)
    ranked = spark.sql(CLOSURE_RANKING_SQL.format(summary=summary_view))
    run = storage.run_folder(spark, "closure_top3_sql", out_dir)
    result = sinks.materialize(ranked, f"{run}/result")
    spark.catalog.dropTempView(summary_view)
    spark.catalog.dropTempView(incidents_view)
    sinks.append_csv(result.orderBy("year", "rank"), f"{run}/report")
    return result


# DuckDB SQL over views named after the raw tables, stating what
# each closure job returns; the test suite compares the jobs with it.
_SUMMARY = f"""summary AS (
  SELECT yr AS year, area_name, COUNT(*) AS total_cases,
         COUNT(*) FILTER (WHERE {duck.CLOSED_SQL}) AS closed_cases
  FROM inc WHERE area_name IS NOT NULL AND yr IS NOT NULL
  GROUP BY yr, area_name
)"""

CLOSURE_RATE_BY_YEAR_AREA_DUCKDB = duck.with_ctes(duck.INCIDENTS, _SUMMARY, body=f"""
SELECT year, area_name, total_cases, closed_cases,
       {duck.rate_sql('closed_cases', 'total_cases')} AS close_rate
FROM summary""")

CLOSURE_RATE_TREND_BY_AREA_DUCKDB = duck.with_ctes(duck.INCIDENTS, _SUMMARY, body=f"""
SELECT year, area_name, total_cases, closed_cases, close_rate, previous_rate,
       round(close_rate - previous_rate, 2) AS rate_change
FROM (
  SELECT *, CASE WHEN lag(year) OVER w = year - 1 THEN lag(close_rate) OVER w END AS previous_rate
  FROM (SELECT *, {duck.rate_sql('closed_cases', 'total_cases')} AS close_rate FROM summary)
  WINDOW w AS (PARTITION BY area_name ORDER BY year)
)""")

CLOSURE_RATE_BY_AREA_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT area_name, total_cases, closed_cases, {duck.rate_sql('closed_cases', 'total_cases')} AS close_rate
FROM (SELECT area_name, COUNT(*) AS total_cases, COUNT(*) FILTER (WHERE {duck.CLOSED_SQL}) AS closed_cases
      FROM inc WHERE area_name IS NOT NULL GROUP BY area_name)""")

CLOSURE_RATE_BY_CRIME_CODE_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT crm_cd, total_cases, closed_cases, {duck.rate_sql('closed_cases', 'total_cases')} AS close_rate
FROM (SELECT crm_cd, COUNT(*) AS total_cases, COUNT(*) FILTER (WHERE {duck.CLOSED_SQL}) AS closed_cases
      FROM inc GROUP BY crm_cd)""")

CLOSURE_TOP3_DUCKDB = duck.with_ctes(duck.INCIDENTS, _SUMMARY, body=f"""
SELECT year, area_name, total_cases, closed_cases, close_rate, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY close_rate DESC,
                               closed_cases / total_cases DESC, area_name ASC) AS rank
  FROM (SELECT *, {duck.rate_sql('closed_cases', 'total_cases')} AS close_rate FROM summary)
) WHERE rank <= 3""")

CLOSURE_TOP3_EXACT_DUCKDB = duck.with_ctes(duck.INCIDENTS, _SUMMARY, body="""
SELECT year, CAST(rank AS INTEGER) AS rank, area_name,
       CAST(closed_cases AS DOUBLE) / total_cases * 100 AS percent
FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY closed_cases / total_cases DESC,
                               area_name ASC) AS rank
  FROM summary WHERE closed_cases > 0
) WHERE rank <= 3""")
