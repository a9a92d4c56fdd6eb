"""Incident activity over time and per area, and repeated report numbers.

All of these are single aggregations over the typed incidents (partial
aggregation before the shuffle), with a window only over already aggregated
rows for the top-N report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parse import coordinate, us_date
from blotter.functions.rates import percent_half_up
from blotter.functions.text import upper_key
from blotter.operators.relational import broadcast_if_small, top_n_per_group
from blotter.plans import duckdb_prelude as duck
from blotter.sources import sinks, storage, tables
from blotter.sources.incidents import incidents
from blotter.sources.tables import EXTRACTS, INCIDENT_COLUMNS

EARLY, RECENT = list(EXTRACTS)


def monthly_incidents_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per area and occurrence month (the month's first day)."""
    df = incidents(spark, data_dir).where(F.col("date_occ").isNotNull() & F.col("area_name").isNotNull())
    return (df.groupBy("area_name", F.trunc("date_occ", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def report_delay_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, days from occurrence to report: row count, mean and maximum."""
    df = incidents(spark, data_dir).where(
        F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull() & F.col("area_name").isNotNull())
    delay = F.datediff("date_rptd", "date_occ")
    return df.groupBy("area_name").agg(F.count(F.lit(1)).alias("reports"),
                                       F.avg(delay).alias("mean_delay_days"),
                                       F.max(delay).cast("int").alias("max_delay_days"))


def late_reports_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence year, the rows reported in a later calendar year and their share."""
    df = incidents(spark, data_dir).where(F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull())
    counts = df.groupBy("year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.year("date_rptd") > F.col("year")).alias("late_incidents"))
    return counts.withColumn("late_share", percent_half_up("late_incidents", "incidents"))


def top_crime_codes_per_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` crime codes with the most incident rows in each area (ties by code)."""
    df = incidents(spark, data_dir).where(F.col("area_name").isNotNull() & F.col("crm_cd").isNotNull())
    counts = df.groupBy("area_name", "crm_cd").agg(F.count(F.lit(1)).alias("incidents"))
    ranked = top_n_per_group(counts, ["area_name"], [F.desc("incidents"), F.asc("crm_cd")], n)
    return ranked.select("area_name", F.col("rank").cast("int").alias("rank"), "crm_cd", "incidents")


def weekly_area_alerts(spark: SparkSession, data_dir: str, weeks: int = 52, deviations: int = 3) -> DataFrame:
    """Weeks (by their Monday) in which a division's reports exceed the mean of the
    ``weeks`` weeks before by more than ``deviations`` standard deviations.

    Weeks without reports count as 0; they add nothing to the sums and can't give
    an alert, so they need no rows. The test is done in whole numbers.
    """
    dated = incidents(spark, data_dir).where(F.col("area_name").isNotNull() & F.col("date_occ").isNotNull())
    dated = dated.select("dr_no", upper_key("area_name").alias("division"),
                         F.trunc("date_occ", "week").alias("week"))
    first = dated.agg(F.min("week")).first()[0]
    counts = dated.groupBy("division", "week").agg(F.count_distinct("dr_no").alias("reports"))
    before = (Window.partitionBy("division").orderBy(F.datediff("week", F.lit("1970-01-05").cast("date")))
              .rangeBetween(-7 * weeks, -1))
    exact = F.col("reports").cast("decimal(18,0)")
    total, squares = (F.coalesce(F.sum(v).over(before), F.lit(0)).cast("decimal(38,0)") for v in (exact, exact * exact))
    above = exact * weeks - F.col("total")
    return (counts.withColumns({"total": total, "squares": squares})
            .where(F.datediff("week", F.lit(first).cast("date")) >= 7 * weeks)
            .where((above > 0) & (above * above > deviations ** 2 * (weeks * F.col("squares")
                                                                     - F.col("total") * F.col("total"))))
            .select("division", "week", "reports", (F.col("total").cast("double") / weeks).alias("expected")))


def crime_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence year and map cell of 0.01 degrees, the distinct reports and how far
    those in and around the cell exceed the year's level (Getis-Ord Gi*).

    A year's map is the smallest rectangle of cells with all its reports. Cells
    without reports only enter through counts, so they need no rows. The score is
    NULL where a year has one cell, or the same number of reports in all cells.
    """
    # All digits count: 0.29 degrees is in cell 29, though 100 * 0.29 is less than 29 as a double.
    cell = {f"cell_{c}": F.floor(F.trim(c).try_cast("decimal(38,30)") * 100).try_cast("int") for c in ("lat", "lon")}
    rows = tables.read_incidents(spark, data_dir).where(coordinate("lat").isNotNull() & coordinate("lon").isNotNull())
    rows = rows.select("dr_no", F.year(us_date("date_occ")).alias("year"), *(v.alias(k) for k, v in cell.items()))
    key = ["year", "cell_lat", "cell_lon"]
    cells = rows.dropna(subset=key).groupBy(key).agg(F.count_distinct("dr_no").alias("reports"))
    cells = sinks.materialize(cells, storage.run_folder(spark, "hot_spot_cells"))

    steps = F.array(*(F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a in (-1, 0, 1) for b in (-1, 0, 1)))
    here = (F.col("step.lat") == 0) & (F.col("step.lon") == 0)
    around = (cells.withColumn("step", F.explode(steps))
              .groupBy("year", (F.col("cell_lat") + F.col("step.lat")).alias("cell_lat"),
                       (F.col("cell_lon") + F.col("step.lon")).alias("cell_lon"))
              .agg(F.sum("reports").cast("double").alias("t"), F.max(F.when(here, F.col("reports"))).alias("reports"))
              .where(F.col("reports").isNotNull()))
    count = F.col("reports").cast("double")
    years = cells.groupBy("year").agg(
        *(f(c).cast("double").alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("cell_lat", "cell_lon")),
        F.sum(count).alias("total"), F.sum(count * count).alias("squares"), F.count("*").alias("used"),
        (F.min("reports") == F.max("reports")).alias("same"))

    def side(c: str) -> tuple[Column, Column]:
        """Cells of the map, and of the block around a cell, in one direction."""
        low, high = F.col(f"min_{c}"), F.col(f"max_{c}")
        return high - low + 1, F.least(F.col(c) + 1, high) - F.greatest(F.col(c) - 1, low) + 1

    (high, block_high), (wide, block_wide) = side("cell_lat"), side("cell_lon")
    scored = around.join(years, "year").withColumns({"n": high * wide, "k": block_high * block_wide})
    level = (F.col("n") == F.col("k")) | (F.col("same") & (F.col("used") == F.col("n")))
    spread = F.sqrt(F.col("n") * F.col("squares") - F.col("total") * F.col("total"))
    z = (F.col("n") * F.col("t") - F.col("k") * F.col("total")) / (
        spread * F.sqrt(F.col("k") * (F.col("n") - F.col("k")) / (F.col("n") - 1)))
    return scored.select(*key, "reports", F.when(~level, F.round(z, 4)).alias("z_score"))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers with two or more rows across both extracts: rows, distinct
    versions (rows compared on every column, NULLs equal) and extracts spanned.

    Only the report number is shuffled to find repeated keys, which are
    written once to the work folder. Full rows are then semi-joined to those
    keys, broadcast when the key set is proven small (so only repeated rows
    are shuffled), and the wide per-version aggregation runs on them alone.
    """
    raw = tables.read_incidents(spark, data_dir)
    repeated = raw.groupBy("dr_no").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    keys = sinks.materialize(repeated.select("dr_no"), f"{storage.run_folder(spark, 'duplicate_reports')}/keys")
    dups = raw.join(broadcast_if_small(keys), "dr_no", "left_semi")
    versions = dups.groupBy("dr_no", F.struct(*INCIDENT_COLUMNS).alias("v")).agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("extract") == EARLY).alias("early"),
        F.bool_or(F.col("extract") == RECENT).alias("recent"))
    return versions.groupBy("dr_no").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        (F.bool_or("early").cast("int") + F.bool_or("recent").cast("int")).alias("extracts"))


def extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers present in both extracts, their row counts in each, and whether
    the set of status values (NULL counted as a value) differs between them."""
    raw = tables.read_incidents(spark, data_dir).select("dr_no", "extract", "status")
    status = F.struct(F.col("status").alias("s"))
    per = raw.groupBy("dr_no").agg(
        F.count_if(F.col("extract") == EARLY).alias("early_rows"),
        F.count_if(F.col("extract") == RECENT).alias("recent_rows"),
        F.array_sort(F.collect_set(F.when(F.col("extract") == EARLY, status))).alias("early_set"),
        F.array_sort(F.collect_set(F.when(F.col("extract") == RECENT, status))).alias("recent_set"))
    both = per.where((F.col("early_rows") > 0) & (F.col("recent_rows") > 0))
    return both.select("dr_no", "early_rows", "recent_rows",
                       (F.col("early_set") != F.col("recent_set")).alias("status_changed"))


# DuckDB SQL over views named after the raw tables, stating what
# each activity job returns; the test suite compares the jobs with it.
MONTHLY_INCIDENTS_PER_AREA_DUCKDB = duck.with_ctes(duck.INCIDENTS, body="""
SELECT area_name, CAST(date_trunc('month', occ) AS DATE) AS month, COUNT(*) AS incidents
FROM inc WHERE occ IS NOT NULL AND area_name IS NOT NULL GROUP BY 1, 2""")

REPORT_DELAY_BY_AREA_DUCKDB = duck.with_ctes(duck.INCIDENTS, body="""
SELECT area_name, COUNT(*) AS reports, avg(date_diff('day', occ, rptd)) AS mean_delay_days,
       CAST(max(date_diff('day', occ, rptd)) AS INTEGER) AS max_delay_days
FROM inc WHERE occ IS NOT NULL AND rptd IS NOT NULL AND area_name IS NOT NULL GROUP BY area_name""")

LATE_REPORTS_BY_YEAR_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT year, incidents, late_incidents, {duck.rate_sql('late_incidents', 'incidents')} AS late_share
FROM (SELECT yr AS year, COUNT(*) AS incidents, COUNT(*) FILTER (WHERE year(rptd) > yr) AS late_incidents
      FROM inc WHERE occ IS NOT NULL AND rptd IS NOT NULL GROUP BY yr)""")

TOP_CRIME_CODES_PER_AREA_DUCKDB = duck.with_ctes(duck.RAW_INCIDENTS, body="""
SELECT area_name, CAST(rank AS INTEGER) AS rank, crm_cd, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY incidents DESC, crm_cd ASC) AS rank
  FROM (SELECT area_name, crm_cd, COUNT(*) AS incidents FROM raw
        WHERE area_name IS NOT NULL AND crm_cd IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 3""")

_ALL_COLUMNS = ", ".join(INCIDENT_COLUMNS)

DUPLICATE_REPORTS_DUCKDB = duck.with_ctes(duck.RAW_INCIDENTS, body=f"""
SELECT dr_no, SUM(n) AS rows, COUNT(*) AS versions,
       CAST(bool_or(e) AS INTEGER) + CAST(bool_or(r) AS INTEGER) AS extracts
FROM (SELECT {_ALL_COLUMNS}, COUNT(*) AS n, bool_or(extract = '2010_2019') AS e,
             bool_or(extract = '2020_present') AS r
      FROM raw GROUP BY {_ALL_COLUMNS})
GROUP BY dr_no HAVING SUM(n) >= 2""")

EXTRACT_OVERLAP_DUCKDB = duck.with_ctes(duck.RAW_INCIDENTS, body="""
SELECT c.dr_no, c.early_rows, c.recent_rows, s.changed AS status_changed
FROM (SELECT dr_no, COUNT(*) FILTER (WHERE extract = '2010_2019') AS early_rows,
             COUNT(*) FILTER (WHERE extract = '2020_present') AS recent_rows
      FROM raw GROUP BY dr_no) c
JOIN (SELECT dr_no, bool_or(e <> r) AS changed
      FROM (SELECT dr_no, status, bool_or(extract = '2010_2019') AS e,
                   bool_or(extract = '2020_present') AS r
            FROM raw GROUP BY dr_no, status)
      GROUP BY dr_no) s ON c.dr_no = s.dr_no
WHERE c.early_rows > 0 AND c.recent_rows > 0""")
