"""What happened before, after and at the same time: repeats, bursts, open reports, delays.

Each job first brings its rows down to one for each day or distinct delay of a
place. Windows then run over calendars, whose length doesn't grow with the data,
so that a division or an address with very many reports needs no large task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parse import us_date
from blotter.functions.text import upper_key
from blotter.operators.relational import top_n_per_group
from blotter.plans import duckdb_prelude as duck
from blotter.sources import tables
from blotter.sources.incidents import incidents

#: Reports of a burst follow each other within so many seconds.
BURST_GAP = 6 * 3600


def address(location: Column) -> Column:
    """A street address in upper case, without outer or doubled spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(location), " +", " ")), F.lit(""))


def earlier_reports(rows: DataFrame) -> DataFrame:
    """``rows`` (dr_no, address, date_occ; all distinct) with the latest earlier report at the address.

    previous_dr_no has another number and an earlier date than the row; among
    several of the latest date it is the smallest. An as-of join without pairs: each
    day at an address is reduced to its two smallest numbers, and a day knows the day
    before, and the last day before that with any other number, in case all reports
    since then have the number that asks.
    """
    place = ["address", "date_occ"]
    days = (top_n_per_group(rows, place, [F.col("dr_no")], 2).groupBy(*place)
            .agg(F.min("dr_no").alias("one"), F.nullif(F.max("dr_no"), F.min("dr_no")).alias("two")))
    order = Window.partitionBy("address").orderBy("date_occ")
    day = F.struct("date_occ", "one", "two")
    goes_on = F.col("two").isNull() & F.col("last.two").isNull() & (F.col("one") == F.col("last.one"))
    days = (days.withColumn("last", F.lag(day).over(order))
            .withColumn("other", F.last(F.when(~F.coalesce(goes_on, F.lit(False)), F.col("last")), ignorenulls=True).over(order))
            .withColumn("before_last", F.lag("other").over(order)).select(*place, "last", "before_last"))

    def of(past: str) -> Column:
        number = F.when(F.col(f"{past}.one") != F.col("dr_no"), F.col(f"{past}.one")).otherwise(F.col(f"{past}.two"))
        return F.when(number.isNotNull(), F.struct(F.col(f"{past}.date_occ").alias("day"), number.alias("dr_no")))

    return (rows.join(days, place).withColumn("found", F.coalesce(of("last"), of("before_last")))
            .select("dr_no", *place, F.col("found.dr_no").alias("previous_dr_no"),
                    F.datediff("date_occ", "found.day").alias("days_since")))


def repeat_victimisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report, the latest earlier report at the same address and the days between them."""
    rows = tables.read_incidents(spark, data_dir).select(
        "dr_no", address(F.col("location")).alias("address"), us_date("date_occ").alias("date_occ"))
    return earlier_reports(rows.dropna().distinct())


def bursts(rows: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Runs of ``rows`` (division, moment, dr_no) with no gap above ``gap`` seconds, and their distinct reports."""
    # Sessions that only touch stay apart, so a gap of exactly ``gap`` needs a little more.
    found = (rows.groupBy("division", F.session_window("moment", f"{gap * 1000 + 1} milliseconds"))
             .agg(F.min("moment").alias("started"), F.max("moment").alias("ended"))
             .select("division", "started", "ended",
                     F.explode(F.sequence(F.to_date("started"), F.to_date("ended"))).alias("day")))
    # A day has few bursts, so each report is compared with those of its day.
    return (rows.withColumn("day", F.to_date("moment")).join(found, ["division", "day"])
            .where(F.col("moment").between(F.col("started"), F.col("ended")))
            .groupBy("division", "started", "ended").agg(F.count_distinct("dr_no").alias("reports")))


def incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of activity: runs of reports in a division with at most six hours between occurrences."""
    clock = F.make_dt_interval(F.lit(0), F.expr("time_occ div 100").cast("int"), F.col("time_occ") % 100)
    rows = incidents(spark, data_dir).select(
        upper_key("area_name").alias("division"), (F.col("date_occ").cast("timestamp_ntz") + clock).alias("moment"), "dr_no")
    return bursts(rows.where("division is not null and moment is not null"))


def open_by_day(rows: DataFrame) -> DataFrame:
    """Distinct reports that are open, per division and day, from ``rows`` (division, dr_no, opened, closed).

    A report is open from the day ``opened`` to the day before ``closed``. Each row
    adds the days that earlier ones of its report don't cover; openings and closings
    are added up by day, and their running total is the number of open reports.
    """
    earlier = (Window.partitionBy("division", "dr_no").orderBy("opened", "closed")
               .rowsBetween(Window.unboundedPreceding, -1))
    new = (rows.where("closed > opened").distinct().withColumn("opened", F.greatest("opened", F.max("closed").over(earlier)))
           .where("closed > opened"))
    change = F.explode(F.array(F.struct(F.col("opened").alias("day"), F.lit(1).alias("by")),
                               F.struct(F.col("closed").alias("day"), F.lit(-1).alias("by")))).alias("change")
    days = new.select("division", change).groupBy("division", "change.day").agg(F.sum("change.by").alias("by"))
    order = Window.partitionBy("division").orderBy("day")
    return (days.withColumns({"unreported": F.sum("by").over(order), "until": F.lead("day").over(order)})
            .where("unreported > 0")
            .select("division", F.explode(F.sequence(F.col("day"), F.date_sub("until", 1))).alias("day"), "unreported"))


def open_reports_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many incidents had occurred but were not yet reported, per division and day."""
    rows = incidents(spark, data_dir).select(upper_key("area_name").alias("division"), "dr_no",
                                             F.col("date_occ").alias("opened"), F.col("date_rptd").alias("closed"))
    return open_by_day(rows.where("division is not null"))


def exact_quantiles(rows: DataFrame, by: str, value: str, shares: dict[str, tuple[int, int]], total: str) -> DataFrame:
    """Per ``by``, the rows and the smallest value that a share (part, of) of them doesn't exceed, for each name.

    Equal values are counted first, so only distinct ones are put in order.
    """
    counts = rows.groupBy(by, value).agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(by).orderBy(value))
    ordered = counts.withColumns({"so_far": so_far, total: F.sum("n").over(Window.partitionBy(by))})
    reached = lambda part, of: F.min(F.when(F.col("so_far") * of >= F.col(total) * part, F.col(value)))
    return ordered.groupBy(by, total).agg(*(reached(*share).alias(name) for name, share in shares.items()))


def report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of the days between occurrence and report, per area."""
    delay = F.datediff("date_rptd", "date_occ")
    rows = incidents(spark, data_dir).select("area_name", delay.alias("delay")).dropna()
    return exact_quantiles(rows, "area_name", "delay", {"median_days": (1, 2), "p90_days": (9, 10)}, "reports")


# DuckDB SQL over views named after the raw tables, stating what each job returns by
# comparing rows, events or days with each other; the test suite compares the jobs with it.
REPEAT_VICTIMISATION_DUCKDB = duck.with_ctes(duck.INCIDENTS, """r AS (
  SELECT DISTINCT dr_no, regexp_replace(trim(upper(location)), ' +', ' ', 'g') AS address, occ FROM inc
  WHERE occ IS NOT NULL AND trim(location) <> ''
)""", body="""
SELECT dr_no, address, occ, previous, CAST(occ - earlier AS INTEGER) FROM (
  SELECT r.*, p.dr_no AS previous, p.occ AS earlier,
         row_number() OVER (PARTITION BY r.dr_no, r.address, r.occ ORDER BY p.occ DESC NULLS LAST, p.dr_no) AS nth
  FROM r LEFT JOIN r p ON p.address = r.address AND p.dr_no <> r.dr_no AND p.occ < r.occ)
WHERE nth = 1""")

INCIDENT_BURSTS_DUCKDB = duck.with_ctes(duck.INCIDENTS, f"""timed AS (
  SELECT upper(area_name) AS division, dr_no,
         CAST(occ AS TIMESTAMP) + to_minutes(({duck.int_sql('time_occ')}) // 100 * 60 + ({duck.int_sql('time_occ')}) % 100) AS moment
  FROM inc WHERE area_name IS NOT NULL AND occ IS NOT NULL
    AND {duck.int_sql('time_occ')} BETWEEN 0 AND 2359 AND ({duck.int_sql('time_occ')}) % 100 < 60
),
marked AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER w <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS starts
  FROM timed WINDOW w AS (PARTITION BY division ORDER BY moment)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY division ORDER BY moment) AS burst FROM marked)""", body="""
SELECT division, min(moment), max(moment), count(DISTINCT dr_no) FROM numbered GROUP BY division, burst""")

OPEN_REPORTS_BY_DAY_DUCKDB = duck.with_ctes(duck.INCIDENTS, body="""
SELECT division, day, count(DISTINCT dr_no) FROM (
  SELECT upper(area_name) AS division, dr_no, CAST(unnest(generate_series(occ, rptd - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM inc WHERE area_name IS NOT NULL AND occ < rptd)
GROUP BY division, day""")

REPORT_DELAY_QUANTILES_DUCKDB = duck.with_ctes(duck.INCIDENTS, body="""
SELECT area_name, count(*), CAST(quantile_disc(rptd - occ, 0.5) AS INTEGER), CAST(quantile_disc(rptd - occ, 0.9) AS INTEGER)
FROM inc WHERE area_name IS NOT NULL AND occ IS NOT NULL AND rptd IS NOT NULL GROUP BY area_name""")
