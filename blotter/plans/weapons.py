"""Gun and weapon incidents and their distance to the division's police station.

A weapon code is a dictionary code with some line whose lower-cased
description contains "gun" or "weapon" (as substrings, so "begun" counts). An
incident row is a weapon row when one of its MO tokens is a weapon code; the
test filters the row's token array against the size-checked code set inlined
as a hash set, so no explode or join is needed (an exact shuffle path takes
over for a code set beyond the inline bound).

The station-distance job keeps, per report number, the pair of (qualifying
row, own-division station) at least haversine distance, NULL distances last
and ties to the smaller station number. Candidates come from an equi-join on
the upper-cased division name with the broadcast station table; the per-report
winner is a partial ``min`` over a struct, which stays balanced when one
report or one division holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_m
from blotter.functions.rates import percent_half_up
from blotter.functions.text import upper_key
from blotter.operators.relational import (MAX_INLINE_ROWS, broadcast_if_small, conditional_counts,
                                          tag_matching_tokens)
from blotter.plans import duckdb_prelude as duck
from blotter.plans.codes import weapon_code_frame
from blotter.plans.stations import station_table
from blotter.sources import sinks, storage
from blotter.sources.incidents import incidents


def with_weapon_codes(df: DataFrame, spark: SparkSession, data_dir: str,
                      max_inline: int = MAX_INLINE_ROWS) -> DataFrame:
    """Add ``weapon_codes``: the distinct weapon codes among the row's MO tokens, sorted."""
    return tag_matching_tokens(df, "mo_codes", weapon_code_frame(spark, data_dir), "mo_code",
                               "weapon_codes", max_inline)


def weapon_share_by_area(spark: SparkSession, data_dir: str, max_inline: int = MAX_INLINE_ROWS) -> DataFrame:
    """Per area: incident rows, weapon rows and their share in percent (location plays no part)."""
    df = incidents(spark, data_dir).where(F.col("area_name").isNotNull()).select("area_name", "mo_codes")
    tagged = with_weapon_codes(df, spark, data_dir, max_inline)
    counts = conditional_counts(tagged, ["area_name"], F.size("weapon_codes") > 0,
                                "incidents", "weapon_incidents")
    return counts.withColumn("weapon_share", percent_half_up("weapon_incidents", "incidents"))


def qualifying_rows(spark: SparkSession, data_dir: str, max_inline: int = MAX_INLINE_ROWS) -> DataFrame:
    """Incident rows with a weapon code and a usable location (both coordinates
    parse and are non-zero), with ``weapon_codes`` found in the row."""
    df = incidents(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    df = df.select("dr_no", "year", "date_occ", "area_name", "lat", "lon", "mo_codes")
    return with_weapon_codes(df, spark, data_dir, max_inline).where(F.size("weapon_codes") > 0)


def weapon_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report number with a qualifying row: its distinct weapon codes (sorted)
    and the number of qualifying rows, repeats counted.

    Codes are exploded per row and gathered with ``collect_set``, whose partial
    sets are bounded by the weapon code set however many copies a report has;
    the first code of each row carries the row count."""
    rows = qualifying_rows(spark, data_dir).select(
        "dr_no", F.posexplode("weapon_codes").alias("pos", "code"))
    out = rows.groupBy("dr_no").agg(F.array_sort(F.collect_set("code")).alias("weapon_codes"),
                                    F.count_if(F.col("pos") == 0).alias("rows"))
    return out


def own_division_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying rows joined to the stations of their own division (upper-cased,
    untrimmed names), with the distance in metres; NULL when a station
    coordinate is missing."""
    rows = qualifying_rows(spark, data_dir).select(
        "dr_no", "year", "date_occ", "lat", "lon", upper_key("area_name").alias("division_key"))
    stations = broadcast_if_small(station_table(spark, data_dir).select(
        "division_key", "fid", "fid_num", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")))
    joined = rows.join(stations, "division_key")
    return joined.withColumn("d", haversine_m(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon")))


def nearest_own_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report number: the nearest station, NULL distances last, ties to
    the smaller station number; and the earliest valid occurrence date (so the
    smallest valid year) of all the report's rows at that distance, to whichever
    station."""
    c = own_division_candidates(spark, data_dir)
    near = [F.col("d").isNull().alias("d_missing"), F.col("d")]
    station = [F.col("fid_num").isNull().alias("fid_missing"), F.col("fid_num"), F.col("fid"), F.col("division_key")]
    date = [F.col("date_occ").isNull().alias("date_missing"), F.col("date_occ"), F.col("year")]
    best = c.groupBy("dr_no").agg(F.min(F.struct(*near, *station)).alias("b"), F.min(F.struct(*near, *date)).alias("t"))
    return best.select("dr_no", F.col("b")["fid"].alias("fid"),
                       F.col("b")["division_key"].alias("division"),
                       (F.col("b")["d"] / 1000).alias("distance_km"),
                       F.col("t")["year"].alias("year"), F.col("t")["date_occ"].alias("date_occ"))


def incident_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each weapon incident, the nearest own-division station and the km to it."""
    return nearest_own_station(spark, data_dir).select("dr_no", "fid", "division", "distance_km")


def weapon_distance_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division: weapon reports and their mean km to the nearest own-division station."""
    nearest = nearest_own_station(spark, data_dir)
    return nearest.groupBy("division").agg(
        F.count(F.lit(1)).alias("weapon_incidents"),
        F.avg("distance_km").alias("average_distance_km"))


def weapon_station_distance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per division: weapon incidents and their mean km to the nearest own-division
    station, most incidents first. Written as CSV with a header into a folder
    unique to the run, and returned."""
    run = storage.run_folder(spark, "weapon_station_distance", out_dir)
    result = sinks.materialize(weapon_distance_by_division(spark, data_dir), f"{run}/result")
    ordered = result.orderBy(F.desc("weapon_incidents"), "division")
    sinks.write_csv(ordered, f"{run}/report")
    return ordered


def weapon_incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence year and division: report numbers the distance job attributes
    to that division. Reports without a valid year are dropped."""
    nearest = nearest_own_station(spark, data_dir).where(F.col("year").isNotNull())
    return nearest.groupBy("year", "division").agg(F.count(F.lit(1)).alias("weapon_incidents"))


def weapon_incidents_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division and occurrence month: the weapon report numbers the distance
    job attributes to that division, dated by the row it chose. Reports
    without a valid date are dropped."""
    nearest = nearest_own_station(spark, data_dir).where(F.col("date_occ").isNotNull())
    return nearest.groupBy("division", F.trunc("date_occ", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("weapon_incidents"))


# DuckDB SQL over views named after the raw tables, stating what
# each weapon job returns; the test suite compares the jobs with it.
_QUALIFYING = f"""q AS (
  SELECT *, list_distinct(list_intersect(codes, (SELECT list(mo_code) FROM weapon))) AS wcodes
  FROM inc WHERE lat_d IS NOT NULL AND lon_d IS NOT NULL AND {duck.IS_WEAPON_ROW_SQL}
)"""
_CHOSEN = f"""cand AS (
  SELECT q.dr_no, q.yr, q.occ, st.fid, st.fid_num, st.division_key,
         {duck.haversine_sql('q.lat_d', 'q.lon_d', 'st.s_lat', 'st.s_lon')} AS d
  FROM q JOIN st ON upper(q.area_name) = st.division_key
),
chosen AS (
  SELECT * FROM (
    SELECT dr_no, fid, division_key, d, min(occ) OVER (PARTITION BY dr_no, d) AS occ,
           min(yr) OVER (PARTITION BY dr_no, d) AS yr,
           row_number() OVER (PARTITION BY dr_no ORDER BY d IS NULL, d, fid_num IS NULL, fid_num,
                              fid, division_key) AS rn
    FROM cand) WHERE rn = 1
)"""

WEAPON_SHARE_BY_AREA_DUCKDB = duck.with_ctes(duck.INCIDENTS, duck.DICTIONARY, body=f"""
SELECT area_name, incidents, weapon_incidents, {duck.rate_sql('weapon_incidents', 'incidents')} AS weapon_share
FROM (SELECT area_name, COUNT(*) AS incidents,
             COUNT(*) FILTER (WHERE {duck.IS_WEAPON_ROW_SQL}) AS weapon_incidents
      FROM inc WHERE area_name IS NOT NULL GROUP BY area_name)""")

WEAPON_INCIDENTS_DUCKDB = duck.with_ctes(duck.INCIDENTS, duck.DICTIONARY, _QUALIFYING, body="""
SELECT dr_no, list_sort(list_distinct(flatten(list(wcodes)))) AS weapon_codes, COUNT(*) AS rows
FROM q GROUP BY dr_no""")

INCIDENT_STATION_DISTANCE_DUCKDB = duck.with_ctes(
    duck.INCIDENTS, duck.DICTIONARY, duck.STATIONS, _QUALIFYING, _CHOSEN, body="""
SELECT dr_no, fid, division_key AS division, d / 1000 AS distance_km FROM chosen""")

WEAPON_STATION_DISTANCE_DUCKDB = duck.with_ctes(
    duck.INCIDENTS, duck.DICTIONARY, duck.STATIONS, _QUALIFYING, _CHOSEN, body="""
SELECT division_key AS division, COUNT(*) AS weapon_incidents, avg(d / 1000) AS average_distance_km
FROM chosen GROUP BY division_key""")

WEAPON_INCIDENTS_BY_YEAR_DUCKDB = duck.with_ctes(
    duck.INCIDENTS, duck.DICTIONARY, duck.STATIONS, _QUALIFYING, _CHOSEN, body="""
SELECT yr AS year, division_key AS division, COUNT(*) AS weapon_incidents
FROM chosen WHERE yr IS NOT NULL GROUP BY 1, 2""")

WEAPON_INCIDENTS_MONTHLY_DUCKDB = duck.with_ctes(
    duck.INCIDENTS, duck.DICTIONARY, duck.STATIONS, _QUALIFYING, _CHOSEN, body="""
SELECT division_key AS division, CAST(date_trunc('month', occ) AS DATE) AS month, COUNT(*) AS weapon_incidents
FROM chosen WHERE occ IS NOT NULL GROUP BY 1, 2""")
