"""Late files, ties, long numbers and kept tables, on small tables worked out by hand."""

import os
import shutil

import pytest

from blotter.functions.rates import percent_half_up
from blotter.plans import income, quality, victims, weapons
from blotter.sources import ingest, tables
from blotter.streaming import jobs
from small_tables import incident, population, station, write_tables

MONTH = 30 * 24 * 3600


def assault(dr_no, age, **values):
    return incident(dr_no, crm_cd_desc="AGGRAVATED ASSAULT", vict_age=age, mocodes="0100", **values)


@pytest.fixture(scope="module")
def small(spark):
    early = [assault("1", "99999999999", premis_cd="101", status_desc="Adult Arrest"), assault("2", "17", premis_cd="101"),
             assault("3", "x", premis_cd="101"), incident("4", premis_cd="101", premis_desc="STREET")]
    late = [assault("5", " +30", premis_cd=None, premis_desc="NO CODE"), assault("5", "30", premis_cd=None),
            assault("6", "0", premis_cd="1")]
    return write_tables(spark, early, late, [station("1", "ALPHA", 34.0, -118.3)], ["0100 Handgun"],
                        [("90001", "A", "$50,000")], [population("90001", "2.5")])


def test_old_files_are_counted_after_a_restart(spark, small, scratch):
    landing = f"{scratch}/landing"
    runs = {
        "closure": lambda t, c: jobs.aggregate_stream(spark, f"{landing}/crimes_*.parquet", t, c, jobs.closure_counts),
        "ages": lambda t, c: jobs.aggregate_stream(spark, f"{landing}/crimes_*.parquet", t, c, jobs.age_band_counts),
        "weapons": lambda t, c: jobs.first_seen_stream(spark, f"{landing}/crimes_*.parquet", t, c, jobs.weapon_rows(["0100"])),
        "rows": lambda t, c: jobs.ingest_stream(spark, f"{landing}/crimes_*.parquet", t, c),
    }
    for table, age in (("crimes_2020_present", 0), ("crimes_2010_2019", MONTH)):
        folder = f"{landing}/{table}.parquet"
        shutil.copytree(f"{small}/{table}.parquet", folder)
        for name in os.listdir(folder):
            at = os.path.getmtime(f"{folder}/{name}") - age
            os.utime(f"{folder}/{name}", (at, at))
        for name, run in runs.items():
            run(f"{scratch}/{name}", f"{scratch}/{name}-progress")
    rows = spark.read.parquet(f"{scratch}/rows")
    assert dict(rows.groupBy("extract").count().collect()) == {"2010_2019": 4, "2020_present": 3}
    assert [(r.total_cases, r.closed_cases) for r in quality.read_latest(spark, f"{scratch}/closure").collect()] == [(7, 1)]
    assert dict(quality.read_latest(spark, f"{scratch}/ages").collect()) == {"child": 2, "adult": 2, "senior": 1}
    assert sorted(r.dr_no for r in spark.read.parquet(f"{scratch}/weapons").collect()) == ["1", "2", "3", "5", "6"]


def test_long_ages_are_seniors(spark, small):
    assert dict(victims.age_groups(spark, small).collect()) == {"child": 2, "adult": 2, "senior": 1}
    assert dict(victims.age_groups_case(spark, small).collect()) == {"child": 3, "adult": 2, "senior": 1}


def test_victims_by_premises(spark, small):
    assert {tuple(r) for r in victims.victims_by_premises(spark, small).collect()} == {
        ("101", "STREET", "senior", 1), ("101", "STREET", "child", 1), (None, None, "adult", 2), ("1", None, "child", 1)}


def test_rates_of_very_large_groups(spark):
    rows = spark.createDataFrame([(921442729038, 953941426175), (23, 160), (0, 0), (1, 3)], "part long, whole long")
    got = [r[0] for r in rows.select(percent_half_up("part", "whole")).collect()]
    assert got == [96.59, 14.38, None, 33.33]


def test_tied_stations_take_the_smallest_valid_year(spark):
    rows = [assault("1", "30", lat="34.0", date_occ="junk"), assault("1", "30", lat="35.0", date_occ="05/01/2012 12:00:00 AM")]
    data = write_tables(spark, rows, [], [station("1", "ALPHA", 34.0, -118.3), station("2", "ALPHA", 35.0, -118.3)],
                        ["0100 Handgun"])
    assert [tuple(r) for r in weapons.weapon_incidents_by_year(spark, data).collect()] == [(2012, "ALPHA", 1)]
    assert [r.fid for r in weapons.incident_station_distance(spark, data).collect()] == ["1"]


def test_kept_table_grows_over_runs(spark, scratch):
    first = write_tables(spark, [incident("1", status="IC"), incident("2")])
    second = write_tables(spark, [], [incident("1", status="AA"), incident("3")])
    quality.incidents_latest(spark, first, scratch)
    got = {(r.dr_no, r.status, r.extract) for r in quality.incidents_latest(spark, second, scratch).collect()}
    assert got == {("1", "AA", "2020_present"), ("2", "IC", "2010_2019"), ("3", "IC", "2020_present")}


def test_income_reads_the_current_full_copies(spark, small, scratch):
    copies = ingest.ingest(spark, small, scratch)
    assert [r.income_per_person for r in income.income_per_person_parquet(spark, small, scratch).collect()] == [20000]
    assert ingest.latest_copies(spark, scratch) == copies
    tables.read_zip_income(spark, small).limit(0).write.mode("append").parquet(tables.table_path(small, "zip_income"))
    income.income_per_person_parquet(spark, small, scratch)
    again = ingest.latest_copies(spark, scratch)
    assert again != copies and set(ingest.DATASETS) <= set(os.listdir(again))
