"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

import os
import shutil
import tempfile

import pytest

from blotter.plans import closure, victims, weapons
from blotter.plans.quality import read_latest
from blotter.streaming import jobs
from compare import assert_same_rows


@pytest.fixture()
def landing(data_root):
    """A landing folder that receives the two extract files one at a time."""
    src = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="blotter-landing-")

    def arrive(table):
        shutil.copy(os.path.join(src, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    return src, folder, arrive


def test_ingest_stream_resumes_without_repeats(spark, landing, scratch):
    src, folder, arrive = landing
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    arrive("crimes_2010_2019")
    jobs.ingest_stream(spark, folder, table, ck)
    first = spark.read.parquet(table).count()
    arrive("crimes_2020_present")
    jobs.ingest_stream(spark, folder, table, ck)
    jobs.ingest_stream(spark, folder, table, ck)
    out = spark.read.parquet(table)
    expected = spark.read.parquet(f"{src}/crimes_2010_2019.parquet").count()
    assert first == expected
    assert out.count() == expected + spark.read.parquet(f"{src}/crimes_2020_present.parquet").count()
    assert {r.extract for r in out.select("extract").distinct().collect()} == {"2010_2019", "2020_present"}


def test_closure_stream_resumes_to_the_batch_result(spark, landing, scratch):
    src, folder, arrive = landing
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    arrive("crimes_2010_2019")
    jobs.aggregate_stream(spark, folder, table, ck, jobs.closure_counts)
    arrive("crimes_2020_present")
    jobs.aggregate_stream(spark, folder, table, ck, jobs.closure_counts)
    got = read_latest(spark, table).select("year", "area_name", "total_cases", "closed_cases", "close_rate")
    assert_same_rows(got.collect(), closure.closure_rate_by_year_area(spark, src).collect())


def test_age_band_stream_equals_batch(spark, landing, scratch):
    src, folder, arrive = landing
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    arrive("crimes_2020_present")
    jobs.aggregate_stream(spark, folder, table, ck, jobs.age_band_counts)
    arrive("crimes_2010_2019")
    jobs.aggregate_stream(spark, folder, table, ck, jobs.age_band_counts)
    got = read_latest(spark, table).select("age_group", "victims")
    assert_same_rows(got.collect(), victims.age_groups(spark, src).collect())


def test_weapon_stream_emits_each_report_once(spark, landing, scratch):
    src, folder, arrive = landing
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    keep = jobs.weapon_filter(spark, src)
    arrive("crimes_2010_2019")
    jobs.first_seen_stream(spark, folder, table, ck, keep)
    arrive("crimes_2020_present")
    jobs.first_seen_stream(spark, folder, table, ck, keep)
    emitted = [r.dr_no for r in spark.read.parquet(table).collect()]
    assert len(emitted) == len(set(emitted))
    assert set(emitted) == {r.dr_no for r in weapons.weapon_incidents(spark, src).collect()}


def test_closure_stream_over_several_batches_in_one_run(spark, landing, scratch):
    src, folder, arrive = landing
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    arrive("crimes_2010_2019")
    arrive("crimes_2020_present")
    jobs.aggregate_stream(spark, folder, table, ck, jobs.closure_counts, max_files=1)
    versions = [v for v in os.listdir(table) if not v.startswith(".")]
    assert len(versions) == 2
    got = read_latest(spark, table).select("year", "area_name", "total_cases", "closed_cases", "close_rate")
    assert_same_rows(got.collect(), closure.closure_rate_by_year_area(spark, src).collect())


def test_weapon_stream_join_path_equals_inline_path(spark, landing, scratch):
    src, folder, arrive = landing
    arrive("crimes_2010_2019")
    arrive("crimes_2020_present")
    jobs.first_seen_stream(spark, folder, f"{scratch}/a", f"{scratch}/ca", jobs.weapon_filter(spark, src))
    jobs.first_seen_stream(spark, folder, f"{scratch}/b", f"{scratch}/cb", jobs.weapon_filter(spark, src, 0))
    a = sorted(r.dr_no for r in spark.read.parquet(f"{scratch}/a").collect())
    b = sorted(r.dr_no for r in spark.read.parquet(f"{scratch}/b").collect())
    assert a == b and len(a) == len(set(a))
