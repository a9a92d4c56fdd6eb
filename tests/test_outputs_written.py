"""Files the reporting and quality jobs write, read back."""

import glob
import os

from pyspark.sql import functions as F

from blotter.plans import closure, quality, weapons
from blotter.sources import tables
from blotter.sources.tables import INCIDENT_COLUMNS


def only_folder(pattern: str) -> str:
    found = glob.glob(pattern)
    assert len(found) == 1, found
    return found[0]


def test_closure_report_csv_has_header_and_the_returned_rows(spark, data_root, scratch):
    rows = closure.closure_top3(spark, f"{data_root}/sf0.01", out_dir=scratch).collect()
    report = only_folder(f"{scratch}/closure_top3/*/report")
    csv = spark.read.option("header", "true").schema(
        "year int, area_name string, total_cases long, closed_cases long, close_rate double, rank int").csv(report)
    assert sorted(map(tuple, csv.collect())) == sorted(map(tuple, rows))


def test_exact_listing_is_one_ordered_text_file(spark, data_root, scratch):
    rows = closure.closure_top3_exact(spark, f"{data_root}/sf0.01", out_dir=scratch).collect()
    report = only_folder(f"{scratch}/closure_top3_exact/*/report")
    parts = glob.glob(os.path.join(report, "part-*"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    expected = sorted(rows, key=lambda r: (r.year, r.rank))
    assert len(lines) == len(expected)
    assert all(line.startswith(f"({r.year}, {r.rank}, ") for line, r in zip(lines, expected))


def test_weapon_distance_csv(spark, data_root, scratch):
    rows = weapons.weapon_station_distance(spark, f"{data_root}/sf0.01", out_dir=scratch).collect()
    report = only_folder(f"{scratch}/weapon_station_distance/*/report")
    csv = spark.read.option("header", "true").schema(
        "division string, weapon_incidents long, average_distance_km double").csv(report)
    assert sorted(map(tuple, csv.collect())) == sorted(map(tuple, rows))
    counts = [r.weapon_incidents for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_quarantine_and_clean_split_every_row(spark, data_root, scratch):
    d = f"{data_root}/odd"
    quality.incident_quarantine(spark, d, out_dir=scratch)
    run = only_folder(f"{scratch}/incident_quarantine/*")
    failing = spark.read.parquet(f"{run}/quarantine")
    clean = quality.read_typed(spark, f"{scratch}/incidents_clean")
    assert failing.columns == ["extract", *INCIDENT_COLUMNS, "problem"]
    flagged = quality.flagged_rows(spark, d)
    assert failing.count() == flagged.agg(F.sum(F.size("problems"))).first()[0]
    assert clean.count() == flagged.where(F.size("problems") == 0).count()
    assert clean.count() + flagged.where(F.size("problems") > 0).count() == tables.read_incidents(spark, d).count()
    assert clean.where(F.col("date_occ").isNull() | F.col("area_name").isNull()).count() == 0
