"""Raw CSV/text inputs and printable report lines."""

import os

from pyspark.sql import functions as F

from blotter.plans import reports, victims, weapons
from blotter.sources import ingest, raw


def test_normalize_header():
    assert [raw.normalize_header(h) for h in ["DR_NO", "AREA NAME", "AREA ", "Part 1-2", "Status Desc",
                                               "Zip Code", "Estimated Median Income"]] == [
        "dr_no", "area_name", "area", "part_1_2", "status_desc", "zip_code", "estimated_median_income"]


def test_csv_and_text_ingest(spark, scratch):
    # Made-up rows in the published file layout: raw headers, padded text, empty fields.
    csv_dir = os.path.join(scratch, "crimes.csv")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "part.csv"), "w") as f:
        f.write("DR_NO,DATE OCC,AREA NAME,Status Desc,LAT,LON,Mocodes\n")
        f.write("1,01/05/2010 12:00:00 AM,Central Quay,Adult Arrest,34.05,-118.24,0100 0200\n")
        f.write('2,,  Padded  ,,0,0,""\n')
    text_path = os.path.join(scratch, "mo.txt")
    with open(text_path, "w") as f:
        f.write("0100 Suspect showed a HandGUN\n0200\n0300  spaced\n")
    folder = ingest.ingest_files(spark, {"crimes_2010_2019": (csv_dir, "csv"), "mo_codes": (text_path, "text")},
                                 out_dir=os.path.join(scratch, "out"))
    crimes = spark.read.parquet(f"{folder}/crimes_2010_2019").orderBy("dr_no").collect()
    assert crimes[0].area_name == "Central Quay" and crimes[0].date_occ == "01/05/2010 12:00:00 AM"
    assert crimes[1].area_name == "  Padded  " and crimes[1].status_desc is None
    codes = [tuple(r) for r in spark.read.parquet(f"{folder}/mo_codes").collect()]
    assert sorted(codes) == [("0100", "Suspect showed a HandGUN"), ("0200", None), ("0300", " spaced")]


def test_report_lines(spark, data_root):
    d = f"{data_root}/sf0.01"
    lines = {r.age_group: r.line for r in reports.age_groups_report(spark, d).collect()}
    assert lines == {r.age_group: f"{r.age_group}: {r.victims}" for r in victims.age_groups(spark, d).collect()}
    per = {r.division: r for r in weapons.weapon_distance_by_division(spark, d).collect()}
    for r in reports.weapon_station_distance_report(spark, d).collect():
        p = per[r.division]
        division, km, count = r.line.split(" ")[:-2], r.line.split(" ")[-2], r.line.split(" ")[-1]
        assert " ".join(division) == p.division and int(count) == p.weapon_incidents
        assert abs(float(km) - p.average_distance_km) <= 0.0005 + 1e-12
    first = reports.closure_top3_report(spark, d).first()
    assert first.line.startswith(f"Year: {first.year}, Area: ") and first.line.endswith(", Ranking: 1")
    assert reports.income_per_person_report(spark, d).where(~F.col("line").startswith("Zip Code ")).count() == 0
