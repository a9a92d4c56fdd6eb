"""Jobs on small hand-made tables whose answers are worked out by hand."""

import random

import pytest
from pyspark.sql import functions as F

from blotter.functions import geo
from blotter.plans import activity, closure, codes, income, quality, stations, victims, weapons
from small_tables import incident, population, station, write_tables

CLOSED, OPEN = "Adult Arrest", "Invest Cont"


@pytest.fixture(scope="module")
def closure_dir(spark):
    # One year: A closes 2 of 2, B 1 of 2, C 0 of 1; bad dates and NULL areas are dropped.
    rows = [incident("1", area_name="A", status_desc=CLOSED), incident("2", area_name="A", status_desc=CLOSED),
            incident("3", area_name="B", status_desc=CLOSED), incident("4", area_name="B", status_desc=OPEN),
            incident("5", area_name="C", status_desc=None),
            incident("6", area_name="A", status_desc=CLOSED, date_occ="02/30/2015 12:00:00 AM"),
            incident("7", area_name="A", status_desc=OPEN, date_occ="junk"),
            incident("8", area_name=None, status_desc=OPEN),
            incident("9", area_name="D", status_desc="adult arrest")]
    return write_tables(spark, early=rows)


def test_closure_top3_keeps_zero_rate_groups(spark, closure_dir):
    got = [(r.area_name, r.total_cases, r.closed_cases, r.close_rate, r.rank)
           for r in closure.closure_top3(spark, closure_dir).collect()]
    assert got == [("A", 2, 2, 100.0, 1), ("B", 2, 1, 50.0, 2), ("C", 1, 0, 0.0, 3)]


def test_closure_top3_exact_drops_zero_groups(spark, closure_dir):
    got = [(r.rank, r.area_name, r.percent) for r in closure.closure_top3_exact(spark, closure_dir).collect()]
    assert got == [(1, "A", 100.0), (2, "B", 50.0)]


def test_closure_rate_by_area_keeps_bad_dates(spark, closure_dir):
    got = {r.area_name: (r.total_cases, r.closed_cases)
           for r in closure.closure_rate_by_area(spark, closure_dir).collect()}
    assert got == {"A": (4, 3), "B": (2, 1), "C": (1, 0), "D": (1, 0)}


def test_closure_sql_equals_dataframe_version(spark, closure_dir):
    a = closure.closure_top3(spark, closure_dir).collect()
    b = closure.closure_top3_sql(spark, closure_dir).collect()
    assert a == b


def test_close_rate_rounds_half_up_exactly(spark):
    rows = [incident(str(i), status_desc=CLOSED if i < 23 else OPEN) for i in range(160)]
    got = closure.closure_rate_by_year_area(spark, write_tables(spark, early=rows)).first()
    assert (got.total_cases, got.closed_cases, got.close_rate) == (160, 23, 14.38)


@pytest.fixture(scope="module")
def assault_dir(spark):
    ages = ["-1", "0", "17", "18", "24", "25", "64", "65", " 31", "X", "25.0", "", None]
    rows = [incident(str(i), vict_age=a, crm_cd_desc="AGGRAVATED ASSAULT - FIST") for i, a in enumerate(ages)]
    rows.append(incident("100", vict_age="30", crm_cd_desc="AGGRAVATED  ASSAULT"))
    rows.append(incident("101", vict_age="30", crm_cd_desc=None))
    rows.append(incident("102", vict_age="30", crm_cd_desc="Aggravated Assault, staff"))
    return write_tables(spark, late=rows)


def test_age_groups_bands_and_drops(spark, assault_dir):
    got = {r.age_group: r.victims for r in victims.age_groups(spark, assault_dir).collect()}
    assert got == {"child": 3, "young_adult": 2, "adult": 4, "senior": 1}


def test_age_groups_case_counts_18_and_bad_ages_as_children(spark, assault_dir):
    got = {r.age_group: r.victims for r in victims.age_groups_case(spark, assault_dir).collect()}
    assert got == {"child": 7, "young_adult": 1, "adult": 4, "senior": 1}


def test_age_groups_udf_puts_unreadable_ages_in_null_group(spark, assault_dir):
    got = {r.age_group: r.victims for r in victims.age_groups_udf(spark, assault_dir).collect()}
    assert got == {"child": 3, "young_adult": 2, "adult": 4, "senior": 1, None: 3}


def test_age_groups_udf_accepts_a_user_function(spark, assault_dir):
    got = victims.age_groups_udf(spark, assault_dir, banding=lambda v: "known" if v.strip() else None)
    assert {r.age_group: r.victims for r in got.collect()} == {"known": 12, None: 1}


@pytest.fixture(scope="module")
def weapon_dir(spark):
    lines = ["0100", "0200 Dispute had begun", "0300 Suspect showed a HandGUN", "0400 used a firearm",
             "0500 Weapon left", "0500 second wording", ""]
    st = [station("1", "ALPHA", 34.0, -118.0), station("2", "ALPHA", None, None),
          station("3", "beta", 34.5, -118.5), station("4", "BETA", 34.5, -118.5),
          station("5", "GAMMA", 34.0, -118.0001)]
    early = [
        incident("10", area_name="Alpha", mocodes="0200 0999", lat="34.0", lon="-118.0"),
        incident("11", area_name="Beta", mocodes="0400", lat="34.1", lon="-118.1"),
        incident("12", area_name="Beta", mocodes="0300  0500 ", lat="34.4", lon="-118.4"),
        incident("13", area_name="Nowhere", mocodes="0500", lat="34.0", lon="-118.0"),
        incident("14", area_name="Alpha", mocodes="0300", lat="0", lon="-118.0"),
        incident("15", area_name="Alpha", mocodes="0300", lat="34.2", lon=None),
        incident("16", area_name="Alpha", mocodes=None, lat="34.2", lon="-118.2"),
    ]
    late = [incident("12", area_name="Beta", mocodes="0300", lat="34.5", lon="-118.5"),
            incident("17", area_name="ALPHA", mocodes="0500", lat="0.5", lon="0.5")]
    return write_tables(spark, early=early, late=late, stations=st, mo_lines=lines)


def test_mo_code_dictionary(spark, weapon_dir):
    got = {r.mo_code: (r.lines, r.descriptions, r.is_weapon)
           for r in codes.mo_code_dictionary(spark, weapon_dir).collect()}
    assert got == {"0100": (1, [], False), "0200": (1, ["Dispute had begun"], True),
                   "0300": (1, ["Suspect showed a HandGUN"], True), "0400": (1, ["used a firearm"], False),
                   "0500": (2, ["Weapon left", "second wording"], True)}


def test_weapon_incidents(spark, weapon_dir):
    got = {r.dr_no: (r.weapon_codes, r.rows) for r in weapons.weapon_incidents(spark, weapon_dir).collect()}
    assert got == {"10": (["0200"], 1), "12": (["0300", "0500"], 2), "13": (["0500"], 1), "17": (["0500"], 1)}


def test_incident_station_distance_uses_own_division(spark, weapon_dir):
    got = {r.dr_no: (r.fid, r.division, round(r.distance_km, 6))
           for r in weapons.incident_station_distance(spark, weapon_dir).collect()}
    # 10 sits on station 1 (station 2 has no coordinates); 12 reaches station 3 (tie with 4,
    # smaller number) from its later row; 13 has no station; 17 is far from its only station.
    assert set(got) == {"10", "12", "17"}
    assert got["10"] == ("1", "ALPHA", 0.0)
    assert got["12"] == ("3", "BETA", 0.0)
    assert got["17"][0] == "1" and got["17"][2] > 10000


def test_weapon_station_distance_counts_each_report_once(spark, weapon_dir):
    got = {r.division: r.weapon_incidents for r in weapons.weapon_station_distance(spark, weapon_dir).collect()}
    assert got == {"ALPHA": 2, "BETA": 1}


def test_nearest_station_any_division(spark, weapon_dir):
    got = {r.dr_no: (r.fid, r.own_division) for r in stations.nearest_station_any_division(spark, weapon_dir).collect()}
    assert got["10"] == ("1", True)
    assert got["13"] == ("1", False)
    assert got["11"][1] is False


def test_unmatched_areas_and_lonely_stations(spark, weapon_dir):
    assert {(r.area_name, r.incidents) for r in stations.unmatched_areas(spark, weapon_dir).collect()} == {
        ("Nowhere", 1)}
    assert {r.fid for r in stations.stations_without_incidents(spark, weapon_dir).collect()} == {"5"}


def test_station_distance_matrix_pairs(spark, weapon_dir):
    rows = stations.station_distance_matrix(spark, weapon_dir).collect()
    assert len(rows) == 4 * 3
    d = {(r.from_fid, r.to_fid): r.distance_km for r in rows}
    assert d[("3", "4")] == 0.0 and d[("1", "5")] == d[("5", "1")]


def test_unknown_codes_and_bridge(spark, weapon_dir):
    assert {(r.mo_code, r.rows) for r in codes.unknown_mo_codes(spark, weapon_dir).collect()} == {("0999", 1)}
    bridge = {(r.dr_no, r.mo_code): r.in_dictionary for r in codes.incident_mo_codes(spark, weapon_dir).collect()}
    assert bridge[("10", "0999")] is False and bridge[("12", "0300")] is True
    assert len([k for k in bridge if k[0] == "12"]) == 2


def test_income_per_person_rounding_and_nulls(spark):
    inc = [("00001", "C1", "$5"), ("00002", "C2", "---"), ("00003", "C3", "$5"), ("00004", "C4", None),
           ("00005", "C5", "$1,234,567"), ("00005", "C5b", "$10"), ("00006", "C6", "$7")]
    pop = [population("00001", "2"), population("00002", "2"), population("00003", "0"),
           population("00004", "2"), population("00005", "1"), population("0006", "1")]
    folder = write_tables(spark, zip_income=inc, zip_population=pop)
    got = sorted((r.zip_code, r.income_per_person) for r in income.income_per_person(spark, folder).collect())
    assert got == [("00001", 3.0), ("00002", None), ("00003", None), ("00004", None),
                   ("00005", 10.0), ("00005", 1234567.0)]
    cents = sorted((r.zip_code, r.income_per_person) for r in income.income_per_person_cents(spark, folder).collect())
    assert cents == [("00001", 2.5), ("00005", 10.0), ("00005", 1234567.0)]
    cover = {(r.zip_code, r.in_income) for r in income.zip_coverage(spark, folder).collect()}
    assert cover == {("00006", True), ("0006", False)}


def test_duplicates_and_overlap(spark):
    a = incident("1", status="IC")
    early = [a, a, incident("2", status="IC"), incident("3", status=None)]
    late = [incident("2", status="AA"), incident("3", status=None), a]
    folder = write_tables(spark, early=early, late=late)
    dup = {r.dr_no: (r.rows, r.versions, r.extracts) for r in activity.duplicate_reports(spark, folder).collect()}
    assert dup == {"1": (3, 1, 2), "2": (2, 2, 2), "3": (2, 1, 2)}
    over = {r.dr_no: (r.early_rows, r.recent_rows, r.status_changed)
            for r in activity.extract_overlap(spark, folder).collect()}
    assert over == {"1": (2, 1, False), "2": (1, 1, True), "3": (1, 1, False)}


def test_validation_counts_match_quarantine(spark):
    rows = [incident("1"), incident("2", date_occ=None, area_name=None),
            incident("3", vict_age="X", lat="0", status_desc=None), incident("3", vict_age="X", lat="0", status_desc=None)]
    folder = write_tables(spark, early=rows)
    q = [(r.dr_no, r.problem) for r in quality.incident_quarantine(spark, folder).collect()]
    assert sorted(q) == sorted([("2", "bad_date"), ("2", "no_area")] + [("3", "bad_age"), ("3", "bad_location"),
                                                                       ("3", "no_status")] * 2)
    counts = {r.problem: r.failing_rows for r in quality.incident_validation_counts(spark, folder).collect()}
    assert counts == {"bad_date": 1, "no_area": 1, "bad_age": 2, "bad_location": 2, "no_status": 2}


def test_native_null_band_equals_the_function_variant(spark, data_root):
    d = f"{data_root}/odd"
    native = victims.count_bands(victims.assault_rows(spark, d), on_invalid="null")
    by_function = victims.age_groups_udf(spark, d)
    assert sorted(map(tuple, native.collect()), key=str) == sorted(map(tuple, by_function.collect()), key=str)


def test_closure_options(spark, closure_dir):
    exact = closure.closure_top_n(spark, closure_dir, n=2, drop_zero=True, rank_on_rounded=False)
    assert [(r.area_name, r.rank) for r in exact.orderBy("rank").collect()] == [("A", 1), ("B", 2)]
    one = closure.closure_top_n(spark, closure_dir, n=1)
    assert [r.area_name for r in one.collect()] == ["A"]


def test_weapon_code_shuffle_path_equals_inline_path(spark, data_root):
    d = f"{data_root}/odd"
    inline = weapons.weapon_share_by_area(spark, d)
    shuffled = weapons.weapon_share_by_area(spark, d, max_inline=0)
    assert sorted(map(tuple, inline.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)
    a = weapons.qualifying_rows(spark, d).select("dr_no", "weapon_codes")
    b = weapons.qualifying_rows(spark, d, max_inline=0).select("dr_no", "weapon_codes")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nearest_stations_equal_a_search_of_all_stations(spark):
    """Places and stations over the whole globe, crowded in one corner, some tied, some beyond the usual degrees."""
    rng = random.Random(5)
    spots = ([(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
             + [(34 + rng.random() / 5, -118 + rng.random() / 5) for _ in range(60)]
             + [(90.0, 12.0), (-90.0, 0.5), (0.001, 180.0), (0.001, -180.0), (400.0, 500.0)])
    places = spark.createDataFrame([(i, *s) for i, s in enumerate(spots)], "id int, lat double, lon double")
    near_by = [(str(i), float(i), "D", "D", *s) for i, s in enumerate(rng.sample(spots, 40) * 2)]
    schema = "fid string, fid_num double, division string, division_key string, lat double, lon double"
    every = spark.createDataFrame(near_by, schema)

    def least(joined):
        return {r.id: (r.b.d, r.b.fid) for r in joined.groupBy("id").agg(F.min(stations.nearest_first()).alias("b")).collect()}

    d = geo.haversine_m(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
    brute = places.crossJoin(every.withColumnsRenamed({"lat": "s_lat", "lon": "s_lon"})).withColumn("d", d)
    found = stations.with_near_stations(places, every)
    assert least(found) == least(brute)
    assert found.count() < brute.count() / 3
