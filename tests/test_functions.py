"""Column functions on hand-made values, including malformed ones."""

import math

import pytest
from pyspark.sql import functions as F

from blotter.functions import geo, parse, rates, text


def one_column(spark, values, sql_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {sql_type}")


def evaluate(spark, values, expr, sql_type="string"):
    rows = one_column(spark, values, sql_type).select(F.col("v"), expr.alias("r")).collect()
    return [r.r for r in rows]


def test_us_date_accepts_unpadded_and_rejects_impossible(spark):
    values = ["01/05/2010 12:00:00 AM", "1/5/2010 1:00:00 AM", "02/29/2016 11:59:59 PM",
              "02/30/2010 12:00:00 AM", "13/45/2016 12:00:00 AM", "2014-03-07", "N/A", "", None,
              "03/07/2014 13:00:00 PM", "03/07/2014 12:60:00 AM", "junk"]
    got = evaluate(spark, values, parse.us_date("v"))
    assert [str(d) if d else None for d in got] == [
        "2010-01-05", "2010-01-05", "2016-02-29", None, None, None, None, None, None, None, None, None]


def test_integer_text(spark):
    values = [" 31", "31 ", "-1", "+5", "0", "25.0", "X", "", None, "1e3", "99999999999"]
    assert evaluate(spark, values, parse.integer_text("v")) == [
        31, 31, -1, 5, 0, None, None, None, None, None, None]


def test_decimal_text_rejects_special_values(spark):
    values = ["34.05", " -118.2 ", ".5", "1.", "1e3", "NaN", "Infinity", "", None, "12a", "0x10", "1d"]
    assert evaluate(spark, values, parse.decimal_text("v")) == [
        34.05, -118.2, 0.5, 1.0, 1000.0, None, None, None, None, None, None, None]


def test_coordinate_treats_zero_as_unknown(spark):
    assert evaluate(spark, ["0", "0.0", "-0", "0.5", None, "x"], parse.coordinate("v")) == [
        None, None, None, 0.5, None, None]


def test_currency_amount(spark):
    values = ["$62,417", "$1,234,567", "$250,000+", "N/A", "", None, "$5", "---"]
    assert evaluate(spark, values, parse.currency_amount("v")) == [
        62417.0, 1234567.0, None, None, None, None, 5.0, None]


def test_clock_time(spark):
    values = ["0", "0001", "1644", "2359", "2360", "2400", "930", "-5", None, "x"]
    assert evaluate(spark, values, parse.clock_time("v")) == [
        0, 1, 1644, 2359, None, None, 930, None, None, None]


def test_code_tokens_drop_empty_tokens(spark):
    values = ["0100 0200", "0100  0200 ", " 0300", "", None, "0100 0100"]
    assert evaluate(spark, values, text.code_tokens("v")) == [
        ["0100", "0200"], ["0100", "0200"], ["0300"], [], None, ["0100", "0100"]]


def test_dictionary_line_split(spark):
    values = ["0100", "0200 Dispute had begun", "0300  Two spaces", "0400 ", ""]
    df = one_column(spark, values).select(text.line_code("v").alias("c"), text.line_description("v").alias("d"))
    assert [tuple(r) for r in df.collect()] == [
        ("0100", None), ("0200", "Dispute had begun"), ("0300", " Two spaces"), ("0400", ""), ("", None)]


def test_weapon_keywords_match_substrings(spark):
    values = ["Suspect showed a HandGUN", "Dispute had begun", "WEAPON left", "used a firearm", None]
    got = evaluate(spark, values, text.contains_any("v", text.WEAPON_KEYWORDS))
    assert got == [True, True, True, False, None]


def haversine_km(spark, lat1, lon1, lat2, lon2):
    df = spark.createDataFrame([(lat1, lon1, lat2, lon2)], "a double, b double, c double, d double")
    return df.select((geo.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")) / 1000).alias("k")).first().k


@pytest.mark.parametrize("points,km", [
    ((34.0, 0.0, 35.0, 0.0), 111.195),
    ((34.0, 0.0, 34.0, 1.0), 92.184),
    ((0.0, 0.0, 0.0, 180.0), 20015.087),
    ((34.05, -118.25, 34.05, -118.25), 0.0),
])
def test_haversine_known_distances(spark, points, km):
    assert round(haversine_km(spark, *points), 3) == km


def test_haversine_is_symmetric_and_null_safe(spark):
    a = haversine_km(spark, 33.9, -118.5, 34.2, -118.3)
    b = haversine_km(spark, 34.2, -118.3, 33.9, -118.5)
    assert math.isclose(a, b, rel_tol=1e-12)
    assert haversine_km(spark, None, -118.3, 34.0, -118.0) is None


def test_percent_half_up_is_exact(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 7), (1, 0), (3333, 10000), (1, 8)],
                               "p long, w long")
    got = [r.r for r in df.select(rates.percent_half_up("p", "w").alias("r")).collect()]
    assert got == [14.38, 33.33, 66.67, 0.0, None, 33.33, 12.5]


def test_age_bands_edges(spark):
    ages = [-1, 0, 17, 18, 24, 25, 64, 65, 120, None]
    assert evaluate(spark, ages, rates.band("v"), "int") == [
        "child", "child", "child", "young_adult", "young_adult", "adult", "adult", "senior", "senior", None]
    assert evaluate(spark, [18, 19], rates.band("v", (19, 25, 65)), "int") == ["child", "young_adult"]
