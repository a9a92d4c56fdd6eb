"""Properties of the column functions against plain-Python statements of the same rules.

Each property draws a batch of values with hypothesis and evaluates them in one
Spark job, then compares value by value.
"""

import calendar
import math
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import geo, parse, rates

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def spark_values(spark, values, expr_fn, sql_type="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {sql_type}")
    return [r.r for r in df.select("i", expr_fn(F.col("v")).alias("r")).orderBy("i").collect()]


def python_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)", text, re.ASCII)
    if not m:
        return None
    mo, d, y, h, mi, s = (int(g) for g in m.groups()[:6])
    if not (1 <= mo <= 12 and 1 <= h <= 12 and mi < 60 and s < 60 and y >= 1):
        return None
    if not 1 <= d <= calendar.monthrange(y, mo)[1]:
        return None
    return f"{y:04d}-{mo:02d}-{d:02d}"


def python_int(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


dates = st.one_of(
    st.builds(lambda mo, d, y, h, mi, s, ap, pad: (f"{mo:02d}/{d:02d}" if pad else f"{mo}/{d}")
              + f"/{y} {h}:{mi:02d}:{s:02d} {ap}",
              st.integers(0, 13), st.integers(0, 32), st.integers(1000, 9999), st.integers(0, 13),
              st.integers(0, 61), st.integers(0, 61), st.sampled_from(["AM", "PM", "am", "XM"]), st.booleans()),
    st.text(alphabet="0123456789/: APM-", max_size=24),
    st.none())

ages = st.one_of(
    st.integers(-200, 300).map(str),
    st.builds(lambda a, b, v: a + v + b, st.sampled_from(["", " ", "\t"]), st.sampled_from(["", " "]),
              st.sampled_from(["25.0", "X", "", "+7", "-3", "1e2", "０"])),
    st.text(alphabet=" +-0123456789.x", max_size=6),
    st.none())


@SETTINGS
@given(st.lists(dates, min_size=50, max_size=80))
def test_us_date_matches_python_rule(spark, values):
    got = spark_values(spark, values, parse.us_date)
    assert [None if g is None else g.isoformat() for g in got] == [python_date(v) for v in values]


@SETTINGS
@given(st.lists(ages, min_size=50, max_size=80))
def test_integer_text_matches_python_rule(spark, values):
    assert spark_values(spark, values, parse.integer_text) == [python_int(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=50, max_size=80))
def test_percent_half_up_is_exact(spark, pairs):
    pairs = [(min(p, w), w) for p, w in pairs]
    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r.r for r in df.select(rates.percent_half_up("p", "w").alias("r")).collect()]

    def exact(p, w):
        x = Fraction(p * 100, w) * 100
        return float(math.floor(x + Fraction(1, 2))) / 100

    assert got == [exact(p, w) for p, w in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.floats(-89, 89), st.floats(-179, 179), st.floats(-89, 89), st.floats(-179, 179)),
                min_size=30, max_size=50))
def test_haversine_symmetric_bounded_and_close_to_python(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    ab = geo.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    ba = geo.haversine_m(F.col("c"), F.col("d"), F.col("a"), F.col("b"))
    rows = df.select(ab.alias("x"), ba.alias("y")).collect()
    for (lat1, lon1, lat2, lon2), r in zip(points, rows):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        a = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
        a = min(max(a, 0.0), 1.0)
        expected = 2 * geo.EARTH_RADIUS_M * math.atan2(math.sqrt(a), math.sqrt(1 - a))
        assert math.isclose(r.x, expected, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r.x, r.y, rel_tol=1e-9, abs_tol=1e-6)
        assert 0 <= r.x <= math.pi * geo.EARTH_RADIUS_M + 1e-6
