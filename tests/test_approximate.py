"""Approximate jobs stay within their error bounds against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from blotter.plans import approx, income, weapons
from blotter.sources.incidents import incidents


def within_rank(values, got, q, slack=0.01):
    """``got`` is one of ``values`` with rank within slack*n of ceil(q*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    allowed = math.ceil(slack * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= allowed for r in ranks)


def test_distinct_codes_per_area(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = (incidents(spark, d).where(F.col("area_name").isNotNull())
             .select("area_name", F.explode_outer("mo_codes").alias("c"))
             .groupBy("area_name").agg(F.count_distinct("c").alias("n")))
    got = {r.area_name: r.mo_codes for r in approx.distinct_mo_codes_per_area_approx(spark, d).collect()}
    for r in exact.collect():
        assert abs(got[r.area_name] - r.n) <= 0.1 * r.n


def test_distinct_reports_per_year(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = (incidents(spark, d).where(F.col("year").isNotNull())
             .groupBy("year").agg(F.count_distinct("dr_no").alias("n")))
    got = {r.year: r.reports for r in approx.distinct_reports_per_year_approx(spark, d).collect()}
    assert set(got) == {r.year for r in exact.collect()}
    for r in exact.collect():
        assert abs(got[r.year] - r.n) <= 0.1 * r.n


def test_distance_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    dist = weapons.incident_station_distance(spark, d).where(F.col("distance_km").isNotNull()).collect()
    by_div = {}
    for r in dist:
        by_div.setdefault(r.division, []).append(r.distance_km)
    got = approx.distance_quantiles_by_division_approx(spark, d).collect()
    assert {r.division for r in got} == set(by_div)
    for r in got:
        values = by_div[r.division]
        assert r.incidents == len(values)
        assert within_rank(values, r.median_km, 0.5) and within_rank(values, r.p90_km, 0.9)


def test_victim_age_median(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = incidents(spark, d).where(F.col("area_name").isNotNull() & (F.col("vict_age") > 0)).collect()
    by_area = {}
    for r in rows:
        by_area.setdefault(r.area_name, []).append(r.vict_age)
    for r in approx.victim_age_median_by_area_approx(spark, d).collect():
        assert r.victims == len(by_area[r.area_name])
        assert within_rank(by_area[r.area_name], r.median_age, 0.5)


def test_income_deciles(spark, data_root):
    d = f"{data_root}/sf0.1"
    values = [r.income_per_person for r in income.income_per_person(spark, d).collect()
              if r.income_per_person is not None]
    got = income.income_per_person_quantiles_approx(spark, d).collect()
    assert [r.quantile for r in got] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert all(a.value <= b.value for a, b in zip(got, got[1:]))
    for r in got:
        assert within_rank(values, r.value, r.quantile)
