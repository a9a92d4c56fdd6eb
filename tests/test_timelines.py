"""Repeats, bursts, open reports and quantiles on rows worked out by hand or searched in full."""

import datetime
import random

from blotter.plans import timelines
from small_tables import incident, write_tables

D = datetime.date(2020, 3, 1)


def test_earlier_reports_equal_a_full_search(spark):
    rng = random.Random(3)
    rows = {(str(rng.randint(1, 6)), rng.choice("AB"), D + datetime.timedelta(days=rng.randint(0, 25))) for _ in range(90)}
    # Reports of one number for days on end, after another one.
    rows |= {("9", "C", D + datetime.timedelta(days=k)) for k in range(1, 9)} | {("8", "C", D), ("7", "C", D)}
    want = set()
    for number, place, day in rows:
        earlier = [(-(e - D).days, n, e) for n, p, e in rows if p == place and n != number and e < day]
        best = min(earlier, default=(0, None, None))
        want.add((number, place, day, best[1], best[2] and (day - best[2]).days))
    table = spark.createDataFrame(sorted(rows), "dr_no string, address string, date_occ date").repartition(4)
    assert {tuple(r) for r in timelines.earlier_reports(table).collect()} == want


def test_bursts_by_hand(spark):
    def at(day, clock, number, **more):
        return incident(number, date_occ=f"5/{day}/2019 12:00:00 AM", time_occ=clock, **more)

    src = write_tables(spark, early=[
        at(1, "1900", "1"), at(2, "0100", "2"), at(2, "0100", "2", area_name="ALPHA"),  # six hours, over midnight
        at(2, "0701", "1"),  # a minute more
        at(2, "2360", "3"), at(2, "99", "3"), at(3, "0", "4", area_name="Beta")],
        late=[at(2, "1301", "5", area_name="alpha")])
    got = sorted((r.division, str(r.started), str(r.ended), r.reports) for r in timelines.incident_bursts(spark, src).collect())
    assert got == [("ALPHA", "2019-05-01 19:00:00", "2019-05-02 01:00:00", 2),
                   ("ALPHA", "2019-05-02 07:01:00", "2019-05-02 13:01:00", 2),
                   ("BETA", "2019-05-03 00:00:00", "2019-05-03 00:00:00", 1)]


def test_open_reports_count_each_report_once_a_day(spark):
    rows = [("A", "1", 0, 3), ("A", "1", 1, 2), ("A", "1", 2, 5), ("A", "1", 8, 9), ("A", "2", 4, 6), ("A", "2", 4, 6),
            ("A", "3", 4, 4), ("A", "3", 7, 2), ("B", "1", 0, 1)]
    days = [(a, n, D + datetime.timedelta(days=s), D + datetime.timedelta(days=e)) for a, n, s, e in rows]
    table = spark.createDataFrame(days, "division string, dr_no string, opened date, closed date")
    got = {(r.division, (r.day - D).days): r.unreported for r in timelines.open_by_day(table).collect()}
    assert got == {("A", 0): 1, ("A", 1): 1, ("A", 2): 1, ("A", 3): 1, ("A", 4): 2, ("A", 5): 1, ("A", 8): 1, ("B", 0): 1}


def test_quantiles_are_values_that_occur(spark):
    rows = [("a", v) for v in (0, 1, 5, 9)] + [("b", v) for v in range(1, 11)] + [("c", -2)]
    got = timelines.exact_quantiles(spark.createDataFrame(rows, "k string, v int"), "k", "v",
                                    {"half": (1, 2), "most": (9, 10)}, "n").collect()
    assert {tuple(r) for r in got} == {("a", 4, 1, 9), ("b", 10, 5, 9), ("c", 1, -2, -2)}
