"""Streams of changes: complete, in any order of files, and the same after a restart."""

import os
import random
import shutil
from fractions import Fraction

from blotter.functions.control_chart import alerts
from blotter.streaming import changes
from compare import assert_same_rows, run_duckdb
from small_tables import incident, write_tables


def slow_alerts(counts):
    """The chart as defined, comparing the score with multiples of the deviation by squares of fractions."""
    first, last = min(counts), max(counts)
    weeks = [(w, counts.get(w, 0)) for w in range(first, last + 1)]
    out = []
    while len(weeks) > 52:
        base = [x for _, x in weeks[:52]]
        m = Fraction(sum(base), 52)
        variance = sum((x - m) ** 2 for x in base) / 52
        gain, halves, rest = Fraction(0), 0, []  # score = gain - halves / 2 * deviation
        more = lambda times: gain > 0 and gain ** 2 > times ** 2 * variance
        for k, (w, x) in enumerate(weeks[52:], 53):
            gain, halves = gain + x - m, halves + 1
            if more(Fraction(halves, 2) + 5):
                out.append((w, x, float(m)))
                rest = weeks[k:]
                break
            if not more(Fraction(halves, 2)):
                gain, halves = Fraction(0), 0
        weeks = rest
    return out


def test_chart_matches_its_definition():
    rng = random.Random(1)
    found = 0
    for trial in range(60):
        level = rng.choice([0.3, 2, 20])
        counts = {w: int(rng.expovariate(1 / level) + (w // 90 % 3) * level * rng.choice([0, 0.5, 1])) for w in range(7, 400)}
        counts = {w: x for w, x in counts.items() if x} or {3: 1}
        got = list(alerts(sorted(counts.items())))
        assert got == slow_alerts(counts)
        found += len(got)
    assert found > 50
    assert list(alerts([])) == []
    steady = {w: 4 for w in range(60)} | {60: 5}  # no deviation: any rise is an alert
    assert list(alerts(steady.items())) == [(60, 5, 4.0)]


def arriving(src, scratch, order):
    """Landing folders that get one extract after the other."""
    for name in order:
        folder = f"{scratch}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}-1.parquet")
        yield name


def test_status_changes_over_restarts(spark, data_root, scratch):
    src = f"{data_root}/odd"
    names = ["crimes_2020_present", "crimes_2010_2019"]
    for name in names:
        os.makedirs(f"{scratch}/{name}.parquet")
    for _ in [*arriving(src, scratch, names), "again"]:
        changes.status_change_stream(spark, f"{scratch}/{names[1]}.parquet", f"{scratch}/{names[0]}.parquet",
                                     f"{scratch}/table", f"{scratch}/checkpoint")
    want = run_duckdb(src, changes.STATUS_CHANGES_STREAM_DUCKDB)
    assert want
    assert_same_rows(spark.read.parquet(f"{scratch}/table").collect(), want)


def test_status_changes_equal_a_join(spark, data_root):
    src = f"{data_root}/sf0.01"
    assert_same_rows(changes.status_changes_stream(spark, src).collect(), run_duckdb(src, changes.STATUS_CHANGES_STREAM_DUCKDB))


def day(week, weekday=0):
    """Report date of a made-up incident, in a week counted from January 5th 2015, a Monday."""
    import datetime
    at = datetime.date(2015, 1, 5) + datetime.timedelta(weeks=week, days=weekday)
    return f"{at.month}/{at.day}/{at.year} 12:00:00 AM"


def test_alerts_over_restarts(spark, scratch):
    # Two reports a week for a year, then four: the rise adds up. Half of them come late, and some twice.
    rows = [incident(f"{w}-{k}", date_rptd=day(w, 3 * k % 7), area_name=("alpha", "Alpha")[k % 2])
            for w in range(60) for k in range(2 + (w % 4 == 0) + 2 * (w > 52))]
    src = write_tables(spark, early=rows[::2] + rows[:9], late=rows[1::2] + [incident("x", date_rptd="02/30/2015 12:00:00 AM")])
    counts = {w: 2 + (w % 4 == 0) + 2 * (w > 52) for w in range(60)}
    want = slow_alerts(counts)
    assert want
    landing = f"{scratch}/in"
    for name in ("crimes_2020_present", "crimes_2010_2019"):
        shutil.copytree(f"{src}/{name}.parquet", f"{landing}/{name}.parquet")
        got = changes.refresh_alerts(spark, f"{landing}/crimes_*.parquet", f"{scratch}/run").collect()
    again = changes.refresh_alerts(spark, f"{landing}/crimes_*.parquet", f"{scratch}/run").collect()
    expected = [("ALPHA", day(w), x, m) for w, x, m in want]
    for found in (got, again):
        assert [(r.division, f"{r.week.month}/{r.week.day}/{r.week.year} 12:00:00 AM", r.reports, r.expected) for r in found] == expected
