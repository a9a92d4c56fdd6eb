"""Counts, delays and rates on a small table, worked out by hand."""

from datetime import date

import pytest

from blotter.plans import activity, closure
from small_tables import incident, write_tables


@pytest.fixture(scope="module")
def small(spark):
    def on(dr_no, occurred, reported, **values):
        return incident(dr_no, date_occ=occurred and f"{occurred} 12:00:00 AM", date_rptd=f"{reported} 12:00:00 AM", **values)

    early = [on("1", "01/01/2015", "01/02/2015"), on("2", "12/30/2014", "01/04/2015", status_desc="Adult Arrest"),
             on("3", "01/15/2015", "01/15/2015", crm_cd="110"), on("4", None, "01/15/2015", area_name="Beta", crm_cd=None)]
    return write_tables(spark, early, [on("5", "12/31/2019", "01/01/2020", area_name="Beta", crm_cd="110")])


@pytest.mark.parametrize("job, expected", [
    (activity.monthly_incidents_per_area,
     {("Alpha", date(2015, 1, 1), 2), ("Alpha", date(2014, 12, 1), 1), ("Beta", date(2019, 12, 1), 1)}),
    (activity.report_delay_by_area, {("Alpha", 3, 2.0, 5), ("Beta", 1, 1.0, 1)}),
    (activity.late_reports_by_year, {(2014, 1, 1, 100.0), (2015, 2, 0, 0.0), (2019, 1, 1, 100.0)}),
    (activity.top_crime_codes_per_area, {("Alpha", 1, "230", 2), ("Alpha", 2, "110", 1), ("Beta", 1, "110", 1)}),
    (closure.closure_rate_by_crime_code, {("230", 2, 1, 50.0), ("110", 2, 0, 0.0), (None, 1, 0, 0.0)}),
])
def test_expected_rows(spark, small, job, expected):
    rows = job(spark, small).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
