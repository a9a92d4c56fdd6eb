"""Run a job from the command line.

    python -m blotter list
    python -m blotter run closure_top3 s3://bucket/incidents --show 20
    python -m blotter run weapon_station_distance /data/incidents --out /data/results/wsd

``run`` builds (or reuses) a Spark session, runs the job over the raw tables in the
data folder and either shows rows or writes the result as a new Parquet dataset.
With spark-submit, pass this module's file and the same arguments.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import (activity, answers, approx, closure, codes, income, quality, reports, series, stations,
                           timelines, victims, weapons)
from blotter.sources import ingest
from blotter.streaming import changes
from blotter.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f.__name__: f for f in (
        ingest.ingest_to_parquet,
        closure.closure_top3, closure.closure_top3_exact, closure.closure_top3_sql,
        closure.closure_rate_by_year_area, closure.closure_rate_by_area, closure.closure_rate_by_crime_code,
        closure.closure_rate_trend_by_area,
        victims.age_groups, victims.age_groups_case, victims.age_groups_udf, victims.age_groups_by_area,
        victims.age_groups_by_year, victims.victims_by_sex_and_age_group, victims.victim_descent_by_area,
        codes.mo_code_dictionary, codes.incident_mo_codes, codes.mo_code_frequency, codes.unknown_mo_codes,
        codes.top_mo_codes_per_area,
        weapons.weapon_share_by_area, weapons.weapon_incidents, weapons.incident_station_distance,
        victims.victims_by_premises, weapons.weapon_station_distance, weapons.weapon_incidents_by_year,
        weapons.weapon_incidents_monthly,
        stations.nearest_station_any_division, stations.own_station_nearest_share,
        stations.station_distance_matrix, stations.station_load, stations.unmatched_areas,
        stations.stations_without_incidents,
        income.income_per_person, income.income_per_person_parquet, income.income_per_person_cents,
        income.income_per_person_top10, income.income_per_person_quantiles_approx, income.zip_coverage,
        activity.monthly_incidents_per_area, activity.report_delay_by_area, activity.late_reports_by_year,
        activity.top_crime_codes_per_area, activity.duplicate_reports, activity.extract_overlap,
        quality.incidents_typed, quality.incident_quarantine, quality.incident_validation_counts,
        quality.incidents_latest,
        approx.distinct_mo_codes_per_area_approx, approx.distinct_reports_per_year_approx,
        approx.distance_quantiles_by_division_approx, approx.victim_age_median_by_area_approx,
        streaming.incidents_stream_ingest, streaming.closure_counts_stream,
        streaming.weapon_incidents_stream, streaming.age_groups_stream,
        reports.closure_top3_report, reports.weapon_station_distance_report, reports.age_groups_report,
        reports.income_per_person_report,
        answers.answers, closure.closure_forecast, activity.crime_hot_spots, activity.weekly_area_alerts,
        codes.mo_code_patterns, series.linked_report_series,
        timelines.repeat_victimisation, timelines.incident_bursts, timelines.open_reports_by_day,
        timelines.report_delay_quantiles, victims.victim_cube, stations.division_name_matches,
        changes.status_changes_stream, changes.area_alerts_stream,
    )
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the raw inputs as Parquet, ingested copies, or CSV and text")
    run.add_argument("--out", help="write the result as a new Parquet dataset here")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    spark = SparkSession.builder.appName(f"blotter {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
