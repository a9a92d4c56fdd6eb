"""Every job with check SQL returns the same rows as DuckDB running that SQL,
on a small table copy with nulls and repeats and on the 0.01 scale tables."""

import pytest

from blotter.plans import activity, closure, codes, income, quality, stations, timelines, victims, weapons
from blotter.sources import ingest
from blotter.streaming import jobs as streaming_jobs

from compare import assert_same_rows, run_duckdb

CASES = [
    ("closure_top3", closure.closure_top3, closure.CLOSURE_TOP3_DUCKDB),
    ("closure_top3_exact", closure.closure_top3_exact, closure.CLOSURE_TOP3_EXACT_DUCKDB),
    ("closure_top3_sql", closure.closure_top3_sql, closure.CLOSURE_TOP3_DUCKDB),
    ("closure_rate_by_year_area", closure.closure_rate_by_year_area,
     closure.CLOSURE_RATE_BY_YEAR_AREA_DUCKDB),
    ("closure_rate_by_area", closure.closure_rate_by_area, closure.CLOSURE_RATE_BY_AREA_DUCKDB),
    ("closure_rate_by_crime_code", closure.closure_rate_by_crime_code,
     closure.CLOSURE_RATE_BY_CRIME_CODE_DUCKDB),
    ("age_groups", victims.age_groups, victims.AGE_GROUPS_DUCKDB),
    ("age_groups_case", victims.age_groups_case, victims.AGE_GROUPS_CASE_DUCKDB),
    ("age_groups_udf", victims.age_groups_udf, victims.AGE_GROUPS_UDF_DUCKDB),
    ("age_groups_by_area", victims.age_groups_by_area, victims.AGE_GROUPS_BY_AREA_DUCKDB),
    ("age_groups_by_year", victims.age_groups_by_year, victims.AGE_GROUPS_BY_YEAR_DUCKDB),
    ("victims_by_sex_and_age_group", victims.victims_by_sex_and_age_group,
     victims.VICTIMS_BY_SEX_AND_AGE_GROUP_DUCKDB),
    ("mo_code_dictionary", codes.mo_code_dictionary, codes.MO_CODE_DICTIONARY_DUCKDB),
    ("incident_mo_codes", codes.incident_mo_codes, codes.INCIDENT_MO_CODES_DUCKDB),
    ("mo_code_frequency", codes.mo_code_frequency, codes.MO_CODE_FREQUENCY_DUCKDB),
    ("unknown_mo_codes", codes.unknown_mo_codes, codes.UNKNOWN_MO_CODES_DUCKDB),
    ("top_mo_codes_per_area", codes.top_mo_codes_per_area, codes.TOP_MO_CODES_PER_AREA_DUCKDB),
    ("weapon_share_by_area", weapons.weapon_share_by_area, weapons.WEAPON_SHARE_BY_AREA_DUCKDB),
    ("weapon_incidents", weapons.weapon_incidents, weapons.WEAPON_INCIDENTS_DUCKDB),
    ("incident_station_distance", weapons.incident_station_distance,
     weapons.INCIDENT_STATION_DISTANCE_DUCKDB),
    ("weapon_station_distance", weapons.weapon_station_distance,
     weapons.WEAPON_STATION_DISTANCE_DUCKDB),
    ("weapon_incidents_by_year", weapons.weapon_incidents_by_year,
     weapons.WEAPON_INCIDENTS_BY_YEAR_DUCKDB),
    ("nearest_station_any_division", stations.nearest_station_any_division,
     stations.NEAREST_STATION_ANY_DIVISION_DUCKDB),
    ("own_station_nearest_share", stations.own_station_nearest_share,
     stations.OWN_STATION_NEAREST_SHARE_DUCKDB),
    ("station_distance_matrix", stations.station_distance_matrix,
     stations.STATION_DISTANCE_MATRIX_DUCKDB),
    ("unmatched_areas", stations.unmatched_areas, stations.UNMATCHED_AREAS_DUCKDB),
    ("stations_without_incidents", stations.stations_without_incidents,
     stations.STATIONS_WITHOUT_INCIDENTS_DUCKDB),
    ("income_per_person", income.income_per_person, income.INCOME_PER_PERSON_DUCKDB),
    ("income_per_person_parquet", income.income_per_person_parquet, income.INCOME_PER_PERSON_DUCKDB),
    ("income_per_person_cents", income.income_per_person_cents, income.INCOME_PER_PERSON_CENTS_DUCKDB),
    ("income_per_person_top10", income.income_per_person_top10, income.INCOME_PER_PERSON_TOP10_DUCKDB),
    ("zip_coverage", income.zip_coverage, income.ZIP_COVERAGE_DUCKDB),
    ("monthly_incidents_per_area", activity.monthly_incidents_per_area,
     activity.MONTHLY_INCIDENTS_PER_AREA_DUCKDB),
    ("report_delay_by_area", activity.report_delay_by_area, activity.REPORT_DELAY_BY_AREA_DUCKDB),
    ("late_reports_by_year", activity.late_reports_by_year, activity.LATE_REPORTS_BY_YEAR_DUCKDB),
    ("top_crime_codes_per_area", activity.top_crime_codes_per_area,
     activity.TOP_CRIME_CODES_PER_AREA_DUCKDB),
    ("duplicate_reports", activity.duplicate_reports, activity.DUPLICATE_REPORTS_DUCKDB),
    ("extract_overlap", activity.extract_overlap, activity.EXTRACT_OVERLAP_DUCKDB),
    ("incidents_typed", quality.incidents_typed, quality.INCIDENTS_TYPED_DUCKDB),
    ("incident_quarantine", quality.incident_quarantine, quality.INCIDENT_QUARANTINE_DUCKDB),
    ("incident_validation_counts", quality.incident_validation_counts,
     quality.INCIDENT_VALIDATION_COUNTS_DUCKDB),
    ("incidents_latest", quality.incidents_latest, quality.INCIDENTS_LATEST_DUCKDB),
    ("ingest_to_parquet", ingest.ingest_to_parquet, ingest.INGEST_TO_PARQUET_DUCKDB),
    ("incidents_stream_ingest", streaming_jobs.incidents_stream_ingest,
     streaming_jobs.INCIDENTS_STREAM_INGEST_DUCKDB),
    ("closure_counts_stream", streaming_jobs.closure_counts_stream,
     streaming_jobs.CLOSURE_COUNTS_STREAM_DUCKDB),
    ("weapon_incidents_stream", streaming_jobs.weapon_incidents_stream,
     streaming_jobs.WEAPON_INCIDENTS_STREAM_DUCKDB),
    ("age_groups_stream", streaming_jobs.age_groups_stream, streaming_jobs.AGE_GROUPS_STREAM_DUCKDB),
    ("closure_rate_trend_by_area", closure.closure_rate_trend_by_area,
     closure.CLOSURE_RATE_TREND_BY_AREA_DUCKDB),
    ("station_load", stations.station_load, stations.STATION_LOAD_DUCKDB),
    ("weapon_incidents_monthly", weapons.weapon_incidents_monthly, weapons.WEAPON_INCIDENTS_MONTHLY_DUCKDB),
    ("victim_descent_by_area", victims.victim_descent_by_area, victims.VICTIM_DESCENT_BY_AREA_DUCKDB),
    ("victim_cube", victims.victim_cube, victims.VICTIM_CUBE_DUCKDB),
    ("division_name_matches", stations.division_name_matches, stations.DIVISION_NAME_MATCHES_DUCKDB),
    ("repeat_victimisation", timelines.repeat_victimisation, timelines.REPEAT_VICTIMISATION_DUCKDB),
    ("incident_bursts", timelines.incident_bursts, timelines.INCIDENT_BURSTS_DUCKDB),
    ("open_reports_by_day", timelines.open_reports_by_day, timelines.OPEN_REPORTS_BY_DAY_DUCKDB),
    ("report_delay_quantiles", timelines.report_delay_quantiles, timelines.REPORT_DELAY_QUANTILES_DUCKDB),
]

# Ties to even at two decimals may differ by one in the last digit between engines.
TOLERANCE = {"income_per_person_cents": 0.0100001}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    actual = job(spark, data_dir).collect()
    expected = run_duckdb(data_dir, sql)
    assert_same_rows(actual, expected, TOLERANCE.get(name, 1e-9))
