"""Physical-plan properties that matter at scale: pruning, pushdown, no Python on the
hot path, no cartesian products, one scan per extract."""

import pytest

from blotter.plans import activity, approx, closure, codes, income, stations, victims, weapons


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = [closure.closure_rate_by_year_area, closure.closure_rate_by_area, victims.age_groups,
        victims.age_groups_case, codes.mo_code_frequency, codes.top_mo_codes_per_area,
        weapons.weapon_share_by_area, weapons.incident_station_distance, weapons.weapon_incidents,
        stations.nearest_station_any_division, stations.own_station_nearest_share,
        stations.station_distance_matrix, income.income_per_person, activity.duplicate_reports,
        activity.extract_overlap, approx.distinct_mo_codes_per_area_approx]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian_product(spark, data_root, job):
    p = plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_only_the_udf_job_runs_python(spark, data_root):
    p = plan(victims.age_groups_udf(spark, f"{data_root}/sf0.001"))
    assert "ArrowEvalPython" in p


def test_scan_reads_only_needed_columns_and_pushes_null_filter(spark, data_root):
    text = formatted(closure.closure_rate_by_year_area(spark, f"{data_root}/sf0.001"))
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(read_schemas) == 2
    for line in read_schemas:
        assert line == "ReadSchema: struct<date_occ:string,area_name:string,status_desc:string>"
    assert "PushedFilters: [IsNotNull(area_name)]" in text


def test_closure_scans_each_extract_once(spark, data_root):
    text = formatted(closure.closure_rate_by_year_area(spark, f"{data_root}/sf0.001"))
    assert text.count("crimes_2010_2019.parquet") == 1
    assert text.count("crimes_2020_present.parquet") == 1


def test_weapon_test_needs_no_join(spark, data_root):
    p = plan(weapons.weapon_share_by_area(spark, f"{data_root}/sf0.001"))
    assert "Join" not in p


def test_station_candidates_are_broadcast(spark, data_root):
    p = plan(weapons.incident_station_distance(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in p


@pytest.mark.parametrize("job", [stations.nearest_station_any_division, stations.own_station_nearest_share,
                                 stations.station_load, weapons.weapon_station_distance],
                         ids=lambda j: j.__name__)
def test_generated_code_compiles(spark, data_root, job):
    """With code-generation fallback off, a stage whose generated code fails to
    compile raises instead of silently running interpreted."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        job(spark, f"{data_root}/sf0.001").write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
