"""Relational operators on small made-up frames."""

import pytest
from pyspark.sql import functions as F

from blotter.operators import relational as rel


def test_join_null_safe_matches_null_key_parts(spark):
    left = spark.createDataFrame([(2015, "A", 1), (2015, None, 2), (None, "B", 3)], "y int, a string, n int")
    right = spark.createDataFrame([(2015, "A", 10), (2015, None, 20), (None, "B", 30), (2016, "A", 40)],
                                  "y int, a string, m int")
    got = sorted((tuple(r) for r in rel.join_null_safe(left, right, ["y", "a"]).collect()), key=str)
    assert got == sorted([(2015, "A", 1, 10), (2015, None, 2, 20), (None, "B", 3, 30)], key=str)


def test_union_by_position_checks_column_order(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2, "y")], "n int, s string")
    assert rel.union_by_position([a, b, a]).count() == 3
    with pytest.raises(ValueError):
        rel.union_by_position([a, b.select("s", "n")])


def test_top_k_from_list_ranks_by_score_then_name(spark):
    df = spark.createDataFrame([(2015, [(-0.5, "B"), (-1.0, "A"), (-0.5, "AA"), (0.0, "C")])],
                               "year int, areas array<struct<neg:double,name:string>>")
    got = [(r.rank, r.value["name"]) for r in rel.top_k_from_list(df, "areas", 3).collect()]
    assert got == [(1, "A"), (2, "AA"), (3, "B")]


def test_top_n_per_group_equals_top_k_from_list(spark, data_root):
    from blotter.plans import closure
    summary = closure.closure_rate_by_year_area(spark, f"{data_root}/odd")
    by_window = closure.top_closure(summary, 3, rank_on_rounded=False)
    lists = summary.groupBy("year").agg(F.collect_list(F.struct(
        (-(F.col("closed_cases") / F.col("total_cases"))).alias("neg"), F.col("area_name").alias("name"))).alias("l"))
    by_list = rel.top_k_from_list(lists, "l", 3).select("year", "rank", F.col("value")["name"].alias("area_name"))
    a = by_window.select("year", "rank", "area_name")
    assert a.exceptAll(by_list).count() == 0 and by_list.exceptAll(a).count() == 0


def test_broadcast_if_small_respects_bound(spark):
    df = spark.range(10)
    small = rel.broadcast_if_small(df, 10).join(spark.range(100), "id")
    big = rel.broadcast_if_small(df, 5).join(spark.range(100), "id")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert small.count() == big.count() == 10


def test_bounded_rows_never_exceeds_bound(spark):
    assert rel.bounded_rows(spark.range(5), 5) is not None
    assert rel.bounded_rows(spark.range(6), 5) is None
