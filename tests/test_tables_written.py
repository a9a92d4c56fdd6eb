"""Jobs that write tables: the Parquet ingest round trip and the keyed merge."""

import os

from pyspark.sql import functions as F

from blotter.plans import income, quality
from blotter.sources import ingest, storage, tables


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_round_trip(spark, data_root, scratch):
    src = f"{data_root}/odd"
    folder = ingest.ingest(spark, src, scratch)
    assert storage.is_complete(spark, folder)
    for name, table in ingest.DATASETS.items():
        copy = spark.read.parquet(f"{folder}/{name}")
        original = ingest.raw_input(spark, src, name)
        assert copy.schema == original.schema
        assert same_multiset(copy, original), name
    codes = spark.read.parquet(f"{folder}/mo_codes")
    assert codes.columns == ["mo_code", "description"]
    counts = {r.dataset: r.rows for r in ingest.written_counts(spark, folder, list(ingest.DATASETS)).collect()}
    assert counts == {n: tables.read_table(spark, src, t).count() for n, t in ingest.DATASETS.items()}


def test_ingest_rerun_supersedes_previous_copies(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    first = ingest.ingest(spark, src, scratch)
    second = ingest.ingest(spark, src, scratch)
    assert first != second and os.path.isdir(first)
    assert ingest.latest_copies(spark, scratch) == second


def test_income_from_copies_equals_raw(spark, data_root):
    src = f"{data_root}/odd"
    a = income.income_per_person(spark, src)
    b = income.income_per_person_parquet(spark, src)
    assert same_multiset(a, b)


def latest_rows(spark, table_dir):
    return quality.read_latest(spark, table_dir).select(*quality.LATEST_COLUMNS)


def test_merge_is_idempotent_and_order_free(spark, data_root, scratch):
    src = f"{data_root}/odd"
    early = tables.read_extract(spark, src, "2010_2019")
    late = tables.read_extract(spark, src, "2020_present")
    forward = f"{scratch}/forward"
    quality.merge_extract(spark, forward, early)
    quality.merge_extract(spark, forward, late)
    once = latest_rows(spark, forward)
    quality.merge_extract(spark, forward, late)
    assert same_multiset(once, latest_rows(spark, forward))
    backward = f"{scratch}/backward"
    quality.merge_extract(spark, backward, late)
    quality.merge_extract(spark, backward, early)
    assert same_multiset(once, latest_rows(spark, backward))
    distinct = early.unionByName(late).select("dr_no").distinct().count()
    assert once.count() == distinct == once.select("dr_no").distinct().count()


def test_interrupted_merge_leaves_last_complete_version(spark, data_root, scratch):
    src = f"{data_root}/odd"
    early = tables.read_extract(spark, src, "2010_2019")
    table = f"{scratch}/kept"
    done = quality.merge_extract(spark, table, early)
    # A version folder without a completion marker, as a stopped merge leaves it.
    early.limit(3).write.parquet(f"{table}/99999999T999999999999Z-partial")
    assert storage.latest_complete(spark, table) == done
    quality.merge_extract(spark, table, early)
    assert same_multiset(latest_rows(spark, table), spark.read.parquet(done).select(*quality.LATEST_COLUMNS))


def test_latest_prefers_later_extract(spark, data_root):
    src = f"{data_root}/sf0.01"
    got = quality.incidents_latest(spark, src)
    late_keys = tables.read_table(spark, src, "crimes_2020_present").select("dr_no").distinct()
    from_late = got.join(late_keys, "dr_no", "left_semi")
    assert from_late.where(F.col("extract") != "2020_present").count() == 0


def test_typed_table_prunes_years(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    rows = quality.incidents_typed(spark, d, out_dir=scratch)
    assert rows.count() == tables.read_incidents(spark, d).count()
    typed_table = quality.read_typed(spark, f"{scratch}/incidents_typed")
    one_year = typed_table.where(F.col("year") == 2015)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert one_year.count() == rows.where(F.col("year") == 2015).count()
    assert typed_table.where(F.col("year").isNull()).count() == rows.where(F.col("year").isNull()).count()
