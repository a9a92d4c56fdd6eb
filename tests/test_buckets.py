"""A merge into a bucketed table rewrites only what it touches."""

from pyspark.sql import functions as F

from blotter.plans import quality
from blotter.sources import buckets, storage, tables
from small_tables import incident, write_tables


def test_small_merge_leaves_other_buckets_untouched(spark, data_root, scratch):
    early = tables.read_extract(spark, f"{data_root}/odd", "2010_2019")
    table = f"{scratch}/kept"
    first = quality.merge_extract(spark, table, early)
    before = buckets.layout(spark, table)
    assert len(before["folders"]) == buckets.BUCKETS
    files = {b: storage.file_states(spark, f"{first}/bucket={b}") for b in before["folders"]}
    some = early.select("dr_no").distinct().orderBy("dr_no").limit(2)
    changed = early.join(some, "dr_no").withColumns({"extract": F.lit("2020_present"), "status": F.lit("ZZ")}).select(early.columns)
    second = quality.merge_extract(spark, table, changed)
    after = buckets.layout(spark, table)
    moved = {b for b in after["folders"] if after["folders"][b] != before["folders"][b]}
    hit = {str(r[0]) for r in some.select(buckets.bucket_of("dr_no", buckets.BUCKETS)).collect()}
    assert moved == hit and set(storage.child_folders(spark, second)) == {f"bucket={b}" for b in hit}
    assert all(storage.file_states(spark, f"{first}/bucket={b}") == states for b, states in files.items())
    rows = quality.read_latest(spark, table)
    assert rows.count() == rows.select("dr_no").distinct().count() == early.select("dr_no").distinct().count()
    assert {r.dr_no for r in rows.where("status = 'ZZ'").collect()} == {r.dr_no for r in some.collect()}


def test_merge_of_no_rows_and_unfinished_merges(spark, scratch):
    src = write_tables(spark, early=[incident("1"), incident("2"), incident(None)])
    early = tables.read_extract(spark, src, "2010_2019")
    table = f"{scratch}/kept"
    assert buckets.read(spark, table) is None
    quality.merge_extract(spark, table, early.limit(0))
    assert buckets.read(spark, table).count() == 0
    quality.merge_extract(spark, table, early)
    quality.merge_extract(spark, table, early.limit(0))
    early.write.parquet(f"{table}/99999999T999999999999Z-stopped")
    assert sorted((r.dr_no or "") for r in buckets.read(spark, table).collect()) == ["", "1", "2"]
