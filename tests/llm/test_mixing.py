"""Mixing sources: targets worked out by hand, whole words, exact quotas."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import mixing


def test_targets_reshare_what_a_source_cannot_take():
    # 5 : 2 : 1 of 160 is 100, 40, 20; the first stops at 30 and leaves 130 to 2 : 1.
    assert mixing.targets([10, 100, 50], [5, 2, 1]) == [30.0, pytest.approx(260 / 3), pytest.approx(130 / 3)]
    assert mixing.targets([], []) == []
    assert mixing.targets([0, 0], [5, 2]) == [0, 0]
    assert mixing.targets([8, 8, 8], [5, 2, 1]) == [15, 6, 3]


def test_split_is_exact():
    quotas = np.array([5000, 3, 0, 977])
    for shards in (1, 2, 7, 30):
        dealt = mixing.split_quotas(quotas, shards, np.random.default_rng(3))
        assert dealt.shape == (4, shards) and (dealt >= 0).all()
        assert (dealt.sum(axis=1) == quotas).all()
        assert np.ptp(dealt.sum(axis=0)) <= 5


def test_split_of_ten_billion_blocks_is_exact():
    quotas = np.array([7_000_000_001, 2_999_999_990, 9, 0])
    for shards in (3, 50):
        dealt = mixing.deal_quotas(quotas, shards, np.random.default_rng(3))
        assert dealt.shape == (4, shards) and (dealt >= 0).all()
        assert (dealt.sum(axis=1) == quotas).all()
    small = np.array([50, 7])
    assert (mixing.deal_quotas(small, 5, np.random.default_rng(1)) == mixing.split_quotas(small, 5, np.random.default_rng(1))).all()
    assert (mixing.deal_quotas(small, 9, np.random.default_rng(1), tree_blocks=10).sum(axis=1) == small).all()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(1 + i % 40)), "en", ["b", "a", None, "é"][i % 4], 1)
            for i in range(400)]
    rows += [(1000, None, None, "a", None), (1001, " \n\t", "en", "empty", 3), (7, rows[7][1], "en", "é", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_taken_words_meet_the_targets(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = mixing.words_taken(spark, scratch).collect()
    assert len(rows) == docs.count()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    weights = dict(zip(["a", "b", "empty", "é", None], [5, 2, 1, 5, 2]))
    order = list(weights)
    assert [target[s] for s in order] == mixing.targets([size[s] for s in order], list(weights.values()))
    again = mixing.words_taken(spark, scratch).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_pieces_cover_each_source_evenly(docs):
    given = docs.select(F.monotonically_increasing_id().alias("row"), docs.doc_id.alias("id"), "text", "source")
    sized, pieces = mixing.mixture(given, block_words=64)
    size = {r.row: r["size"] for r in sized.collect()}
    times = {row: [0] * n for row, n in size.items()}
    for p in pieces.collect():
        for k in range(p["first"], p["first"] + p.words):
            times[p.row][k] += 1
    by_source = defaultdict(set)
    for r in sized.collect():
        by_source[r.source].update(times[r.row])
    assert all(max(t) - min(t) <= 1 for t in by_source.values() if t)


def test_mixed_texts_are_the_pieces(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    out = mixing.mixed_documents(docs).collect()
    assert sum(len(r.text.split()) for r in out) == sum(len((r.text or "").split()) for r in docs.collect())
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in out)
    assert mixing.mixed_documents(docs.limit(0)).collect() == []


def test_mix_does_not_depend_on_partitions(docs):
    some = docs.unionByName(docs.limit(30).withColumn("doc_id", F.lit(None).cast("long")))  # without id, told apart by text
    one, other = (sorted(map(str, mixing.mixed_documents(some.repartition(n, *by)).collect()))
                  for n, by in ((1, ["text"]), (7, ["n_chars"])))
    assert one == other and len(one) > 300
