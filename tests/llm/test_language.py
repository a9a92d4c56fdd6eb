"""Language identification: held-out accuracy, mixed texts, and the best path itself."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import language


def test_held_out_accuracy(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.1")
    known = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(known, "doc_id").collect()
    assert len(rows) == known.count()
    tested = [r for r in rows if r.held_out and r.lang and r.lang_pred != "und"]
    assert len(tested) > 2500
    assert np.mean([r.lang == r.lang_pred for r in tested]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_and_odd_texts(spark):
    english, greek = "the quick brown fox jumps over the lazy dog ", "η γρήγορη καφέ αλεπού πηδάει "
    french = "portez ce vieux whisky au juge blond qui fume "
    rows = [(i, t * 5, lang) for i, (t, lang) in enumerate([(english, "en"), (greek, "el"), (french, "fr")] * 4)]
    model = language.learn(spark.createDataFrame(rows, "id long, text string, lang string"))
    texts = [None, "", "12 345 !?", "the lazy dog", "αλεπού", french + english * 3, "ж", "brown fox " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = [(r.lang_pred, round(r.score, 2)) for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert got[:3] == [("und", 0)] * 3
    assert [g[0] for g in got[3:6]] == ["en", "el", "en"]
    assert 0.6 < got[5][1] < 0.9
    assert got[6][0] in {"en", "el", "fr"} and got[7] == ("en", 1)
    nothing = language.learn(spark.createDataFrame([], "id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_spans_have_the_place_of_each_language(spark):
    english, french = "the quick brown fox jumps over the lazy dog", "portez ce vieux whisky au juge blond qui fume"
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(english, "en"), (french, "fr")] * 9)]
    model = language.learn(spark.createDataFrame(rows, "id long, text string, lang string"))
    texts = [f"😀 İ, {french}. {english}! {french}", None, english, "12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[(r.text[s.start:s.end], s.language) for s in r.spans]
             for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert found == [[(f"İ, {french}", "fr"), (english, "en"), (french, "fr")], [], [(english, "en")], []]


def test_learns_from_a_tiny_share(spark):
    labelled = spark.range(40_000_000).select("id", F.lit("some words").alias("text"), F.lit("en").alias("lang"))
    assert language.learn(labelled, rows=30).languages == ["en"]


def test_filter_keeps_rows_as_they_are(spark):
    rows = [(i, text, "en", "mine") for i, text in enumerate([None, "", "12 !?", "some words", "some words", "more words"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    more = docs.unionByName(docs.selectExpr("doc_id + 6 as doc_id", "text", "lang", "lang_pred"))
    assert sorted(map(tuple, language.in_known_language(more).collect())) == rows[3:] + [(i + 6, *r) for i, *r in rows[3:]]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in language.in_known_language(unlabelled).collect()) == [3, 4, 5]
    assert language.in_known_language(docs.limit(0)).count() == 0


def test_filter_sets_labels_right(spark):
    english, french = "the house and the garden are green " * 4, "la maison et le jardin sont verts " * 4
    rows = [(i, *((english, "en") if i % 2 else (french, "fr"))) for i in range(60)]
    rows += [(100, french, "en"), (101, english, None), (102, "123", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in language.in_known_language(docs).collect()}
    assert got == {i: lang for i, _, lang in rows[:60]} | {100: "fr", 101: "en"}


def test_best_path_beats_every_other():
    rng = np.random.default_rng(2)
    text = np.repeat([0, 2, 3, 7], [1, 6, 3, 5])
    scores = rng.normal(size=(len(text), 3)) * 3
    labels = language.best_path(scores, text, 2.0)
    for k in np.unique(text):
        own, s = labels[text == k], scores[text == k]
        worth = lambda path: sum(s[i, p] for i, p in enumerate(path)) - 2 * sum(a != b for a, b in zip(path, path[1:]))
        assert np.isclose(worth(own), max(map(worth, product(range(3), repeat=len(s)))))
