"""The whole corpus pipeline on a small corpus worked out by hand. All texts and credentials are made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from blotter.llm import secrets

ITEM = "which gas do green plants take up from the air when they grow in bright light"
SECRET = "Zk4Qw8Lm2Xc6Vb0Nj5Hg"
COPIED = "Ab1Cd2Ef3Gh4Ij5Kl6Mn"


def corpus():
    """Documents by what should become of them."""
    rng = random.Random(3)
    english = "the house and river with old people walking through green fields of summer when rain falls".split()
    french = "la maison et le fleuve avec des gens qui marchent dans les champs verts quand il pleut".split()
    say = lambda words, n: " ".join(rng.choice(words) + rng.choice(["", "", "s"]) for _ in range(n))
    clean = [(i, say(french if i % 3 == 0 else english, 120), "fr" if i % 3 == 0 else "en", f"site{i % 3}")
             for i in range(60)]
    copies = [(100 + i, clean[7][1], "en", "site1") for i in range(5)]
    leaks = [(200, f"{say(english, 40)} {ITEM} {say(english, 40)}", "en", "site0"), (201, ITEM.upper(), None, None)]
    silent = [(300, None, "en", "site0"), (301, "", "en", "site0"), (302, "12 34 -- 56", "en", "site2")]
    secret = [(400, f"{say(english, 60)} password={SECRET} {say(english, 60)}", "en", "site0")]
    secret += [(401 + i, f"{say(english, 80)} password={COPIED} {say(english, 80)}", "en", f"site{i}") for i in range(3)]
    wrong_label = [(500, say(french, 150), "en", "site0")]
    return clean, copies, leaks, silent, secret, wrong_label


def test_each_stage_takes_effect(spark, scratch):
    clean, copies, leaks, silent, secret, wrong_label = corpus()
    rows = [r for part in corpus() for r in part]
    spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, scratch).collect()

    kept = {r.doc_id for r in mix}
    alike = {7} | {r[0] for r in copies}
    whole = {r[0]: r[3] for part in (clean, secret, wrong_label) for r in part if r[0] not in alike}
    assert not kept & {r[0] for r in leaks + silent}
    assert len(kept & alike) <= 1 and kept <= set(whole) | alike
    # The first source has most weight, so all of it is in the mix; of the others, less than they hold.
    assert kept >= {i for i, source in whole.items() if source == "site0"}
    words = Counter()
    for r in mix:
        words[r.source] += len(r.text.split())
    assert [words[f"site{k}"] / words.total() for k in range(3)] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=1e-3)

    texts = {r[0]: r[1] for r in rows}
    masked = [r.text for r in mix if r.doc_id == 400]
    assert not any(SECRET in t for t in masked) and any(secrets.MASK in t for t in masked)
    assert all(r.text in texts[r.doc_id] for r in mix if r.doc_id != 400)
    assert {r.lang for r in mix if r.doc_id == 500} == {"fr"}
    assert all(r.lang == ("fr" if r.doc_id % 3 == 0 else "en") for r in mix if r.doc_id < 60)
    assert all(r.n_chars == len(r.text) for r in mix)
