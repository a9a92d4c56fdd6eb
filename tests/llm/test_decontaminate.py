"""Leaked benchmark items, against a search of every window."""

import random
from collections import Counter

import numpy as np

from blotter.llm import decontaminate as dc


def slow_leaks(docs, items):
    """The best similarity of any item-sized window, by trying all of them."""
    out = {}
    for doc, text in docs:
        words = dc.words_of(text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        for item, wanted in items:
            known = dc.words_of(wanted)
            known = [tuple(known[i:i + 5]) for i in range(len(known) - 4)]
            for i in range(len(runs) if known else 0):
                alike = dc.similarity(Counter(runs[i:i + len(known)]), Counter(known))
                if alike >= 0.8:
                    out[doc, item] = max(alike, out.get((doc, item), 0))
    return out


def test_leaks_match_a_full_search(spark):
    rng = random.Random(11)
    say = lambda n: [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randint(0, 30))
                     for _ in range(n)]
    items = [(i, " ".join(say(rng.randint(15, 60)))) for i in range(40)] + [(90, "too short"), (91, None), (92, "")]
    docs = [(0, None), (1, ""), (2, "too short")]
    for i, text in items[:40]:
        words = text.split()
        edited = words.copy()
        edited[len(words) // 2] = "changed"
        docs += [(100 + i, " ".join(say(30) + words + say(30))), (200 + i, " ".join(say(5) + edited)),
                 (300 + i, " ".join(words[:len(words) // 2] + say(10))), (400 + i, ", ".join(words).upper()),
                 (500 + i, " ".join(say(3) + words[2:] + say(400)))]
    docs.append((900, " ".join(say(2_000)) + " " + items[3][1]))
    found = dc.leaks(spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int"),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id): r.similarity for r in found}
    want = slow_leaks(docs, items)
    assert len(got) == len(found) and got == want
    assert {r.first_word for r in found if 100 <= r.doc_id < 140} == {30}
    assert {r.doc_id for r in found} >= {100, 400, 900}


def test_windows_try_few_items_of_their_size():
    """50,000 items that share their opening words: a window is compared with hardly any but its own."""
    rng = np.random.default_rng(5)
    hashes = rng.integers(0, 1 << 63, (50_000, 40)).astype(np.uint64)
    hashes[:, :20] = hashes[0, :20]
    hashes[1] = hashes[0]
    items = dc.SameSizeItems(list(enumerate(hashes)))
    for k in (0, 7, 49_999):
        window = np.append(hashes[k, 2:], hashes[5, :2])
        known = np.searchsorted(items.shingles, window)
        found = items.candidates(window, known)
        assert len(found) < 50 and k in found
        assert {i for i, _ in items.search(window, known)} == ({0, 1} if k == 0 else {k})


def test_equal_items_repeated_words_and_long_texts(spark):
    """Ties go to the first window; each of two equal items is found; shingles count as often as they occur."""
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"{item} and {item}"), (2, "w " * 300_000 + item), (3, "go " * 9)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, item), (3, "go " * 12)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in dc.leaks(docs, items).collect()}
    assert found == {(1, 1): (0, 1.0), (1, 2): (0, 1.0), (2, 1): (300_000, 1.0), (2, 2): (300_000, 1.0)}


def test_only_leaking_documents_go(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "x " + item), (2, "clean text"), (None, "no id"), (3, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item)], "item_id long, text string")
    kept = dc.without_leaks(docs, items).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["2", "3", "None"]
    assert dc.without_leaks(docs, items.limit(0)).count() == 4
    assert dc.without_leaks(docs.limit(0), items).count() == 0
