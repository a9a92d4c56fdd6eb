"""Near duplicates by SimHash, against a comparison of every two rows."""

import random

import numpy as np
import pytest
import xxhash

from blotter.llm import simhash


def slow_fingerprint(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, radius):
    """Smallest id reachable over close fingerprints, from a comparison of all pairs."""
    close = [(a, b) for a, x in prints for b, y in prints if (x ^ y).bit_count() <= radius]
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, b in close:
            if root[b] < root[a]:
                root[a], changed = root[b], True
    return root


def test_texts_match_the_definition(spark):
    rng = random.Random(5)
    words = ["Ab", "cd", "É", "ef g", "x", "Y", "Zed"]
    texts = [None, "", " \t\n", "One", "one", "a b", "A\x0bB\x0cc  d", "x" * 100_000, "é " * 30_000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(120)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "taken", 1) for i, t in rows], "doc_id long, text string, fp string, id int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{f:016x}" for i, f in prints}
    assert {i: r.component_id for i, r in got.items()} == slow_components(prints, 2)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_join_all_close_fingerprints(spark, radius):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    # A crowd around one fingerprint, chains that leave it, and strangers.
    crowd = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(350)}
    chain, at = set(), rng.getrandbits(64)
    for b in range(40):
        at ^= 1 << b
        chain.add(at)
    prints = list(enumerate(sorted(crowd | chain | {rng.getrandbits(64) for _ in range(50)})))
    table = spark.createDataFrame([(i, simhash._signed(f)) for i, f in prints], "id long, fp long")
    found = dict(simhash.components(simhash.close_links(table, radius)).collect())
    assert {i: found.get(i, i) for i, _ in prints} == slow_components(prints, radius)


def test_plan_shares_out_the_radius():
    bits = np.random.default_rng(1).integers(0, 2, (4000, 64)).astype(float)
    for rows in (10, 10**6, 10**10):
        for radius in range(4):
            probes = simhash.plan_probes(bits.T @ bits * (rows / 4000), rows, radius)
            assert sum(p.differ + 1 for p in probes) == radius + 1
            used = [b for p in probes for b in p.bits]
            assert len(used) == len(set(used))


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (9, "q"), (None, "r s t")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == [(7, 7), (7, 7), (9, 9), (None, 7), (None, None)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
    assert simhash.one_of_each_group(docs).count() == 5


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "The same text twice"), (1, "the SAME text twice"), (5, "Another one here now")],
                                 "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == [1, 5]
