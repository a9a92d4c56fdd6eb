"""Bottom-k sketches, against exact sets of shingles."""

import random

from pyspark.sql import functions as F

from blotter.llm import sketches as sk


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_are_near_the_truth(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        words = [str(rng.randint(0, 10**6)) for _ in range(rng.choice([0, 1, 4, 5, 30, 900, 3000]))]
        cut = rng.randint(0, len(words))
        rows.append((i, " ".join(words), " ".join(words[:cut] + [str(rng.random()) for _ in range(cut // 3)]), 1))
    rows += [(100, None, "", 1), (101, " \t a  b\n", "a b", 1), (102, "w " * 50_000, "w w w w w", 1)]
    docs = spark.createDataFrame(rows, "id long, a string, b string, hash int")
    a, b = F.col("a"), F.col("b")
    out = sk.compared(docs, ["a", "b"]).select(
        "id", sk.resemblance(a, b).alias("r"), sk.containment(b, a).alias("c"), sk.distinct_shingles(a).alias("n"),
        sk.as_text(a).alias("print")).collect()
    assert len(out) == len(rows)
    for r, (_, x, y, _) in zip(sorted(out), rows):
        x, y = shingles(x), shingles(y)
        assert abs(r.r - (len(x & y) / len(x | y) if x | y else 1)) < 0.17
        assert abs(r.c - (len(x & y) / len(y) if y else 1)) < 0.3
        assert abs(r.n - len(x)) <= 0.35 * len(x)
        assert len(r.print) == 8 * min(len(x), sk.K)


def test_parts_merge_into_the_whole(spark):
    rng = random.Random(9)
    rows = [(i % 3, [rng.randrange(sk.TOP) for _ in range(rng.randint(0, 200))]) for i in range(40)]
    given = [(g, sorted(set(h))[:sk.K]) for g, h in rows]
    merged = dict(sk.merged_by(spark.createDataFrame(given, "g int, sketch array<long>"), ["g"]).collect())
    for g in range(3):
        assert merged[g] == sorted({h for k, hs in given if k == g for h in hs})[:sk.K]
