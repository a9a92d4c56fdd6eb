"""Collocations against counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

from blotter.llm.collocations import collocations


def slow_collocations(docs, min_count, phrases):
    counts = defaultdict(Counter)
    for lang, text in docs:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        best = []
        for p, a in often.items():
            longer = [c for q, c in often.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if any(100 * c >= 50 * a for c in longer):
                continue
            cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-cut[0], -a, " ".join(p).encode(), f[p[:cut[1]]], f[p[cut[1]:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(best)[:phrases], 1)]
    return out


def test_matches_a_full_count(spark):
    rng = random.Random(4)
    words = ["The", "the", "é", "x y", "new york", "z", "QUEEN", "q\t r", "中", "ü ü", "new york city"]
    ends = [" ", " ", " ", " ", ", ", "\n", ". ", "!?", "  "]
    docs = [(rng.choice(["en", "en", "de", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 40))))
            for _ in range(300)]
    docs += [("en", None), ("en", ""), ("fr", "one"), (None, " \t\n"), ("en", "so it goes " * 9000)] + [docs[0]] * 20
    table = spark.createDataFrame([(*d, "taken", 5) for d in docs], "lang string, text string, phrase string, n int").repartition(5)
    for phrases in (2000, 7):
        got = [tuple(r) for r in collocations(table, min_count=10, phrases=phrases).collect()]
        assert sorted(got) == sorted(slow_collocations(docs, 10, phrases))
    assert collocations(table.limit(0)).count() == 0


def test_large_counts_are_scored_exactly(spark):
    from pyspark.sql import functions as F

    from blotter.llm.collocations import score
    a, left, right = 3_000_000_000_001, 3_000_000_000_007, 4_000_000_000_003
    row = spark.range(1).select(score(F.lit(a), F.lit(left), F.lit(right)).alias("s")).first()
    assert row.s == 1_000_000 * a * a // (left * right)
