"""Token counts against a search of every way to cut a word."""

import os
import random

from blotter.llm.token_counts import MODEL_FILE, Pieces, count_tokens


def slow_count(pieces, text):
    """(score, tokens) of the best cut, trying all."""
    if not text:
        return 0.0, 0
    size = len(text[0].encode())
    ways = [(size * pieces.byte_score, size, 1)]
    ways += [(pieces.scores[text[:n]], 1, n) for n in range(1, len(text) + 1) if text[:n] in pieces.scores]
    return max(((s + rest, t + more) for s, t, n in ways for rest, more in [slow_count(pieces, text[n:])]),
               key=lambda x: x[0])


def test_counts_match_a_full_search(spark):
    pieces = Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    rng = random.Random(8)
    words = ["".join(rng.choices("theandioné中", k=rng.randint(1, 9))) for _ in range(300)]
    want = {w: slow_count(pieces, "▁" + w)[1] for w in words}
    assert pieces.count_tokens(set(words)) == want
    texts = [None, "", " \n", " ".join(words), "the " * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = [r.n_tokens for r in count_tokens(docs, pieces).orderBy("doc_id").collect()]
    assert got == [0, 0, 0, sum(want[w] for w in words), 50_000]
    assert count_tokens(docs.limit(0), pieces).count() == 0
