"""URL rules worked out by hand, and verdicts learned from them."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from blotter.llm import url_filter


def test_listed_rules(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme.net/": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, None), "http://net/x": ("net", "/x", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://bexample.com/de/": ("bexample.com", "/de/", None, None),
        "x://example.com/de/?http://a.org/fr/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://é.org/fr/ä": ("é.org", "/fr/ä", "org/fr/", "allow"),
        "https://org/FR/": ("org", "/FR/", None, None), "http://#a": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    for r, (host, path, rule, verdict) in zip(url_filter.filter_urls(pages).orderBy("page_id").collect(), cases.values()):
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ("block", "allow") and verdict in (None, r.verdict)
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_verdicts_are_learned_from_the_list(spark):
    rules = {"bad.org/": "block", "good.org/": "allow"}
    urls = [f"http://{'bad' if i % 2 else 'good'}.org/{'casino' if i % 2 else 'news'}/{i}" for i in range(200)]
    urls += ["http://new.com/casino/5", "http://new.com/news/7", "http://new.com/other/"]
    found = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert [r.verdict for r in found.orderBy("page_id").collect()[-3:]] == ["block", "allow", "allow"]


def slow_verdict(tokens, labelled, min_urls, min_confidence):
    """The verdict of the best rule among all combinations of a URL's tokens; null without any."""
    best = set()
    for size in range(1, len(tokens) + 1):
        for needs in combinations(tokens, size):
            verdicts = [v for t, v in labelled if set(needs) <= set(t)]
            for v in set(verdicts):
                n = verdicts.count(v)
                if n >= min_urls and n / len(verdicts) >= min_confidence:
                    best.add((n / len(verdicts), n / len(labelled), v))
    return max(best)[2] if best else None


def test_rules_match_a_full_search(spark):
    rng = random.Random(6)
    # "e" and "f" always come together where labels are known, and apart elsewhere.
    sets = [sorted({*rng.sample("abcd", rng.randint(1, 3)), *("ef" if rng.random() < 0.4 else "")}) for _ in range(120)]
    labelled = [(t, "block" if ("a" in t) != (rng.random() < 0.04) or "e" in t else "allow") for t in sets]
    others = [["e"], ["f", "x"], ["a"], ["b"], ["b", "c"], ["x"], ["a", "b", "c", "d", "e", "f"], [], ["a"]]
    table = lambda rows: spark.createDataFrame(rows, "tokens array<string>, verdict string")
    known, new = table(labelled), table([(t, None) for t in others])
    classes = url_filter.token_classes(known)
    rules = url_filter.mine(known.join(url_filter.with_items(known, classes), "tokens"), min_urls=10)
    found = {tuple(r.tokens): r.learned for r in url_filter.judge(url_filter.with_items(new, classes), rules).collect()}
    want = {tuple(t): slow_verdict(t, labelled, 10, url_filter.MIN_CONFIDENCE) for t in others}
    assert found == {t: v for t, v in want.items() if v}


def test_many_query_fields(spark):
    rules = {"bad.org/": "block", "good.org/": "allow"}
    fields = "&".join(f"field{k}={k}" for k in range(40))
    urls = [f"http://{'bad' if i % 2 else 'good'}.org/{i}?{fields if i % 4 == 1 else ''}" for i in range(200)]
    urls += ["http://new.com/?field7=1", "http://new.com/" + "a" * 100_000, "http://new.com/?field7=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("taken"))
    found = url_filter.filter_urls(pages, rules).orderBy("page_id").collect()
    assert [r.verdict for r in found[-3:]] == ["block", "allow", "block"]
