"""Block or allow URLs by a list of rules, and learn what the list doesn't say.

URLs that the list decides are the labels. FP-growth finds combinations of URL
tokens that occur with a verdict; those with enough support and confidence judge
the other URLs. A rule is looked up by its rarest token.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import tables

BLOCK, ALLOW = "block", "allow"
#: Verdicts by host and path; a rule also holds for subdomains, and the longest one wins.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
#: Least share of the labelled URLs that a token combination occurs in, and that agree with its verdict.
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9
#: Fewer URLs than this are no evidence for a rule, however few are labelled.
MIN_URLS = 10
_VERDICT = "verdict="


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def listed(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith("." + site)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Labels of the host, parts of the path with digits as 0, and names of query fields."""
    def named(prefix: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(prefix), p))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    return F.array_sort(F.array_distinct(F.concat(
        named("host=", F.split(host, r"\.")), named("path=", F.split(F.regexp_replace(path, r"\d+", "0"), "/")),
        named("query=", F.transform(F.split(query, "&"), lambda f: F.substring_index(f, "=", 1))))))


def token_classes(labelled: DataFrame) -> DataFrame:
    """token, item for each token of ``labelled`` (tokens): tokens that occur in exactly the same URLs share an item.

    A rule on one of them is as good as a rule on any of the others, so one item
    for all finds the same rules, and many parts that always come together don't
    multiply the combinations.
    """
    # Equal sums of the URLs' hashes mean equal occurrences, without gathering them.
    where = F.sum(F.xxhash64("tokens").cast("decimal(38,0)"))
    found = labelled.select("tokens", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), where.alias("where"))
    return found.join(found.groupBy("n", "where").agg(F.min("token").alias("item")), ["n", "where"]).select("token", "item")


def with_items(urls: DataFrame, classes: DataFrame) -> DataFrame:
    """tokens, items for each distinct set of tokens in ``urls`` with a known one."""
    return (urls.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(classes, "token")
            .groupBy("tokens").agg(F.collect_set("item").alias("items")))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
         min_urls: int = MIN_URLS) -> DataFrame:
    """Rules from ``labelled`` (items, verdict): item to look up, needs, verdict, confidence, support."""
    schema = "item string, needs array<string>, verdict string, confidence double, support double"
    rows = labelled.count()
    if rows < min_urls:
        return labelled.sparkSession.createDataFrame([], schema)
    items = labelled.select(F.array_append("items", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_urls / rows), minConfidence=min_confidence).fit(items)
    rules = (model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT))
             .select(F.col("antecedent").alias("needs"), F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
                     "confidence", "support"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rarest = (rules.withColumn("item", F.explode("needs")).join(single, "item")
              .groupBy("needs", "verdict", "confidence", "support").agg(F.min_by("item", F.struct("freq", "item")).alias("item")))
    return tables.stored(rarest.select("item", "needs", "verdict", "confidence", "support"), "url_rules")


def judge(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """tokens, learned for each row of ``sets`` (tokens, items) that a mined rule fits.

    The most confident rule decides, then the one with most support.
    """
    known = F.forall("needs", lambda t: F.array_contains("items", t))
    return (sets.withColumn("item", F.explode("items")).join(rules, "item").where(known)
            .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("learned")))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    ``rule`` is the listed rule that decides, or null where the verdict is
    learned. URLs that nothing is known about, null ones too, are allowed.
    """
    host, path = host_and_path(F.col("url"))
    urls = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
            .withColumn("rule", listed(F.col("host"), F.col("path"), rules))
            .withColumn("tokens", url_tokens(F.col("host"), F.col("path"), F.col("url"))).drop("url"))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    urls = tables.stored(urls.withColumn("verdict", by_rule), "url_tokens")
    labelled = urls.where("verdict is not null")
    classes = tables.stored(token_classes(labelled), "url_token_classes")
    known = labelled.select("tokens", "verdict").join(with_items(labelled, classes), "tokens")
    learned = judge(with_items(urls.where("verdict is null"), classes), mine(known))
    return (urls.join(learned, "tokens", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "learned", F.lit(ALLOW)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by its URL."""
    return filter_urls(tables.pages(spark, data_dir))
