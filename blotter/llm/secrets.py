"""Find credentials in texts and tell live-looking ones from copied examples.

Candidates are found by their form. How many owners and repositories hold the
same value, over the whole corpus, then decides: a value that many owners have
is an example that gets copied around, one that stays with its owner looks live.
Random-looking tokens without a telling name or prefix only count as secrets if
they stay with few owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import tables

#: Kinds in order: pattern, group that holds the credential, and its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"[A-Za-z0-9_-]{24,}", 0, 24),
}
#: What a random-looking token holds besides its length.
MIXED = (r"[0-9]", r"[a-z]", r"[A-Z]")
#: A value found with more owners than this is a copied example.
MAX_OWNERS = 2
MASK = "[secret]"


def _found(text: Column, kind: str) -> Column:
    """Matches of a kind in order: kind, letters before it since the last match, its length and value.

    Splitting at a pattern gives the texts between its matches, so the two lists
    together say where each match is.
    """
    pattern, group, _ = KINDS[kind]
    number = list(KINDS).index(kind)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda before, match: F.struct(
        F.lit(number).alias("kind"), F.length(before).alias("before"), F.length(match).alias("length"),
        (F.regexp_extract(match, pattern, group) if group else match).alias("value")))
    # Most texts have no match; a search for one is cheaper than both lists.
    return F.when(text.rlike(pattern), pairs).otherwise(F.array().cast(
        "array<struct<kind:int,before:int,length:int,value:string>>"))


def spans(candidates: DataFrame) -> DataFrame:
    """Columns row, kind, start, end (code points, end exclusive), value for each match that is long enough.

    ``candidates`` has row and text.
    """
    found = F.concat(*(_found(F.col("text"), kind) for kind in KINDS))
    in_order = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*(F.lit(least) for _, _, least in KINDS.values())), F.col("kind") + 1)
    random = F.lit(True)
    for part in MIXED:
        random = random & F.col("value").rlike(part)
    return (candidates.select("row", F.posexplode(found).alias("nth", "one")).select("row", "nth", "one.*")
            .where("length is not null")
            .withColumn("end", F.sum(F.col("before") + F.col("length")).over(in_order))
            .withColumn("start", F.col("end") - F.col("length"))
            .where((F.length("value") >= least) & ((F.col("kind") < list(KINDS).index("opaque")) | random))
            .select("row", "kind", "start", "end", "value"))


def _has_candidate(text: Column) -> Column:
    """Whether a text may hold a secret; false for null."""
    out = F.lit(False)
    for pattern, _, _ in KINDS.values():
        out = out | text.rlike(pattern)
    return F.coalesce(out, F.lit(False))


def scan(docs: DataFrame, kept: Column, owner: Column, repository: Column, max_owners: int = MAX_OWNERS
         ) -> tuple[DataFrame, DataFrame]:
    """Secrets in column ``text`` of ``docs``.

    Returns all documents (row, what is to be ``kept`` of them, and their text if
    it holds candidates) and the secrets: row, kind (number in KINDS), start, end,
    value, owners, repositories and live. All matches of named kinds are secrets;
    random-looking tokens are if they are live, that is found with at most
    ``max_owners`` owners. Null counts as one owner or repository like others.
    """
    rows = tables.stored(docs.select(
        F.monotonically_increasing_id().alias("row"), kept.alias("kept"),
        F.when(_has_candidate(F.col("text")), F.col("text")).alias("text"), F.struct(owner.alias("x")).alias("owner"),
        F.struct(repository.alias("x")).alias("repository")), "secret_texts")
    held = rows.where("text is not null")
    found = tables.stored(spans(held.select("row", "text")).withColumn("hash", F.sha2("value", 256)), "secret_spans")
    # Repeats go before the count, so the copies of one value never meet in one task.
    spread = (found.join(held.select("row", "owner", "repository"), "row")
              .select("hash", "owner", "repository").distinct()
              .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = found.join(spread, "hash").withColumn("live", F.col("owners") <= max_owners).drop("hash")
    return (rows.select("row", "kept", "text"),
            judged.where((F.col("kind") < list(KINDS).index("opaque")) | F.col("live")))


def _listed(wanted: Column) -> Column:
    """The wanted spans of a group as kind:start:end, by start, then kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    places = F.array_sort(F.collect_list(F.when(wanted, F.struct("start", "kind", "end"))))
    return F.array_join(F.transform(places, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, places, and how many look live.

    A source is an owner and each of its documents a repository. Texts that are
    null or hold no secret have zeros and empty lists.
    """
    docs = tables.documents(spark, data_dir).select("doc_id", "text", "source")
    rows, found = scan(docs, F.col("doc_id"), F.col("source"), F.col("doc_id"))
    named = F.col("kind") < list(KINDS).index("opaque")
    counts = {f"n_{kind}": F.count_if(F.col("kind") == k) for k, kind in enumerate(KINDS) if kind != "opaque"}
    by_row = found.groupBy("row").agg(*(c.alias(n) for n, c in counts.items()), _listed(named).alias("base"),
                                      _listed(F.lit(True)).alias("spans"), F.count_if("live").alias("n_live"))
    return (rows.select("row", F.col("kept").alias("doc_id")).join(by_row, "row", "left")
            .select("doc_id", *(F.coalesce(n, F.lit(0)).alias(n) for n in counts),
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans"), F.coalesce("n_live", F.lit(0)).alias("n_live")))


def without_live_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (columns of documents) with live-looking credentials masked in the text.

    Every place of such a value in its document is masked, and n_chars follows.
    Copied examples stay, and so do all documents.
    """
    rows, found = scan(docs, F.struct("*"), F.col("source"), F.col("doc_id"))
    longest_first = F.transform(F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), False),
                                lambda v: v["value"])
    values = found.where("live").groupBy("row").agg(longest_first.alias("values"))
    text = F.aggregate("values", F.col("text"), lambda t, v: F.replace(t, v, F.lit(MASK)))
    masked = (rows.where("text is not null").join(values, "row", "left").withColumn("text", F.coalesce(text, "text")).drop("values")
              .unionByName(rows.where("text is null").withColumn("text", F.col("kept.text"))))  # these aren't shuffled
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*(new.get(c, F.col(f"kept.`{c}`")).alias(c) for c in docs.columns))
