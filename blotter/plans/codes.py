"""Modus-operandi (MO) codes: the dictionary, the incident-to-code bridge and code counts.

An incident lists its MO codes as space-separated tokens; empty tokens from
doubled or trailing spaces are ignored. A dictionary line is a code, a space
and a description; the code is the text before the first space. The
dictionary is a small dimension: membership tests inline its code set into
the projection after a size check, with a join as the path beyond the bound.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import WEAPON_KEYWORDS, contains_any
from blotter.operators.relational import flag_membership, top_n_per_group
from blotter.plans import duckdb_prelude as duck
from blotter.sources import sinks, storage, tables
from blotter.sources.incidents import incidents


def dictionary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dictionary line: ``mo_code`` and ``description`` (NULL without a space)."""
    return tables.read_mo_codes(spark, data_dir)


def weapon_code_frame(spark: SparkSession, data_dir: str, keywords=WEAPON_KEYWORDS) -> DataFrame:
    """Codes with some line whose lower-cased description contains a keyword."""
    lines = dictionary_lines(spark, data_dir)
    return lines.where(contains_any("description", keywords)).select("mo_code").distinct()


def mo_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct dictionary code: line count, its distinct descriptions in
    code-point order, and whether any of them names a gun or weapon."""
    lines = dictionary_lines(spark, data_dir).where(F.col("mo_code") != "")
    return lines.groupBy("mo_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_set("description")).alias("descriptions"),
        F.coalesce(F.bool_or(contains_any("description", WEAPON_KEYWORDS)),
                   F.lit(False)).alias("is_weapon"),
    )


def incident_codes(spark: SparkSession, data_dir: str, distinct_per_row: bool = False) -> DataFrame:
    """One row per (incident row, listed code): ``dr_no``, ``area_name``, ``mo_code``.

    With ``distinct_per_row`` a code listed twice in one row yields one row.
    """
    df = incidents(spark, data_dir).select("dr_no", "area_name", "mo_codes")
    codes = F.array_distinct("mo_codes") if distinct_per_row else F.col("mo_codes")
    return df.select("dr_no", "area_name", F.explode(codes).alias("mo_code"))


def incident_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge table: each distinct (report number, MO code) pair, flagged when the
    dictionary lacks the code."""
    pairs = incident_codes(spark, data_dir, distinct_per_row=True).select("dr_no", "mo_code").distinct()
    return flag_membership(pairs, "mo_code", dictionary_lines(spark, data_dir), "mo_code",
                           "in_dictionary")


def mo_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed code, the number of distinct reports listing it and whether the
    dictionary knows it. The distinct count is planned as a two-level
    aggregation keyed by (code, report), so a very common code is spread over
    many tasks."""
    codes = incident_codes(spark, data_dir, distinct_per_row=True)
    counts = codes.groupBy("mo_code").agg(F.count_distinct("dr_no").alias("reports"))
    return flag_membership(counts, "mo_code", dictionary_lines(spark, data_dir), "mo_code",
                           "in_dictionary")


def unknown_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed codes missing from the dictionary, with the number of incident rows listing each."""
    counts = (incident_codes(spark, data_dir, distinct_per_row=True)
              .groupBy("mo_code").agg(F.count(F.lit(1)).alias("rows")))
    flagged = flag_membership(counts, "mo_code", dictionary_lines(spark, data_dir), "mo_code",
                              "known")
    return flagged.where(~F.col("known")).select("mo_code", "rows")


def top_mo_codes_per_area(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` codes listed by the most incident rows in each area (ties by code)."""
    codes = incident_codes(spark, data_dir, distinct_per_row=True).where(F.col("area_name").isNotNull())
    counts = codes.groupBy("area_name", "mo_code").agg(F.count(F.lit(1)).alias("incidents"))
    ranked = top_n_per_group(counts, ["area_name"], [F.desc("incidents"), F.asc("mo_code")], n)
    return ranked.select("area_name", F.col("rank").cast("int").alias("rank"), "mo_code", "incidents")


# Reports searched for patterns by one task: some tens of megabytes, however many reports there are.
REPORTS_IN_A_PART = 200_000


def in_parts(reports: DataFrame, total: int) -> DataFrame:
    """``reports`` dealt evenly by number over as many parts as ``total`` rows need."""
    return reports.repartition(max(1, -(-total // REPORTS_IN_A_PART)), "dr_no")


def mo_code_patterns(spark: SparkSession, data_dir: str, one_in: int = 200) -> DataFrame:
    """Sets of two or more codes that at least one report in ``one_in`` lists completely.

    ``lift`` tells how much more often than if the codes were independent. All
    rows of a report count together.
    """
    pairs = incident_codes(spark, data_dir, distinct_per_row=True).select("dr_no", "mo_code")
    reports = sinks.materialize(pairs.groupBy("dr_no").agg(F.collect_set("mo_code").alias("items")),
                                storage.run_folder(spark, "report_codes"))
    total = reports.count()
    least = -(-total // one_in)
    # Half a report less, so that rounding can't lose a set with exactly the least number.
    growth = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total if total else 1.0)
    sets = growth.fit(in_parts(reports, total)).freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").alias("reports"))
    sets = sinks.materialize(sets, storage.run_folder(spark, "code_sets"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("code"),
                                                     (F.col("reports") / total).alias("alone"))
    by_chance = (sets.where(F.size("items") > 1).select("items", "reports", F.explode("items").alias("code"))
                 .join(single, "code").groupBy("items", "reports").agg(F.product("alone").alias("chance")))
    share = F.col("reports") / total
    return by_chance.select(F.array_join("items", " ").alias("codes"), "reports", share.alias("share"),
                            (share / F.col("chance")).alias("lift"))


# DuckDB SQL over views named after the raw tables, stating what
# each MO-code job returns; the test suite compares the jobs with it.
MO_CODE_DICTIONARY_DUCKDB = duck.with_ctes(duck.DICTIONARY, body="""
SELECT mo_code, COUNT(*) AS lines, list_sort(list_distinct(list(description))) AS descriptions,
       coalesce(bool_or(contains(lower(description), 'gun') OR contains(lower(description), 'weapon')),
                false) AS is_weapon
FROM dict WHERE mo_code <> '' GROUP BY mo_code""")

INCIDENT_MO_CODES_DUCKDB = duck.with_ctes(duck.INCIDENTS, duck.DICTIONARY, body="""
SELECT dr_no, mo_code, mo_code IN (SELECT mo_code FROM dict) AS in_dictionary
FROM (SELECT DISTINCT dr_no, unnest(codes) AS mo_code FROM inc)""")

MO_CODE_FREQUENCY_DUCKDB = duck.with_ctes(duck.INCIDENTS, duck.DICTIONARY, body="""
SELECT mo_code, COUNT(DISTINCT dr_no) AS reports, mo_code IN (SELECT mo_code FROM dict) AS in_dictionary
FROM (SELECT dr_no, unnest(codes) AS mo_code FROM inc) GROUP BY mo_code""")

UNKNOWN_MO_CODES_DUCKDB = duck.with_ctes(duck.INCIDENTS, duck.DICTIONARY, body="""
SELECT mo_code, COUNT(*) AS rows
FROM (SELECT unnest(list_distinct(codes)) AS mo_code FROM inc)
WHERE mo_code NOT IN (SELECT mo_code FROM dict) GROUP BY mo_code""")

TOP_MO_CODES_PER_AREA_DUCKDB = duck.with_ctes(duck.INCIDENTS, body="""
SELECT area_name, CAST(rank AS INTEGER) AS rank, mo_code, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY incidents DESC, mo_code ASC) AS rank
  FROM (SELECT area_name, mo_code, COUNT(*) AS incidents
        FROM (SELECT area_name, unnest(list_distinct(codes)) AS mo_code FROM inc
              WHERE area_name IS NOT NULL)
        GROUP BY 1, 2)
) WHERE rank <= 5""")
