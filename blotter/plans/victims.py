"""Aggravated-assault victims by age band, overall and by area, year and sex.

Rows are kept when the lower-cased crime description contains the phrase
"aggravated assault" (single space; a NULL description never matches). Bands
are ``child`` below 18 (zero and negative ages included: the records use 0 for
unknown or non-person victims), ``young_adult`` 18-24, ``adult`` 25-64 and
``senior`` from 65. Banding is a native ``CASE`` expression; only
:func:`age_groups_udf` calls a Python function, by design.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from blotter.functions.parse import INTEGER_REGEX, integer_text, us_date
from blotter.functions.rates import AGE_EDGES, AGE_LABELS, band
from blotter.functions.text import mentions
from blotter.plans import duckdb_prelude as duck
from blotter.sources import tables

ASSAULT_PHRASE = "aggravated assault"
# Lower edges used by the chained-condition variant: 18 itself counts as a child.
CHAINED_EDGES = (19, 25, 65)


def assault_rows(spark: SparkSession, data_dir: str, phrase: str = ASSAULT_PHRASE) -> DataFrame:
    """Incident rows whose description mentions ``phrase``, with ``age_text`` (raw)
    and ``age`` (whole number of any length, or NULL). The phrase filter runs
    first, so only matching rows are parsed."""
    raw = tables.read_incidents(spark, data_dir).where(mentions("crm_cd_desc", phrase))
    return raw.select(
        "area_name", "vict_sex", "date_occ", "premis_cd",
        F.col("vict_age").alias("age_text"),
        integer_text("vict_age", "double").alias("age"))


def count_bands(df: DataFrame, keys: Sequence[str] = (), edges: Sequence[int] = AGE_EDGES,
                labels: Sequence[str] = AGE_LABELS, on_invalid: str = "drop") -> DataFrame:
    """Victims per band (and per extra ``keys``) from rows with ``age_text``/``age``.

    A NULL age is always dropped. A present age that is not a whole number is
    dropped with ``on_invalid="drop"``, forms a NULL band with ``"null"``, and
    any other value is used as its band label (for example ``"child"``).
    """
    rows = df.where(F.col("age_text").isNotNull())
    label = band("age", edges, labels)
    if on_invalid == "drop":
        rows = rows.where(F.col("age").isNotNull())
    elif on_invalid != "null":
        label = F.when(F.col("age").isNull(), F.lit(on_invalid)).otherwise(label)
    banded = rows.withColumn("age_group", label)
    return banded.groupBy(*keys, "age_group").agg(F.count(F.lit(1)).alias("victims"))


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per age band, largest band first; ages that are not whole numbers are dropped."""
    return count_bands(assault_rows(spark, data_dir)).orderBy(F.desc("victims"), "age_group")


def age_groups_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per (area, age band); rows without an area are dropped."""
    df = assault_rows(spark, data_dir).where(F.col("area_name").isNotNull())
    return count_bands(df, ["area_name"]).select("area_name", "age_group", "victims")


def age_groups_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per (occurrence year, age band); rows without a real date are dropped."""
    df = assault_rows(spark, data_dir).withColumn("year", F.year(us_date("date_occ")))
    return count_bands(df.where(F.col("year").isNotNull()), ["year"]).select(
        "year", "age_group", "victims")


def victims_by_sex_and_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per (recorded sex code, age band); a NULL sex code is its own group."""
    return count_bands(assault_rows(spark, data_dir), ["vict_sex"]).select(
        "vict_sex", "age_group", "victims")


def victim_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims by area, recorded sex and age band, with every subtotal and the grand total.

    A column that a row totals over is NULL, and its flag ``all_areas``,
    ``all_sexes`` or ``all_ages`` is true; a NULL with a false flag is a value of
    the records. All eight groupings come from one pass over the rows."""
    by = {"area_name": "all_areas", "vict_sex": "all_sexes", "age_group": "all_ages"}
    rows = assault_rows(spark, data_dir).where(F.col("age").isNotNull()).withColumn("age_group", band("age"))
    return rows.cube(*by).agg(*((F.grouping(c) == 1).alias(flag) for c, flag in by.items()),
                              F.count(F.lit(1)).alias("victims"))


def victims_by_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per (premises code, age band), with a description of the premises.

    Codes are told apart as exact text; a NULL code is its own group without a
    description. Of several descriptions of a code the first in text order is
    given, taken from all incident rows.
    """
    victims = count_bands(assault_rows(spark, data_dir), ["premis_cd"])
    names = (tables.read_incidents(spark, data_dir).where(F.col("premis_cd").isNotNull())
             .groupBy("premis_cd").agg(F.min("premis_desc").alias("premis_desc")))
    return victims.join(names, "premis_cd", "left").select("premis_cd", "premis_desc", "age_group", "victims")


def age_groups_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained-condition banding: 18 counts as a child, and any present age that is
    not a whole number (empty, 'X', '25.0') is a child too. Largest band first."""
    counts = count_bands(assault_rows(spark, data_dir), edges=CHAINED_EDGES, on_invalid="child")
    return counts.orderBy(F.desc("victims"), "age_group")


def victim_descent_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known victims (whole-number age above 0; 0 marks an unknown or non-person
    victim) per area and recorded descent code; rows without an area are
    dropped and a NULL descent code is its own group."""
    raw = tables.read_incidents(spark, data_dir).where(F.col("area_name").isNotNull())
    known = raw.where(integer_text("vict_age", "double") > 0)
    return known.groupBy("area_name", "vict_descent").agg(F.count(F.lit(1)).alias("victims"))


def make_age_banding(edges: Sequence[int] = AGE_EDGES,
                     labels: Sequence[str] = AGE_LABELS) -> Callable[[object], str | None]:
    """A plain per-value Python function: age text -> band label, or None when the
    text is not a whole number. Built as a closure so it ships to workers by value."""
    import re
    pattern = re.compile(INTEGER_REGEX, re.ASCII)
    edges, labels = tuple(edges), tuple(labels)

    def label(text):
        if text is None:
            return None
        m = pattern.match(text)
        if m is None:
            return None
        age = int(m.group(1))
        for edge, name in zip(edges, labels):
            if age < edge:
                return name
        return labels[-1]

    return label


def per_value_udf(fn: Callable[[object], object], return_type: str = "string"):
    """Wrap a per-value Python function as an Arrow-batched pandas UDF.

    Values cross to Python in Arrow batches rather than pickled rows; ``fn`` is
    still called once per value, which is what a user-supplied function needs.
    """
    @pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or v is pd.NA else fn(v)).astype("object")

    return apply


def age_groups_udf(spark: SparkSession, data_dir: str,
                   banding: Callable[[object], str | None] | None = None) -> DataFrame:
    """Victims per band computed by a user-supplied per-value function; present ages
    the function cannot read form a group whose ``age_group`` is NULL."""
    fn = banding or make_age_banding()
    df = assault_rows(spark, data_dir).where(F.col("age_text").isNotNull())
    return (df.withColumn("age_group", per_value_udf(fn)(F.col("age_text")))
            .groupBy("age_group").agg(F.count(F.lit(1)).alias("victims"))
            .orderBy(F.desc("victims"), F.asc_nulls_last("age_group")))


# DuckDB SQL over views named after the raw tables, stating what
# each victim-band job returns; the test suite compares the jobs with it.
_KEPT = f"{duck.ASSAULT_SQL} AND age IS NOT NULL"

AGE_GROUPS_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT {duck.AGE_BAND_SQL} AS age_group, COUNT(*) AS victims FROM inc WHERE {_KEPT} GROUP BY 1""")

AGE_GROUPS_BY_AREA_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT area_name, {duck.AGE_BAND_SQL} AS age_group, COUNT(*) AS victims
FROM inc WHERE {_KEPT} AND area_name IS NOT NULL GROUP BY 1, 2""")

AGE_GROUPS_BY_YEAR_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT yr AS year, {duck.AGE_BAND_SQL} AS age_group, COUNT(*) AS victims
FROM inc WHERE {_KEPT} AND yr IS NOT NULL GROUP BY 1, 2""")

VICTIMS_BY_SEX_AND_AGE_GROUP_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT vict_sex, {duck.AGE_BAND_SQL} AS age_group, COUNT(*) AS victims
FROM inc WHERE {_KEPT} GROUP BY 1, 2""")

VICTIM_DESCENT_BY_AREA_DUCKDB = duck.with_ctes(duck.INCIDENTS, body="""
SELECT area_name, vict_descent, COUNT(*) AS victims
FROM inc WHERE area_name IS NOT NULL AND age > 0 GROUP BY 1, 2""")

AGE_GROUPS_CASE_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT CASE WHEN age IS NULL OR age < 19 THEN 'child' WHEN age < 25 THEN 'young_adult'
            WHEN age < 65 THEN 'adult' ELSE 'senior' END AS age_group, COUNT(*) AS victims
FROM inc WHERE {duck.ASSAULT_SQL} AND vict_age IS NOT NULL GROUP BY 1""")

AGE_GROUPS_UDF_DUCKDB = duck.with_ctes(duck.INCIDENTS, body=f"""
SELECT CASE WHEN age IS NOT NULL THEN {duck.AGE_BAND_SQL} END AS age_group, COUNT(*) AS victims
FROM inc WHERE {duck.ASSAULT_SQL} AND vict_age IS NOT NULL GROUP BY 1""")

VICTIM_CUBE_DUCKDB = duck.with_ctes(duck.INCIDENTS, f"""aged AS (
  SELECT area_name, vict_sex, {duck.AGE_BAND_SQL} AS age_group FROM inc
  WHERE {duck.ASSAULT_SQL} AND age IS NOT NULL
)""", body="""
SELECT area_name, vict_sex, age_group, GROUPING(area_name) = 1 AS all_areas, GROUPING(vict_sex) = 1 AS all_sexes,
       GROUPING(age_group) = 1 AS all_ages, COUNT(*) AS victims
FROM aged GROUP BY CUBE (area_name, vict_sex, age_group)""")
