"""Income per person by ZIP code: median household income / average household size.

Income text such as ``$62,417`` loses every ``$`` and ``,`` and is read as a
decimal number; anything else ('N/A', '250000+', empty, NaN) is NULL. ZIP
codes are joined as exact text, so leading zeros matter, and a ZIP code that
repeats on either side gives one row per matching pair. Both ZIP tables grow
with the data, so the join is left to Spark (sort-merge or broadcast from
real sizes under AQE, with skew splitting for a hot ZIP code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parse import currency_amount, decimal_text
from blotter.plans import duckdb_prelude as duck
from blotter.sources import ingest, tables

# Deciles reported by the approximate quantile job.
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def income_pairs(income: DataFrame, population: DataFrame) -> DataFrame:
    """Joined (zip_code, income, size) pairs from the raw ZIP tables."""
    inc = income.select("zip_code", currency_amount("estimated_median_income").alias("income"))
    pop = population.select("zip_code", decimal_text("average_household_size").alias("size"))
    return inc.join(pop, "zip_code")


def per_person(pairs: DataFrame, digits: int = 0, half_even: bool = False,
               drop_missing: bool = False) -> DataFrame:
    """``income / size`` rounded to ``digits`` (half away from zero, or to even);
    NULL when an input is NULL or the size is 0. With ``drop_missing`` such
    pairs, and pairs with an empty ZIP code, are left out instead."""
    if drop_missing:
        pairs = pairs.where((F.col("zip_code") != "") & F.col("income").isNotNull()
                            & F.col("size").isNotNull() & (F.col("size") != 0))
    ratio = F.when(F.col("size") != 0, F.col("income") / F.col("size"))
    rounded = F.bround(ratio, digits) if half_even else F.round(ratio, digits)
    return pairs.select("zip_code", rounded.alias("income_per_person"))


def income_per_person_from(income: DataFrame, population: DataFrame) -> DataFrame:
    """Income per person (whole units) from already loaded income and population tables."""
    return per_person(income_pairs(income, population))


def income_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per person per ZIP pair, to whole units; unusable inputs give NULL."""
    return income_per_person_from(tables.read_zip_income(spark, data_dir),
                                  tables.read_zip_population(spark, data_dir))


def income_per_person_parquet(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """The same figures computed from the ingest job's Parquet copies; that job runs
    first if there are none, or if an input has changed since."""
    folder = ingest.current_copies(spark, data_dir, out_dir)
    return income_per_person_from(spark.read.parquet(f"{folder}/zip_income"),
                                  spark.read.parquet(f"{folder}/zip_population"))


def income_per_person_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per person to 2 decimals, ties to even, only for pairs where both inputs
    are usable and the size is not 0."""
    pairs = income_pairs(tables.read_zip_income(spark, data_dir),
                         tables.read_zip_population(spark, data_dir))
    return per_person(pairs, digits=2, half_even=True, drop_missing=True)


def income_per_person_top10(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` ZIP pairs with the highest income per person, ranked 1..n.

    ``orderBy().limit()`` is planned as a per-partition top-k and a merge of
    those candidates, never a full sort."""
    amounts = income_per_person(spark, data_dir).where(F.col("income_per_person").isNotNull())
    top = amounts.orderBy(F.desc("income_per_person"), F.asc("zip_code")).limit(n)
    order = Window.orderBy(F.desc("income_per_person"), F.asc("zip_code"))
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "zip_code", "income_per_person")


def income_per_person_quantiles_approx(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of income per person across ZIP pairs (rank error about
    1/accuracy of the count), from one mergeable sketch per partition."""
    amounts = income_per_person(spark, data_dir).where(F.col("income_per_person").isNotNull())
    qs = F.array(*[F.lit(q) for q in DECILES])
    sketch = amounts.agg(F.percentile_approx("income_per_person", qs, accuracy).alias("v"))
    pairs = sketch.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value"))).alias("z"))
    return pairs.select(F.col("z")["quantile"].alias("quantile"), F.col("z")["value"].alias("value"))


def zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes present in exactly one of the income and population tables.

    One aggregation over the union of both key sets, instead of a full outer join."""
    inc = tables.read_zip_income(spark, data_dir).select("zip_code", F.lit(True).alias("inc"),
                                                          F.lit(False).alias("pop"))
    pop = tables.read_zip_population(spark, data_dir).select("zip_code", F.lit(False).alias("inc"),
                                                              F.lit(True).alias("pop"))
    seen = (inc.unionByName(pop).where(F.col("zip_code").isNotNull())
            .groupBy("zip_code").agg(F.bool_or("inc").alias("inc"), F.bool_or("pop").alias("pop")))
    return seen.where(F.col("inc") != F.col("pop")).select("zip_code", F.col("inc").alias("in_income"))


# DuckDB SQL over views named after the raw tables, stating what
# each income job returns; the test suite compares the jobs with it.
INCOME_PER_PERSON_DUCKDB = duck.with_ctes(duck.INCOME, body="""
SELECT zip_code, round(CASE WHEN size <> 0 THEN income / size END) AS income_per_person FROM pairs""")

INCOME_PER_PERSON_CENTS_DUCKDB = duck.with_ctes(duck.INCOME, body="""
SELECT zip_code, round_even(income / size, 2) AS income_per_person FROM pairs
WHERE zip_code <> '' AND income IS NOT NULL AND size IS NOT NULL AND size <> 0""")

INCOME_PER_PERSON_TOP10_DUCKDB = duck.with_ctes(duck.INCOME, body="""
SELECT CAST(rank AS INTEGER) AS rank, zip_code, income_per_person FROM (
  SELECT *, row_number() OVER (ORDER BY income_per_person DESC, zip_code ASC) AS rank
  FROM (SELECT zip_code, round(income / size) AS income_per_person FROM pairs
        WHERE income IS NOT NULL AND size IS NOT NULL AND size <> 0)
) WHERE rank <= 10""")

ZIP_COVERAGE_DUCKDB = """
SELECT zip_code, bool_or(src = 'income') AS in_income FROM (
  SELECT zip_code, 'income' AS src FROM zip_income
  UNION ALL SELECT zip_code, 'population' AS src FROM zip_population
) WHERE zip_code IS NOT NULL
GROUP BY zip_code HAVING bool_or(src = 'income') <> bool_or(src = 'population')"""
