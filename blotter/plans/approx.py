"""Approximate distinct counts and quantiles.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), built per partition
and merged after the shuffle, so memory per group stays fixed however many
rows a group holds. Exact counts reported next to them are plain counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.incidents import incidents
from blotter.plans.weapons import incident_station_distance

# Relative standard deviation of the distinct-count sketches: 2% keeps
# estimates well inside a 10% error bound.
DISTINCT_RSD = 0.02
# Accuracy of the quantile summaries: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_mo_codes_per_area_approx(spark: SparkSession, data_dir: str,
                                      rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct MO codes listed in each area (0 when none)."""
    df = incidents(spark, data_dir).where(F.col("area_name").isNotNull())
    codes = df.select("area_name", F.explode_outer("mo_codes").alias("mo_code"))
    return codes.groupBy("area_name").agg(F.approx_count_distinct("mo_code", rsd).alias("mo_codes"))


def distinct_reports_per_year_approx(spark: SparkSession, data_dir: str,
                                     rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct report numbers per occurrence year."""
    df = incidents(spark, data_dir).where(F.col("year").isNotNull())
    return df.groupBy("year").agg(F.approx_count_distinct("dr_no", rsd).alias("reports"))


def distance_quantiles_by_division_approx(spark: SparkSession, data_dir: str,
                                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per division, approximate median and 90th percentile of the km from weapon
    incidents to their nearest own-division station, with the exact count."""
    d = incident_station_distance(spark, data_dir).where(F.col("distance_km").isNotNull())
    q = d.groupBy("division").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.percentile_approx("distance_km", [0.5, 0.9], accuracy).alias("q"))
    return q.select("division", "incidents", F.col("q")[0].alias("median_km"),
                    F.col("q")[1].alias("p90_km"))


def victim_age_median_by_area_approx(spark: SparkSession, data_dir: str,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per area, the exact number of known positive victim ages and their approximate median."""
    df = incidents(spark, data_dir).where(F.col("area_name").isNotNull() & (F.col("vict_age") > 0))
    return df.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("victims"),
        F.percentile_approx("vict_age", 0.5, accuracy).cast("int").alias("median_age"))
