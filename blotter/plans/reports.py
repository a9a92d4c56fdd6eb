"""Printable report lines for the headline analyses, one line per result row.

These render the results people usually read on a console (top areas by closure
rate, weapon incidents per division, victims per age band, income per person) as
text columns next to the keys that order them, so the lines can be written as a
text report or shown, without formatting anything on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.report import band_line, closure_line, division_distance_line, income_line
from blotter.plans import closure, income, victims, weapons


def closure_top3_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Year: …, Area: …, Rate: …%, Ranking: …`` per top-three row, ordered by year and rank."""
    top = closure.closure_top_n(spark, data_dir)
    return top.select("year", "rank", closure_line(F.col("year"), F.col("area_name"), F.col("close_rate"),
                                                   F.col("rank")).alias("line")).orderBy("year", "rank")


def weapon_station_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``DIVISION km incidents`` per division, most incidents first (km to 3 decimals)."""
    per = weapons.weapon_distance_by_division(spark, data_dir)
    return per.select("division", "weapon_incidents",
                      division_distance_line(F.col("division"), F.col("average_distance_km"),
                                             F.col("weapon_incidents")).alias("line")) \
        .orderBy(F.desc("weapon_incidents"), "division")


def age_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``band: victims`` per age band, largest first."""
    bands = victims.age_groups(spark, data_dir)
    return bands.select("age_group", "victims", band_line(F.col("age_group"), F.col("victims")).alias("line")) \
        .orderBy(F.desc("victims"), "age_group")


def income_per_person_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Zip Code …: $… per person`` for every ZIP pair with usable inputs (2 decimals)."""
    cents = income.income_per_person_cents(spark, data_dir)
    return cents.select("zip_code", "income_per_person",
                        income_line(F.col("zip_code"), F.col("income_per_person")).alias("line"))
