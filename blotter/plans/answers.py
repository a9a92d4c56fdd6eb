"""From the published raw files to the answers of the four main questions, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import closure, income, victims, weapons
from blotter.sources import ingest

ANSWER = {"year": "int", "name": "string", "cases": "long", "value": "double"}


def _answer(df: DataFrame, question: str, **columns: str) -> DataFrame:
    """``df`` as rows (question, year, name, cases, value); columns not named are NULL."""
    return df.select(F.lit(question).alias("question"), *(
        (F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in ANSWER.items()))


def answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closure rates by year and area, assault victims by age, weapon incidents and their
    distance to the station by division, and income per person by ZIP code.

    ``data_dir`` holds the inputs in any form that :mod:`blotter.sources.tables`
    reads, such as ``crimes_2010_2019.csv`` and ``mo_lines.txt``. They are copied
    to Parquet first, and all questions are answered from the copies."""
    copies = ingest.ingest(spark, data_dir, out_dir)
    closed = closure.closure_rate_by_year_area(spark, copies)
    age = victims.age_groups(spark, copies)
    weapon = weapons.weapon_distance_by_division(spark, copies)
    money = income.income_per_person(spark, copies)
    return (_answer(closed, "closure", year="year", name="area_name", cases="total_cases", value="close_rate")
            .unionByName(_answer(age, "age", name="age_group", cases="victims"))
            .unionByName(_answer(weapon, "weapon", name="division", cases="weapon_incidents",
                                 value="average_distance_km"))
            .unionByName(_answer(money, "income", name="zip_code", value="income_per_person")))
