"""Typed view of the incident extracts and the validation rules applied to them.

:func:`typed` parses every raw text field once. Queries select only the
columns they need from it; Catalyst prunes the unused expressions and the
Parquet scan reads only the referenced raw columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.parse import (clock_time, coordinate, integer_text, is_integer_text,
                                     us_date)
from blotter.functions.text import code_tokens
from blotter.sources import tables

TYPED_COLUMNS = (
    "extract", "dr_no", "date_rptd", "date_occ", "year", "time_occ", "area_name", "crm_cd",
    "crm_cd_desc", "mo_codes", "vict_age", "vict_sex", "status", "status_desc", "lat", "lon",
)


def typed(raw: DataFrame) -> DataFrame:
    """Typed incidents, one row per raw row (repeats kept).

    Dates are ``M/d/yyyy h:mm:ss AM`` text (NULL when not a real date), the
    age is whole-number text, coordinates are decimal numbers with 0 meaning
    unknown, and MO codes become an array with empty tokens dropped.
    """
    occ = us_date("date_occ")
    return raw.select(
        "extract", "dr_no",
        us_date("date_rptd").alias("date_rptd"),
        occ.alias("date_occ"),
        F.year(occ).alias("year"),
        clock_time("time_occ").alias("time_occ"),
        "area_name", "crm_cd", "crm_cd_desc",
        code_tokens("mocodes").alias("mo_codes"),
        integer_text("vict_age").alias("vict_age"),
        "vict_sex", "status", "status_desc",
        coordinate("lat").alias("lat"),
        coordinate("lon").alias("lon"),
    )


def typed_schema(spark: SparkSession) -> StructType:
    """Schema of the typed table, to read it back without looking at its folders."""
    return typed(spark.createDataFrame([], tables.INCIDENT_SCHEMA).withColumn("extract", F.lit(""))).schema


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts, typed."""
    return typed(tables.read_incidents(spark, data_dir))


def problem_rules() -> dict[str, Column]:
    """Validation rules over raw incident rows, by problem name."""
    return {
        "bad_date": us_date("date_occ").isNull(),
        "no_area": F.col("area_name").isNull(),
        "bad_age": F.col("vict_age").isNotNull() & ~is_integer_text("vict_age"),
        "bad_location": coordinate("lat").isNull() | coordinate("lon").isNull(),
        "no_status": F.col("status_desc").isNull(),
    }


def problems(rules: dict[str, Column] | None = None) -> Column:
    """Array of the names of the rules a raw row fails (empty when it passes)."""
    rules = rules or problem_rules()
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return F.filter(flagged, lambda p: p.isNotNull())
