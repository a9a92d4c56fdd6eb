"""Raw input tables: names, declared all-text schemas and readers.

Every raw column is text, as a CSV read with a header and no schema gives it.
A data folder may hold Parquet tables, the ingest job's copies or the published
CSV and text files. Readers declare that schema instead of inferring it, so a scan over many files
reads no footers for schema discovery and a file with a stray column type
fails loudly instead of silently changing a query. Parsing into typed values
happens later, in :mod:`blotter.sources.incidents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.functions.text import line_code, line_description
from blotter.sources import raw, storage


def text_schema(*names: str) -> StructType:
    """A schema of nullable text columns with the given names."""
    return StructType([StructField(n, StringType(), True) for n in names])


# Column layout of an incident extract, in table order.
INCIDENT_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent",
    "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4", "location", "cross_street", "lat", "lon",
)
INCIDENT_SCHEMA = text_schema(*INCIDENT_COLUMNS)

STATION_SCHEMA = text_schema("x", "y", "fid", "division", "location", "prec")
MO_LINES_SCHEMA = text_schema("value")
ZIP_INCOME_SCHEMA = text_schema("zip_code", "community", "estimated_median_income")
ZIP_POPULATION_SCHEMA = text_schema(
    "zip_code", "total_population", "median_age", "total_males", "total_females",
    "total_households", "average_household_size",
)

# The two incident extracts, by the label each row carries in the combined table.
EXTRACTS = {
    "2010_2019": "crimes_2010_2019",
    "2020_present": "crimes_2020_present",
}

SCHEMAS = {
    "crimes_2010_2019": INCIDENT_SCHEMA,
    "crimes_2020_present": INCIDENT_SCHEMA,
    "police_stations": STATION_SCHEMA,
    "mo_lines": MO_LINES_SCHEMA,
    "zip_income": ZIP_INCOME_SCHEMA,
    "zip_population": ZIP_POPULATION_SCHEMA,
}


# How a table may lie in a data folder, in order of preference: as a Parquet table, as a
# copy made by the ingest job, or as a published file.
SUFFIXES = (".parquet", "", ".csv", ".txt")


def table_path(data_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Location of a raw table inside a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def find_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str] | None:
    """Path and suffix of a table in whichever form the folder holds it, or None."""
    for suffix in SUFFIXES:
        path = table_path(data_dir, name, suffix)
        if storage.exists(spark, path):
            return path, suffix
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table with its declared all-text columns, from Parquet, CSV or text."""
    path, suffix = find_table(spark, data_dir, name) or (table_path(data_dir, name), ".parquet")
    if suffix == ".csv":
        return raw.read_csv(spark, path).select(SCHEMAS[name].fieldNames())
    if suffix == ".txt":
        return raw.read_text_lines(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_extract(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """One incident extract (see :data:`EXTRACTS`) with an ``extract`` label column in front."""
    return read_table(spark, data_dir, EXTRACTS[label]).select(F.lit(label).alias("extract"), *INCIDENT_COLUMNS)


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both incident extracts as one table, matched by column name, repeats kept.

    The union is by name, never by position, so a reordered extract cannot mix
    up columns. Union is a narrow operation: no shuffle.
    """
    early, late = (read_extract(spark, data_dir, label) for label in EXTRACTS)
    return early.unionByName(late)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The police station table."""
    return read_table(spark, data_dir, "police_stations")


def mo_code_lines(lines: DataFrame) -> DataFrame:
    """Dictionary lines split at the first space: ``mo_code`` (whole line without a
    space; ``''`` for an empty line) and ``description`` (exactly as written, or NULL)."""
    return lines.select(line_code("value").alias("mo_code"), line_description("value").alias("description"))


def read_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MO dictionary: ``mo_code`` and ``description`` of each line.

    The ingest job's copy has them apart already."""
    copy = find_table(spark, data_dir, "mo_codes")
    if copy:
        return spark.read.schema(text_schema("mo_code", "description")).parquet(copy[0])
    return mo_code_lines(read_table(spark, data_dir, "mo_lines"))


def read_zip_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median household income per ZIP code and community."""
    return read_table(spark, data_dir, "zip_income")


def read_zip_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census figures per ZIP code."""
    return read_table(spark, data_dir, "zip_population")
