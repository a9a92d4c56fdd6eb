"""DuckDB spellings of the parsing rules, shared by the check SQL of the jobs.

Each job module carries check SQL (DuckDB dialect, over views named after
the raw tables) that states what the job returns; the test suite runs it with
DuckDB on the same Parquet files and compares. These helpers keep the parsing
rules identical to :mod:`blotter.functions.parse` in one place.
"""

from __future__ import annotations

DATE_REGEX = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M"
INTEGER_REGEX = r"\s*[+-]?\d+\s*"
DECIMAL_REGEX = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
DECIMAL_BODY = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def date_sql(c: str) -> str:
    """DuckDB expression: calendar date of ``M/d/yyyy h:mm:ss AM`` text, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '{DATE_REGEX}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') AS DATE) END")


def int_sql(c: str) -> str:
    """DuckDB expression: whole-number text as an integer, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '{INTEGER_REGEX}') "
            f"THEN TRY_CAST(regexp_extract({c}, '[+-]?\\d+') AS INTEGER) END")


def dec_sql(c: str) -> str:
    """DuckDB expression: decimal-number text as a double, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '{DECIMAL_REGEX}') "
            f"THEN TRY_CAST(regexp_extract({c}, '{DECIMAL_BODY}') AS DOUBLE) END")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """DuckDB expression: haversine distance in metres between two points in degrees."""
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    a = f"(CASE WHEN {a} > 1 THEN 1.0 WHEN {a} < 0 THEN 0.0 ELSE {a} END)"
    return f"(2 * 6371000.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


def rate_sql(part: str, whole: str) -> str:
    """Exact half-up percent to 2 decimals."""
    return f"CAST(({part} * 20000 + {whole}) // (2 * {whole}) AS DOUBLE) / 100"


CLOSED_SQL = "status_desc IN ('Juv Arrest', 'Juv Other', 'Adult Arrest', 'Adult Other')"

RAW_INCIDENTS = """raw AS (
  SELECT '2010_2019' AS extract, * FROM crimes_2010_2019
  UNION ALL BY NAME
  SELECT '2020_present' AS extract, * FROM crimes_2020_present
)"""

INCIDENTS = RAW_INCIDENTS + f""",
inc0 AS (
  SELECT *,
    {date_sql('date_occ')} AS occ,
    {date_sql('date_rptd')} AS rptd,
    {int_sql('vict_age')} AS age,
    NULLIF({dec_sql('lat')}, 0) AS lat_d,
    NULLIF({dec_sql('lon')}, 0) AS lon_d,
    list_filter(string_split(mocodes, ' '), lambda x: x <> '') AS codes
  FROM raw
),
inc AS (SELECT *, CAST(year(occ) AS INTEGER) AS yr FROM inc0)"""

STATIONS = f"""st AS (
  SELECT fid, division, upper(division) AS division_key, {dec_sql('fid')} AS fid_num,
         {dec_sql('y')} AS s_lat, {dec_sql('x')} AS s_lon
  FROM police_stations
)"""

DICTIONARY = """dict AS (
  SELECT CASE WHEN strpos(value, ' ') > 0 THEN substr(value, 1, strpos(value, ' ') - 1) ELSE value END AS mo_code,
         CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 1) END AS description
  FROM mo_lines
),
weapon AS (
  SELECT DISTINCT mo_code FROM dict
  WHERE contains(lower(description), 'gun') OR contains(lower(description), 'weapon')
)"""

AGE_BAND_SQL = ("CASE WHEN age < 18 THEN 'child' WHEN age < 25 THEN 'young_adult' "
                "WHEN age < 65 THEN 'adult' ELSE 'senior' END")

ASSAULT_SQL = "contains(lower(crm_cd_desc), 'aggravated assault')"

IS_WEAPON_ROW_SQL = "len(list_intersect(codes, (SELECT list(mo_code) FROM weapon))) > 0"

INCOME = f"""inc_z AS (
  SELECT zip_code, {dec_sql("replace(replace(estimated_median_income, '$', ''), ',', '')")} AS income
  FROM zip_income
),
pop_z AS (
  SELECT zip_code, {dec_sql('average_household_size')} AS size FROM zip_population
),
pairs AS (
  SELECT i.zip_code, i.income, p.size FROM inc_z i JOIN pop_z p ON i.zip_code = p.zip_code
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Join common table expressions and a final SELECT into one statement."""
    return "WITH " + ",\n".join(ctes) + "\n" + body
