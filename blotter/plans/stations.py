"""Police stations: coordinates, nearest-station searches and area matching.

The nearest-station searches never compare all rows with all stations. Places
are put into small cells, and for each cell only the stations stay that can be
nearest to some place in it; rows then meet their cell's stations in a join.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_m
from blotter.functions.parse import decimal_text
from blotter.functions.rates import percent_half_up
from blotter.functions.text import upper_key
from blotter.operators.similarity import character_pairs, similar_sets
from blotter.plans import duckdb_prelude as duck
from blotter.sources import sinks, storage, tables
from blotter.sources.incidents import incidents

# Cells are cubes around points of the unit sphere with sides of 1/2^level:
# 800 km, 50 km and 3 km on the ground.
CELL_LEVELS = (3, 7, 11)
# Covers rounding in distances on the unit sphere; 6 m on the ground.
SLACK = 1e-6
# Blocks that one side of the station distance matrix is dealt into.
MATRIX_BLOCKS = 64
# Share of joint character pairs from which on an area name may stand for a division.
NAME_SIMILARITY = 0.5


def station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with parsed coordinates: ``y`` is latitude and ``x`` longitude.
    ``fid_num`` orders stations by their number; coordinates are NULL when they
    do not parse."""
    return tables.read_stations(spark, data_dir).select(
        "fid", "division",
        upper_key("division").alias("division_key"),
        decimal_text("fid").alias("fid_num"),
        decimal_text("y").alias("lat"),
        decimal_text("x").alias("lon"),
    )


def located_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose latitude and longitude both parse."""
    return station_table(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def on_sphere(lat: Column, lon: Column) -> dict[str, Column]:
    """The point of the unit sphere at a latitude and longitude in degrees."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def cell_of(lat: Column, lon: Column) -> Column:
    """The smallest cell that holds a place."""
    side = 2 ** CELL_LEVELS[-1]
    return F.struct(*(F.floor(v * side).cast("int").alias(k) for k, v in on_sphere(lat, lon).items()))


def _wider(cell: str, levels: int) -> Column:
    """The cell that many levels up."""
    return F.struct(*(F.shiftright(F.col(cell)[k], levels).alias(k) for k in "xyz"))


def stations_by_cell(places: DataFrame, stations: DataFrame) -> DataFrame:
    """For each ``cell`` of ``places``, the stations that can be nearest to a place in it.

    A place lies within half a cell's diagonal of the centre, so the station
    nearest to it is at most a whole diagonal farther from the centre than the
    station nearest to the centre. The search goes from wide to narrow cells,
    each trying only what its wider cell kept.
    """
    spark = places.sparkSession
    cells = sinks.materialize(places.select("cell").distinct(), storage.run_folder(spark, "station_cells"))
    eighths = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip("xyz", at))) for at in product((-1, 0), repeat=3)))
    kept, above = stations.withColumn("wider", F.explode(eighths)), -1
    for level in CELL_LEVELS:
        now = cells.select(_wider("cell", CELL_LEVELS[-1] - level).alias("cell")).distinct()
        apart = F.sqrt(sum(F.pow(v - (F.col("cell")[k] + 0.5) / 2 ** level, 2)
                           for k, v in on_sphere(F.col("s_lat"), F.col("s_lon")).items()))
        least = F.min("apart").over(Window.partitionBy("cell"))
        kept = (now.withColumn("wider", _wider("cell", level - above)).join(kept, "wider").drop("wider")
                .withColumn("apart", apart).withColumn("least", least)
                .where(F.col("apart") <= F.col("least") + 3 ** 0.5 / 2 ** level + SLACK).drop("apart", "least")
                .withColumnRenamed("cell", "wider"))
        above = level
    return sinks.materialize(kept.withColumnRenamed("wider", "cell"), storage.run_folder(spark, "stations_by_cell"))


def with_near_stations(places: DataFrame, stations: DataFrame) -> DataFrame:
    """``places`` (with lat, lon) joined to the located stations that may be nearest,
    as fid, fid_num, division, division_key and the distance ``d`` in metres."""
    places = places.withColumn("cell", cell_of(F.col("lat"), F.col("lon")))
    stations = stations.withColumnsRenamed({"lat": "s_lat", "lon": "s_lon"})
    near = places.join(stations_by_cell(places, stations), "cell").drop("cell")
    return near.withColumn("d", haversine_m(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))).drop(
        "s_lat", "s_lon")


def nearest_first() -> Column:
    """Orders stations by distance, ties by station number."""
    return F.struct("d", F.col("fid_num").isNull().alias("no_number"), "fid_num", "fid", "division", "division_key")


def located_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incident rows whose coordinates both parse and are not 0."""
    return incidents(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def own_station_nearest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the share of located incident rows whose nearest station (any
    tied one) belongs to the row's own division. Rows of an area at one place
    are counted together."""
    places = (located_incidents(spark, data_dir).where(F.col("area_name").isNotNull())
              .groupBy("area_name", "lat", "lon").agg(F.count(F.lit(1)).alias("rows")))
    own = F.min(F.when(F.col("division_key") == upper_key("area_name"), F.col("d")))
    nearest = (with_near_stations(places, located_stations(spark, data_dir)).groupBy("area_name", "lat", "lon")
               .agg(F.max("rows").alias("rows"), F.min("d").alias("d"), own.alias("own")))
    counts = nearest.groupBy("area_name").agg(
        F.sum("rows").alias("located_incidents"),
        F.sum(F.when(F.col("own") == F.col("d"), F.col("rows")).otherwise(0)).alias("own_nearest"))
    return counts.withColumn("own_share", percent_half_up("own_nearest", "located_incidents"))


def nearest_station_any_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report number, the nearest station of any division over all its located
    rows (ties to the smaller station number), and whether that station's
    division is the area of a row reaching the minimum."""
    rows = located_incidents(spark, data_dir).select("dr_no", upper_key("area_name").alias("area_key"), "lat", "lon")
    own = F.coalesce(F.col("division_key") == F.col("area_key"), F.lit(False))
    # Among equals the row of the station's own division comes first.
    best = F.min(F.struct(nearest_first().alias("station"), (~own).alias("other")))
    found = (with_near_stations(rows, located_stations(spark, data_dir)).groupBy("dr_no").agg(best.alias("best"))
             .select("dr_no", "best.station", "best.other"))
    return found.select("dr_no", "station.fid", "station.division", (F.col("station.d") / 1000).alias("distance_km"),
                        (~F.col("other")).alias("own_division"))


def station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per located station: the located incident rows whose nearest station of any
    division (ties to the smaller station number) it is, and their share of all
    located rows. Stations nearest to no row report 0. The share is taken over
    the per-station counts, one row per station."""
    places = located_incidents(spark, data_dir).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("rows"))
    stations = located_stations(spark, data_dir)
    counts = (with_near_stations(places, stations).groupBy("lat", "lon")
              .agg(F.max("rows").alias("rows"), F.min(nearest_first()).alias("station"))
              .groupBy("station.fid").agg(F.sum("rows").alias("incidents")))
    per_station = stations.select("fid", "division").join(counts, "fid", "left").fillna(0, ["incidents"])
    total = F.sum("incidents").over(Window.partitionBy())
    return per_station.withColumn("share", percent_half_up(F.col("incidents"), total))


def station_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km between every ordered pair of distinct located stations.

    The output is all pairs by definition. One side is dealt into blocks and the
    other sent to each block, so the pairs are made in many tasks."""
    stations = located_stations(spark, data_dir).select("fid", "lat", "lon")
    start = stations.select(F.col("fid").alias("from_fid"), "lat", "lon",
                            F.explode(F.sequence(F.lit(0), F.lit(MATRIX_BLOCKS - 1))).alias("block"))
    end = stations.select(F.col("fid").alias("to_fid"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
                          F.pmod(F.xxhash64("fid"), F.lit(MATRIX_BLOCKS)).cast("int").alias("block"))
    km = haversine_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")) / 1000
    return start.join(end, "block").where("from_fid <> to_fid").select("from_fid", "to_fid", km.alias("distance_km"))


def unmatched_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area names (exact text) whose upper-cased form matches no station division,
    with their incident row counts."""
    counts = (incidents(spark, data_dir).where(F.col("area_name").isNotNull())
              .groupBy("area_name").agg(F.count(F.lit(1)).alias("incidents")))
    divisions = station_table(spark, data_dir).select("division_key")
    return (counts.withColumn("division_key", upper_key("area_name"))
            .join(divisions, "division_key", "left_anti").drop("division_key"))


def division_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divisions that an unmatched area name may stand for, such as ``N Ridgeway`` for ``NORTH RIDGEWAY``:
    those that share at least half of their pairs of neighbouring characters with it, whatever the case."""
    names = unmatched_areas(spark, data_dir).select(F.col("area_name").alias("id"))
    divisions = station_table(spark, data_dir).where("division_key is not null").select(F.col("division_key").alias("id")).distinct()
    sets = [df.withColumn("items", character_pairs(F.upper("id"))) for df in (names, divisions)]
    return similar_sets(*sets, NAME_SIMILARITY).select(
        F.col("left_id").alias("area_name"), F.col("right_id").alias("division"), "similarity")


def stations_without_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose upper-cased division matches the upper-cased area name of no incident."""
    areas = (incidents(spark, data_dir).where(F.col("area_name").isNotNull())
             .select(upper_key("area_name").alias("division_key")).distinct())
    return station_table(spark, data_dir).join(areas, "division_key", "left_anti").select("fid", "division")


# DuckDB SQL over views named after the raw tables, stating what
# each station job returns; the test suite compares the jobs with it.
_LOCATED = f"""loc AS (SELECT * FROM st WHERE s_lat IS NOT NULL AND s_lon IS NOT NULL),
pairs AS (
  SELECT r.rid, r.dr_no, r.area_name, loc.fid, loc.fid_num, loc.division, loc.division_key,
         {duck.haversine_sql('r.lat_d', 'r.lon_d', 'loc.s_lat', 'loc.s_lon')} AS d
  FROM (SELECT row_number() OVER () AS rid, * FROM inc WHERE lat_d IS NOT NULL AND lon_d IS NOT NULL) r
  CROSS JOIN loc
)"""

OWN_STATION_NEAREST_SHARE_DUCKDB = duck.with_ctes(duck.INCIDENTS, duck.STATIONS, _LOCATED, body=f"""
SELECT area_name, COUNT(*) AS located_incidents, COUNT(*) FILTER (WHERE own) AS own_nearest,
       {duck.rate_sql('COUNT(*) FILTER (WHERE own)', 'COUNT(*)')} AS own_share
FROM (SELECT rid, area_name, bool_or(d = min_d AND division_key = upper(area_name)) AS own
      FROM (SELECT *, min(d) OVER (PARTITION BY rid) AS min_d FROM pairs WHERE area_name IS NOT NULL)
      GROUP BY rid, area_name)
GROUP BY area_name""")

_BEST = """best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY d, fid_num, fid) AS rn FROM pairs)
  WHERE rn = 1
),
area_min AS (
  SELECT dr_no, upper(area_name) AS area_key, min(d) AS m FROM pairs GROUP BY 1, 2
)"""

NEAREST_STATION_ANY_DIVISION_DUCKDB = duck.with_ctes(duck.INCIDENTS, duck.STATIONS, _LOCATED, _BEST, body="""
SELECT b.dr_no, b.fid, b.division, b.d / 1000 AS distance_km,
       EXISTS (SELECT 1 FROM area_min a WHERE a.dr_no = b.dr_no AND a.m = b.d
               AND a.area_key = b.division_key) AS own_division
FROM best b""")

_LOAD = """chosen AS (
  SELECT fid FROM (SELECT fid, row_number() OVER (PARTITION BY rid ORDER BY d, fid_num, fid) AS rn FROM pairs)
  WHERE rn = 1
),
per AS (
  SELECT loc.fid, loc.division, COUNT(chosen.fid) AS incidents
  FROM loc LEFT JOIN chosen ON loc.fid = chosen.fid GROUP BY loc.fid, loc.division
)"""

STATION_LOAD_DUCKDB = duck.with_ctes(duck.INCIDENTS, duck.STATIONS, _LOCATED, _LOAD, body=f"""
SELECT fid, division, incidents, {duck.rate_sql('incidents', 'SUM(incidents) OVER ()')} AS share FROM per""")

STATION_DISTANCE_MATRIX_DUCKDB = duck.with_ctes(duck.STATIONS, body=f"""
SELECT a.fid AS from_fid, b.fid AS to_fid,
       {duck.haversine_sql('a.s_lat', 'a.s_lon', 'b.s_lat', 'b.s_lon')} / 1000 AS distance_km
FROM st a JOIN st b ON a.fid <> b.fid
WHERE a.s_lat IS NOT NULL AND a.s_lon IS NOT NULL AND b.s_lat IS NOT NULL AND b.s_lon IS NOT NULL""")

UNMATCHED_AREAS_DUCKDB = duck.with_ctes(duck.RAW_INCIDENTS, body="""
SELECT area_name, COUNT(*) AS incidents FROM raw
WHERE area_name IS NOT NULL
  AND upper(area_name) NOT IN (SELECT upper(division) FROM police_stations WHERE division IS NOT NULL)
GROUP BY area_name""")

DIVISION_NAME_MATCHES_DUCKDB = duck.with_ctes(duck.RAW_INCIDENTS, """texts AS (
  SELECT DISTINCT area_name AS name, true AS is_area FROM raw
  WHERE area_name IS NOT NULL AND upper(area_name) NOT IN (SELECT upper(division) FROM police_stations WHERE division IS NOT NULL)
  UNION ALL SELECT DISTINCT upper(division), false FROM police_stations WHERE division IS NOT NULL
),
sets AS (
  SELECT *, list_distinct(list_transform(range(1, length(name)), lambda i: substr(upper(name), i, 2))) AS items FROM texts
),
compared AS (
  SELECT a.name AS area_name, b.name AS division, len(list_intersect(a.items, b.items)) AS shared,
         len(list_distinct(a.items || b.items)) AS joint
  FROM sets a JOIN sets b ON a.is_area AND NOT b.is_area
)""", body="""
SELECT area_name, division, shared / joint FROM compared WHERE joint > 0 AND 2 * shared >= joint""")

STATIONS_WITHOUT_INCIDENTS_DUCKDB = duck.with_ctes(duck.RAW_INCIDENTS, body="""
SELECT fid, division FROM police_stations
WHERE upper(division) NOT IN (SELECT DISTINCT upper(area_name) FROM raw WHERE area_name IS NOT NULL)""")
