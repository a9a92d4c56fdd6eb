"""Possible crime series: reports that are alike in method, place and time.

Reports are compared only inside tiles: a tile is a cube of space and a span of
days. A row is at home in one tile and a guest in the neighbouring tiles that its
reach touches, so every link is found at home, from both of its ends. A tile
gives counts and groups of linked reports instead of the links, whose number
grows with the square of the reports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_M
from blotter.operators.components import components
from blotter.plans import duckdb_prelude as duck
from blotter.plans.stations import located_incidents, on_sphere
from blotter.sources import sinks, storage

METRES = 500
DAYS = 14
# Sides of a tile in reaches: few rows are guests next door, and tiles stay small.
PLACE_REACHES = 12
DAY_REACHES = 24
# Rows compared at once inside a tile.
AT_ONCE = 1_000_000


def _tiles(value: Column, reach: float, side: float) -> Column:
    """The tiles along one direction that lie within ``reach`` of a value."""
    return F.explode(F.sequence(F.floor((value - reach) / side), F.floor((value + reach) / side)))


def _metres_apart(lat: np.ndarray, lon: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distance between the places a and b, given in degrees."""
    h = (np.sin(np.radians(lat[b] - lat[a]) / 2) ** 2 + np.cos(np.radians(lat[a])) * np.cos(np.radians(lat[b]))
         * np.sin(np.radians(lon[b] - lon[a]) / 2) ** 2)
    h = np.clip(h, 0, 1)
    return 2 * EARTH_RADIUS_M * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def _tie(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a and b; ``root`` leads from each number to the least of its group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _close_rows(tile: pa.Table, report: np.ndarray, metres: float, days: int) -> Iterator[tuple]:
    """Rows a, b of different reports that are linked, a at home; all rows of a report a come together.

    ``tile`` is sorted by report. Rows are filed under each pair of their codes and sorted by day."""
    lat, lon, day, home = (tile[c].to_numpy() for c in ("lat", "lon", "day", "home"))
    codes = tile["codes"].combine_chunks()
    listed = pc.list_parent_indices(codes).to_numpy()
    code = codes.flatten().dictionary_encode().indices.to_numpy().astype("int64")
    row, pair = [], []
    for step in range(1, pc.max(pc.list_value_length(codes)).as_py()):
        same = listed[step:] == listed[:-step]
        row.append(listed[step:][same])
        pair.append(code[:-step][same] * (code.max() + 1) + code[step:][same])
    row, day = np.concatenate(row), day.astype("int64") - day.min()
    filed = np.concatenate(pair) * (day.max() + days + 1) + day[row]
    order = np.argsort(filed)
    row, filed = row[order], filed[order]
    own = np.flatnonzero(home[row])
    own = own[np.argsort(row[own], kind="stable")]
    first = np.searchsorted(filed, filed[own] - days)
    met = np.searchsorted(filed, filed[own] + days, side="right") - first
    before = np.concatenate(([0], np.cumsum(met)))
    start = 0
    while start < len(own):
        stop = max(start + 1, np.searchsorted(before, before[start] + AT_ONCE, side="right") - 1)
        stop = np.searchsorted(report[row[own]], report[row[own[stop - 1]]], side="right")
        part = slice(start, stop)
        a = np.repeat(row[own[part]], met[part])
        b = row[np.arange(len(a)) + np.repeat(first[part] - before[part] + before[start], met[part])]
        # No way is shorter than the one between the latitudes; a little more covers rounding.
        near = (report[a] != report[b]) & (np.radians(np.abs(lat[a] - lat[b])) * EARTH_RADIUS_M <= metres * 1.001)
        a, b = a[near], b[near]
        near = _metres_apart(lat, lon, a, b) <= metres
        yield a[near], b[near]
        start = stop


def _tile_groups(tile: pa.Table, metres: float, days: int) -> pa.Table:
    """What :func:`linked_reports` returns, for one tile."""
    tile = tile.sort_by("dr_no")
    names = tile["dr_no"].combine_chunks().dictionary_encode()
    report, names = names.indices.to_numpy(), names.dictionary
    spread = np.zeros(len(names), dtype=bool)
    spread[report] = tile["spread"].to_numpy()
    root, links = np.arange(len(names)), np.zeros(len(names), dtype="int64")
    linked = np.zeros(len(names), dtype=bool)
    ends, others = [np.zeros(0, dtype="int64")], [np.zeros(0, dtype="int64")]
    for a, b in _close_rows(tile, report, metres, days):
        a, b = np.divmod(np.unique(report[a].astype("int64") * len(names) + report[b]), len(names))
        linked[a] = linked[b] = True
        _tie(root, a, b)
        links += np.bincount(a[~spread[a]], minlength=len(names))
        ends.append(a[spread[a]])
        others.append(b[spread[a]])
    found, ends, others = np.flatnonzero(linked), np.concatenate(ends), np.concatenate(others)
    text = pa.string()
    return pa.table({
        "dr_no": pa.concat_arrays([names.take(pa.array(found)), names.take(pa.array(ends))]).cast(text),
        "root": pa.concat_arrays([names.take(pa.array(root[found])).cast(text), pa.nulls(len(ends), text)]),
        "links": np.concatenate([links[found], np.zeros(len(ends), dtype="int64")]),
        "other": pa.concat_arrays([pa.nulls(len(found), text), names.take(pa.array(others)).cast(text)]),
    })


def linked_reports(rows: DataFrame, metres: float = METRES, days: int = DAYS) -> DataFrame:
    """Reports linked to others: they share two MO codes, lie at most ``metres`` apart
    and occurred at most ``days`` days apart.

    ``rows`` has dr_no, lat, lon, day (a number) and codes (sorted, distinct, two at
    least). Returns, for each tile where a report has links: dr_no; root, the least
    report linked to it within the tile, directly or through others; and links, the
    reports linked to it that were found at home. A report with several different
    rows can meet the same report in two tiles, so its links follow one by one, in
    ``other``, and aren't counted in ``links``.
    """
    # A straight line through the earth is shorter than the way on its surface; a little more covers rounding.
    reach = metres / EARTH_RADIUS_M * 1.001 + 1e-9
    # Dealt by report first, so that one shuffle serves both steps.
    rows = (rows.where("dr_no is not null").repartition("dr_no").distinct()
            .withColumn("spread", F.count("*").over(Window.partitionBy("dr_no")) > 1))
    tiled, home = rows, F.lit(True)
    directions = {k: (v, reach, PLACE_REACHES * reach) for k, v in on_sphere(F.col("lat"), F.col("lon")).items()}
    for k, (value, near, side) in (directions | {"t": (F.col("day"), days, DAY_REACHES * days)}).items():
        tiled = tiled.withColumn(f"tile_{k}", _tiles(value, near, side))
        home = home & (F.col(f"tile_{k}") == F.floor(value / side))
    tile = [f"tile_{k}" for k in "xyzt"]
    return (tiled.select(*tile, "dr_no", "lat", "lon", "day", "codes", "spread", home.alias("home")).groupBy(*tile)
            .applyInArrow(lambda t: _tile_groups(t, metres, days),
                          "dr_no string, root string, links long, other string"))


def linked_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked report: its series (the smallest report number reachable over
    links), the series' size and the report's own links."""
    rows = (located_incidents(spark, data_dir).where(F.col("date_occ").isNotNull())
            .select("dr_no", "lat", "lon", F.unix_date("date_occ").alias("day"),
                    F.array_sort(F.array_distinct("mo_codes")).alias("codes"))
            .where(F.size("codes") > 1))
    found = sinks.materialize(linked_reports(rows), storage.run_folder(spark, "report_links"))
    single = (found.where("other is not null").select("dr_no", "other").distinct()
              .groupBy("dr_no").agg(F.lit(None).cast("string").alias("root"), F.count("*").alias("links")))
    reports = (found.where("other is null").select("dr_no", "root", "links").unionByName(single).groupBy("dr_no")
               .agg(F.min("root").alias("part"), F.collect_set("root").alias("parts"),
                    F.sum("links").alias("direct_links")))
    reports = sinks.materialize(reports, storage.run_folder(spark, "report_series"))
    # A report seen in several tiles ties their groups together.
    ties = reports.where(F.size("parts") > 1).select(F.col("part").alias("a"), F.explode("parts").alias("b"))
    parts = (reports.groupBy("part").agg(F.count("*").alias("reports"))
             .join(components(ties).withColumnRenamed("node", "part"), "part", "left")
             .select("part", "reports", F.coalesce("root", "part").alias("series_id")))
    sizes = parts.groupBy("series_id").agg(F.sum("reports").alias("series_reports"))
    return (reports.join(parts.join(sizes, "series_id").drop("reports"), "part")
            .select("dr_no", "series_id", "series_reports", "direct_links"))


# DuckDB SQL over views named after the raw tables: the links, by comparing all rows that share a code.
REPORT_LINKS_DUCKDB = duck.with_ctes(duck.INCIDENTS, f"""loc AS (
  SELECT DISTINCT dr_no, lat_d, lon_d, occ, list_sort(list_distinct(codes)) AS codes FROM inc
  WHERE lat_d IS NOT NULL AND lon_d IS NOT NULL AND occ IS NOT NULL AND len(list_distinct(codes)) > 1
)""", body=f"""
SELECT DISTINCT a.dr_no AS a, b.dr_no AS b
FROM loc a JOIN loc b ON a.dr_no <> b.dr_no AND b.occ BETWEEN a.occ - {DAYS} AND a.occ + {DAYS}
WHERE len(list_intersect(a.codes, b.codes)) > 1
  AND {duck.haversine_sql('a.lat_d', 'a.lon_d', 'b.lat_d', 'b.lon_d')} <= {METRES}""")
