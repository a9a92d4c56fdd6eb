"""Build small raw tables for job tests. Every value is invented for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from blotter.sources.tables import INCIDENT_COLUMNS, SCHEMAS

DEFAULT_INCIDENT = {c: None for c in INCIDENT_COLUMNS} | {
    "date_rptd": "01/02/2015 12:00:00 AM",
    "date_occ": "01/01/2015 12:00:00 AM",
    "time_occ": "1200",
    "area": "1",
    "area_name": "Alpha",
    "rpt_dist_no": "0101",
    "part_1_2": "1",
    "crm_cd": "230",
    "crm_cd_desc": "THEFT",
    "status": "IC",
    "status_desc": "Invest Cont",
    "lat": "34.0",
    "lon": "-118.3",
}


def incident(dr_no: str, **values) -> dict:
    row = dict(DEFAULT_INCIDENT)
    row["dr_no"] = dr_no
    row.update(values)
    return row


def write_tables(spark: SparkSession, early=(), late=(), stations=(), mo_lines=(), zip_income=(),
                 zip_population=()) -> str:
    """Write the six raw tables (all text) into a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="blotter-small-")
    data = {
        "crimes_2010_2019": [tuple(r[c] for c in INCIDENT_COLUMNS) for r in early],
        "crimes_2020_present": [tuple(r[c] for c in INCIDENT_COLUMNS) for r in late],
        "police_stations": [tuple(s) for s in stations],
        "mo_lines": [(v,) for v in mo_lines],
        "zip_income": [tuple(z) for z in zip_income],
        "zip_population": [tuple(z) for z in zip_population],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def station(fid: str, division: str, lat, lon) -> tuple:
    """(x, y, fid, division, location, prec): x is longitude, y latitude."""
    return (None if lon is None else str(lon), None if lat is None else str(lat), fid, division,
            "1 MAIN ST", fid)


def population(zip_code: str, size) -> tuple:
    return (zip_code, "1000", "35", "500", "500", "400", size)
