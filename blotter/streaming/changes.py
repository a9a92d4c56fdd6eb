"""Streaming jobs that find changes: new versions of reports, and divisions whose reports rise.

Rows are deduplicated as they arrive, and the file sink writes each result
once, also over stops and restarts. Files may come in any order, so the
deduplication and the join keep every key they have seen: on a large cluster
configure the RocksDB state store provider.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.control_chart import alerts
from blotter.functions.parse import us_date
from blotter.functions.text import upper_key
from blotter.plans import duckdb_prelude as duck
from blotter.plans.quality import read_latest, write_version
from blotter.sources import storage, tables
from blotter.sources.tables import EXTRACTS
from blotter.streaming.jobs import FILES_PER_TRIGGER, extract_files, extract_stream

#: A Monday, from which weeks are numbered.
FIRST_MONDAY = "0001-01-01"


def _append(rows: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Write what has arrived so far to the Parquet table at ``table_dir``, each row once."""
    (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(table_dir).awaitTermination())


def status_change_stream(spark: SparkSession, early: str, late: str, table_dir: str, checkpoint: str,
                         max_files: int = FILES_PER_TRIGGER) -> None:
    """Append dr_no, old_status and new_status for each status that a report has in the files under
    ``late`` and a different one that it has under ``early``, as soon as both have arrived."""
    def versions(source: str, name: str) -> DataFrame:
        rows = extract_stream(spark, source, max_files).select("dr_no", F.col("status").alias(name))
        return rows.dropDuplicates(["dr_no", name])

    changed = versions(early, "old_status").join(versions(late, "new_status"), "dr_no").where("old_status <> new_status")
    _append(changed.select("dr_no", "old_status", "new_status"), table_dir, checkpoint)


def weekly_report_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                         max_files: int = FILES_PER_TRIGGER) -> None:
    """Append each report once for each division and week (its Monday) that it was reported in."""
    rows = extract_stream(spark, source, max_files).select(
        upper_key("area_name").alias("division"), F.to_date(F.date_trunc("week", us_date("date_rptd"))).alias("week"), "dr_no")
    _append(rows.where("division is not null and week is not null").dropDuplicates(["division", "week", "dr_no"]),
            table_dir, checkpoint)


def rising_divisions(reports: DataFrame) -> DataFrame:
    """Alerts of each division's control chart over ``reports`` (division, week; a row for each report).

    Columns division, week, reports and expected, the mean of the chart's first year."""
    weeks = reports.groupBy("division", "week").agg(F.count("*").alias("reports"))
    number = (F.datediff("week", F.lit(FIRST_MONDAY).cast("date")) / 7).cast("long")

    def chart(rows: pd.DataFrame) -> pd.DataFrame:  # a division has one row a week
        found = list(alerts(zip(rows["number"].tolist(), rows["reports"].tolist())))
        return pd.DataFrame([(rows["division"].iloc[0], *a) for a in found], columns=["division", "number", "reports", "expected"])

    found = (weeks.select("division", number.alias("number"), "reports").groupBy("division")
             .applyInPandas(chart, "division string, number long, reports long, expected double"))
    week = F.date_add(F.lit(FIRST_MONDAY).cast("date"), (F.col("number") * 7).cast("int"))
    return found.select("division", week.alias("week"), "reports", "expected")


def refresh_alerts(spark: SparkSession, source: str, folder: str, max_files: int = FILES_PER_TRIGGER) -> DataFrame:
    """Take in the files that have arrived under ``source`` and bring the table of alerts in ``folder`` up to date.

    The charts are drawn anew from the weekly reports, since a late report can change
    any week. A run that stops leaves the last complete table of alerts in place."""
    weekly_report_stream(spark, source, f"{folder}/weekly", f"{folder}/checkpoint", max_files)
    write_version(spark, rising_divisions(spark.read.parquet(f"{folder}/weekly")), f"{folder}/alerts")
    return read_latest(spark, f"{folder}/alerts")


def status_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of case status between the two extracts, found as both stream in."""
    run = storage.run_folder(spark, "status_changes_stream")
    early, late = (tables.table_path(data_dir, f"{name}*") for name in EXTRACTS.values())  # a stream reads a glob or folder
    status_change_stream(spark, early, late, f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def area_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a small but lasting rise of a division's reports adds up, from the streamed extracts."""
    return refresh_alerts(spark, extract_files(data_dir), storage.run_folder(spark, "area_alerts_stream"))


# DuckDB SQL over views named after the raw tables, stating what the job returns.
STATUS_CHANGES_STREAM_DUCKDB = duck.with_ctes(duck.RAW_INCIDENTS, body="""
SELECT DISTINCT a.dr_no, a.status, b.status FROM crimes_2010_2019 a JOIN crimes_2020_present b
ON a.dr_no = b.dr_no AND a.status <> b.status""")
