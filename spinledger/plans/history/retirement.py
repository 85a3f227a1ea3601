"""Keep the history table small by moving expired snapshots to a cold table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from spinledger.functions.dates import truncate_to_month
from spinledger.operators.joins import join_on
from spinledger.plans.history.terms import SNAPSHOT, compute_snapshot_metrics
from spinledger.sources.history import HistoryTable
from spinledger.sources.tables import resolve_output_folder, read_history
from spinledger.workspace import (
    list_child_names,
    exists,
    create_marker_file,
    qualify_path,
    write_once,
)

RETENTION_DAYS = 56

# The manifest key includes the file name so that late-arriving rows in a snapshot aren't mistaken for moved rows.
_MOVED_FILE_SCHEMA = "load_date DATE, market STRING, file_name STRING"
_MOVED_FILE_KEY = [*SNAPSHOT, "file_name"]


def find_expired_snapshots(
    history: DataFrame, kept_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return snapshots more than `kept_days` older than the latest load, except each market's last one per month."""
    snapshots = history.select(*SNAPSHOT).distinct()
    last_load_of_month = F.max("load_date").over(
        Window.partitionBy("market", truncate_to_month("load_date"))
    )
    age_days = datediff(snapshots.agg(F.max("load_date")).scalar(), "load_date")
    superseded = snapshots.withColumn("last", last_load_of_month).filter(
        col("load_date") < col("last")
    )
    return superseded.filter(age_days > kept_days).select(*SNAPSHOT)


def retire(
    spark: SparkSession,
    history: HistoryTable,
    cold: HistoryTable,
    kept_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Move a catalog table's expired snapshots to `cold`, and return metrics for both tables per snapshot and `tier`.

    A manifest of the files to move is written first. Their rows are appended to the cold table exactly once, and
    only then is each affected date partition switched to a folder of its remaining rows. Every row is therefore
    always in at least one table, and a rerun completes any interrupted move before planning the next. For other
    dates, the move reads only their markets, and loads may write to them concurrently. Nothing else may write to
    an old date while the job is running.
    """
    if not history.in_catalog:
        raise ValueError("Only a catalog table can give up a date's rows in one step.")
    manifests_dir = f"{history.folder(spark)}/_retirements"

    def read_with_file_name() -> DataFrame:
        return history.read(spark).select("*", "_metadata.file_name")

    def write_manifest(folder: str) -> None:
        files = read_with_file_name().select(*_MOVED_FILE_KEY).distinct()
        join_on(files, find_expired_snapshots(files, kept_days), SNAPSHOT).write.mode(
            "append"
        ).parquet(folder)

    incomplete_run_ids = [
        run_id
        for run_id in list_child_names(spark, manifests_dir)
        if not exists(spark, f"{manifests_dir}/{run_id}/done")
    ]
    for run_id in [*incomplete_run_ids, uuid.uuid4().hex]:
        manifest = spark.read.schema(_MOVED_FILE_SCHEMA).parquet(
            write_once(spark, f"{manifests_dir}/{run_id}", write_manifest)
        )
        # Safe to collect: at most one row per calendar day.
        dates = [
            row.load_date for row in manifest.select("load_date").distinct().collect()
        ]
        affected_rows = read_with_file_name().filter(col("load_date").isin(dates))
        cold.append_once(
            join_on(affected_rows, manifest, _MOVED_FILE_KEY, "left_semi"),
            f"retirement-{run_id}",
        )
        history.replace_dates(
            join_on(affected_rows, manifest, _MOVED_FILE_KEY, "left_anti"), dates
        )
        create_marker_file(spark, f"{manifests_dir}/{run_id}/done")

    history_metrics, cold_metrics = (
        compute_snapshot_metrics(table.read(spark)) for table in (history, cold)
    )
    tier_metrics = history_metrics.withColumn("tier", lit("history")).unionByName(
        cold_metrics.withColumn("tier", lit("cold"))
    )
    return tier_metrics.select(
        *SNAPSHOT, "tier", "row_count", "distinct_rows", "duration_ms_total"
    )


def retire_old_loads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kept_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Move expired snapshots to a cold table in a database at `output`, seeding its history table from `data_dir`."""
    folder = qualify_path(spark, resolve_output_folder(spark, output, "warehouse"))
    database = f"spinledger_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": database, "folder": folder},
    )
    history, cold = (
        HistoryTable(f"{database}.{name}", in_catalog=True)
        for name in ("track_history", "cold_history")
    )
    history.append_once(read_history(spark, data_dir), "start")
    return retire(spark, history, cold, kept_days)
