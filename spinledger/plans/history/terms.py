"""Shared definitions of a track, an entry and a load. The history has no IDs, so reports use natural keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    when,
)

from spinledger.operators.gathering import (
    COPIES,
    ROWS_PER_TASK,
    combine_and_repartition,
    estimate_partition_count,
)
from spinledger.workspace import materialize

# Natural key of a track. Values must match exactly, and null durations compare as equal.
TRACK = ["track_name", "artists", "duration_ms"]
# Natural key of an entry: every column except the load date.
ENTRY = ["market", "release_date", "track_name", "duration_ms", "artists"]
# Key of a snapshot: all rows for one market in one load. Null is treated as a separate market.
SNAPSHOT = ["load_date", "market"]


def filter_listed_tracks(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null market and track name."""
    return history.filter(col("market").isNotNull() & col("track_name").isNotNull())


def filter_tracks_with_duration(history: DataFrame) -> DataFrame:
    """Keep listed tracks with a positive duration."""
    return filter_listed_tracks(history).filter(col("duration_ms") > 0)


def filter_credited_rows(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null market and non-empty `artists`. The whole string is treated as one credit,
    because names can contain commas and it can't be split reliably."""
    return history.filter(col("market").isNotNull() & (col("artists") != ""))


def repartition_by_track(history: DataFrame, *columns: str) -> DataFrame:
    """Select the track key and `columns`, then combine and repartition by track so grouping by them needs no further shuffle.

    Rows per track are bounded by the number of markets and loads, so partition sizes stay bounded as the history grows.
    """
    return combine_and_repartition(
        history.select(*TRACK, *columns),
        TRACK,
        estimate_partition_count(history, ROWS_PER_TASK),
    )


def distinct_rows(history: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences in `copies`. The result is partitioned by track."""
    partitioned_df = repartition_by_track(
        history, "market", "release_date", "load_date"
    )
    return partitioned_df.groupBy(*ENTRY, "load_date").agg(F.sum(COPIES).alias(COPIES))


def positive_duration() -> Column:
    """Return the duration if it is positive, otherwise null."""
    return when(col("duration_ms") > 0, col("duration_ms"))


def total_duration() -> Column:
    return coalesce(F.sum("duration_ms"), lit(0)).alias("duration_ms_total")


def compute_snapshot_metrics(history: DataFrame) -> DataFrame:
    """Compute `row_count`, `distinct_rows` and `duration_ms_total` for each snapshot."""
    deduplicated_df = distinct_rows(history)
    return deduplicated_df.groupBy(*SNAPSHOT).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        coalesce(F.sum(col("copies") * col("duration_ms")), lit(0)).alias(
            "duration_ms_total"
        ),
    )


def build_load_calendar(history: DataFrame) -> DataFrame:
    """Return the distinct load dates, each with a one-based `load_no` and its `previous_load_date`.

    The result has at most one row per calendar day regardless of the history's size, so it is safe to broadcast.
    """
    date_window = Window.orderBy("load_date")
    load_dates = history.select("load_date").distinct()
    calendar = load_dates.select(
        "load_date",
        row_number().over(date_window).alias("load_no"),
        lag("load_date").over(date_window).alias("previous_load_date"),
    )
    return broadcast(materialize(calendar))
