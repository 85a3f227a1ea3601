"""Recover albums dropped by a run, using responses already in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, max_by, posexplode, struct

from spinledger.operators.joins import join_on, disable_broadcast
from spinledger.plans.ingestion import responses
from spinledger.plans.ingestion.monitoring import find_dropped_entries
from spinledger.plans.ingestion.responses import ATTEMPT_KEY, ENTRY_KEY
from spinledger.plans.loading.facts import track_columns
from spinledger.schemas import LANDED_TRACKS_SCHEMA
from spinledger.sources.tables import read_logs


def recover_failed_tracks(listing_log: DataFrame, track_log: DataFrame) -> DataFrame:
    """Recover track rows for listing entries whose requests all failed, without resending any requests.

    Track requests are market-independent, so the album's latest response with tracks, from any run or market,
    can replace the failed one. Entries for which the API successfully returned no tracks are not recovered.
    """
    failed_entries = find_dropped_entries(
        listing_log, track_log, "release_date"
    ).filter(col("cause") != "no_tracks")
    response_struct = struct(
        col("run_id").alias("source_run_id"),
        col("market").alias("source_market"),
        "answer.items",
    )
    latest_responses = (
        responses.get_successful_attempts(track_log, f"items {LANDED_TRACKS_SCHEMA}")
        .filter(array_size("answer.items") > 0)
        .groupBy("album_id")
        .agg(
            max_by(response_struct, struct("requested_at", *ATTEMPT_KEY)).alias(
                "latest"
            )
        )
    )
    recovered_entries = join_on(
        failed_entries, disable_broadcast(latest_responses), ["album_id"]
    )
    return recovered_entries.select(
        "*", posexplode("latest.items").alias("track_pos", "track")
    ).select(
        *ENTRY_KEY,
        "track_pos",
        "release_date",
        *track_columns(col("track")),
        "latest.source_run_id",
        "latest.source_market",
    )


def recover_lost_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover track rows lost to failed requests in the recorded runs, where another response provides them."""
    return recover_failed_tracks(*read_logs(spark, data_dir))
