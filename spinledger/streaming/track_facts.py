"""Builds track facts directly from the two response logs, without landing intermediate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    flatten,
    inline,
    max_by,
    posexplode_outer,
    struct,
    transform,
)

from spinledger.operators.gathering import ANSWERS_PER_TASK, estimate_partition_count
from spinledger.plans.ingestion import responses
from spinledger.plans.ingestion.responses import ALBUM_KEY, ENTRY_KEY
from spinledger.plans.loading.facts import track_columns
from spinledger.schemas import (
    LANDED_TRACKS_SCHEMA,
    LISTING_LOG_SCHEMA,
    TRACK_LOG_SCHEMA,
)
from spinledger.session import use_high_compression
from spinledger.sources.batch_tables import KeyedTable
from spinledger.streaming.runner import apply_changes, create_stream_reader
from spinledger.workspace import (
    drop_working_tables,
    materialize,
    materialize_with_metrics,
)

NUM_BUCKETS = 16

_STORED_TRACK_SCHEMA = (
    "run_id BIGINT, market STRING, album_pos INT, track_pos INT, "
    "release_date STRING, track_name STRING, duration_ms INT, artists STRING"
)
_STORED_ALBUM_SCHEMA = (
    "run_id BIGINT, market STRING, album_id STRING, entries ARRAY<STRUCT<album_pos: INT, release_date: STRING>>, "
    "answered STRUCT<album_pos: INT, attempt: INT>, "
    "tracks ARRAY<STRUCT<track_name: STRING, duration_ms: INT, artists: STRING>>"
)


def update_track_facts(
    spark: SparkSession, listing_dir: str, track_dir: str, state_dir: str
) -> DataFrame:
    """Incrementally update and return the fact table, which has one row per listing entry and track.

    A stream-stream join can't retract rows when a later response supersedes an earlier one. Instead, a state table
    holds the entries (at most 50) and the latest successful response per run, market and album. Each micro-batch is
    merged into that table, and the fact rows of the affected albums are replaced. Both tables are bucketed by run,
    so a micro-batch reads only the buckets that contain its runs. The streaming query itself is stateless.
    """
    listings_df = responses.parse_listings(
        create_stream_reader(spark, LISTING_LOG_SCHEMA).parquet(listing_dir)
    )
    entries_df = responses.explode_entries(
        listings_df.filter(col("outcome") == "ok"), "release_date"
    ).select(*ALBUM_KEY, array(struct("album_pos", "release_date")).alias("entries"))
    track_responses_df = responses.get_successful_attempts(
        create_stream_reader(spark, TRACK_LOG_SCHEMA).parquet(track_dir),
        f"items {LANDED_TRACKS_SCHEMA}",
    ).select(
        *ALBUM_KEY,
        responses.attempt_order().alias("answered"),
        transform("answer.items", lambda track: struct(*track_columns(track))).alias(
            "tracks"
        ),
    )
    album_table = KeyedTable(
        f"{state_dir}/albums", _STORED_ALBUM_SCHEMA, ALBUM_KEY, buckets=NUM_BUCKETS
    )
    track_table = KeyedTable(
        f"{state_dir}/table", _STORED_TRACK_SCHEMA, ENTRY_KEY, buckets=NUM_BUCKETS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with use_high_compression(batch_df.sparkSession):
            # A run maps to the same bucket in both tables, so collect the buckets once while materializing the batch.
            updates_df, metrics = materialize_with_metrics(
                batch_df, buckets=album_table.touched_buckets()
            )
            pruned_album_table = album_table.touching(metrics["buckets"])
            pruned_track_table = track_table.touching(metrics["buckets"])
            combined_df = updates_df.unionByName(
                pruned_album_table.read_before(batch_id, updates_df.select(*ALBUM_KEY))
            )
            # An album has the same tracks across markets, so co-locating them compresses well in shuffles and files.
            merged_df = materialize(
                _merge_album_state(
                    combined_df.repartition(
                        estimate_partition_count(updates_df, ANSWERS_PER_TASK),
                        "run_id",
                        "album_id",
                    )
                )
            )
            pruned_album_table.upsert(merged_df, batch_id, is_stored=True)
            pruned_track_table.upsert(
                _build_track_rows(merged_df), batch_id, is_stored=True
            )
        drop_working_tables(updates_df, merged_df)

    apply_changes(
        entries_df.unionByName(track_responses_df, allowMissingColumns=True),
        process_batch,
        state_dir,
    )
    return track_table.read(spark).filter(col("track_pos").isNotNull())


def _merge_album_state(albums_df: DataFrame) -> DataFrame:
    return albums_df.groupBy("run_id", "album_id", "market").agg(
        array_distinct(flatten(collect_set("entries"))).alias("entries"),
        F.max("answered").alias("answered"),
        max_by("tracks", "answered").alias("tracks"),
    )


def _build_track_rows(albums_df: DataFrame) -> DataFrame:
    """Explode albums into one row per entry and track.

    An entry without tracks yields a tombstone row with a null `track_pos`, which replaces its previous rows.
    """
    return (
        albums_df.select("run_id", "market", "tracks", inline("entries"))
        .select(
            *ENTRY_KEY,
            "release_date",
            posexplode_outer("tracks").alias("track_pos", "track"),
        )
        .select(*ENTRY_KEY, "track_pos", "release_date", "track.*")
    )
