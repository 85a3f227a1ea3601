"""Streams the two response logs and lands each market as soon as all its requests have a final response.

A listing is complete when every one of its entries has a final response. Listed and answered positions are tracked
as two bitmasks of at most 50 bits, so duplicate, late and out-of-order rows all aggregate to the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    get_json_object,
    json_array_length,
    lit,
    max_by,
    posexplode_outer,
    when,
)

from spinledger.operators.joins import join_on, disable_broadcast
from spinledger.operators.ranking import last_per_key
from spinledger.plans.ingestion import responses
from spinledger.plans.ingestion.documents import nest_documents
from spinledger.plans.ingestion.responses import (
    ALBUM_KEY,
    ALBUMS_PER_LISTING,
    ENTRY_KEY,
    LISTING_KEY,
)
from spinledger.schemas import LISTING_LOG_SCHEMA, TRACK_LOG_SCHEMA
from spinledger.session import run_concurrently
from spinledger.sources.batch_tables import BATCH, BatchLog, KeyedTable
from spinledger.sources.landing import (
    init_landing_area,
    publish_documents,
    read_document_texts,
)
from spinledger.sources.web_api import HTTP_TOO_MANY_REQUESTS
from spinledger.streaming.runner import apply_changes, create_stream_reader
from spinledger.workspace import drop_working_tables, materialize

# Each row is either a listing entry, which carries the listing's `requested_at`, or a track request attempt.
_UPDATE_SCHEMA = (
    "run_id BIGINT, market STRING, album_pos INT, album_id STRING, requested_at TIMESTAMP, album_text STRING, "
    "attempt INT, is_final BOOLEAN, succeeded BOOLEAN, tracks_text STRING, track_count INT"
)
_LANDED_SCHEMA = "market STRING, requested_at TIMESTAMP, run_id BIGINT"
_PROGRESS_SCHEMA = (
    f"{_LANDED_SCHEMA}, open_entries INT, track_count BIGINT, batches ARRAY<BIGINT>"
)

NUM_BUCKETS = 16


def land_finished_markets(
    spark: SparkSession, listing_dir: str, track_dir: str, landing: str, state_dir: str
) -> DataFrame:
    """Overwrite each market's file in `landing` with its latest complete listing, and return all listings.

    An entry's response is final, even if it failed, on the second attempt or on a first that wasn't rate limited.
    A market whose listing failed or has `open_entries` keeps its existing file. A late response updates the file
    if its listing `is_current`.

    Each micro-batch's parsed rows are persisted once. Every listing records the IDs of the batches that contain its
    rows, so a micro-batch reads only those, and reads the text columns only for the files it writes. The streaming
    query itself is stateless.
    """
    batch_log = BatchLog(f"{state_dir}/journal", _UPDATE_SCHEMA)
    progress_table = KeyedTable(
        f"{state_dir}/listings", _PROGRESS_SCHEMA, LISTING_KEY, buckets=NUM_BUCKETS
    )
    landed_table = KeyedTable(f"{state_dir}/landed", _LANDED_SCHEMA, ["market"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_log.write(batch_df, batch_id)
        affected_keys_df = materialize(
            batch_log.read(spark, [batch_id]).select(*LISTING_KEY).distinct()
        )
        prior_batches = (
            progress_table.read_before(batch_id, affected_keys_df)
            .select(explode("batches"))
            .distinct()
            .collect()
        )
        updates_df = batch_log.read(
            spark, {batch_id, *(prior_id for (prior_id,) in prior_batches)}
        )
        progress_df = materialize(
            _compute_progress(
                join_on(updates_df, affected_keys_df, LISTING_KEY, "left_semi")
            )
        )
        run_concurrently(
            spark,
            lambda: progress_table.upsert(progress_df, batch_id),
            lambda: publish_completed(updates_df, progress_df, batch_id),
        )
        drop_working_tables(affected_keys_df, progress_df)

    def publish_completed(
        updates_df: DataFrame, progress_df: DataFrame, batch_id: int
    ) -> None:
        completed_df = progress_df.filter(
            col("requested_at").isNotNull() & (col("open_entries") == 0)
        ).select(landed_table.columns)
        candidates_df = completed_df.unionByName(
            landed_table.read_before(batch_id, completed_df.select("market"))
        )
        latest_df = last_per_key(candidates_df, ["market"], ["requested_at", "run_id"])
        to_publish_df = materialize(
            latest_df.join(completed_df, LISTING_KEY, "left_semi")
        )
        documents_df = _build_documents(
            join_on(updates_df, to_publish_df, LISTING_KEY, "left_semi")
        )
        run_concurrently(
            spark,
            lambda: publish_documents(documents_df, landing),
            lambda: landed_table.upsert(to_publish_df, batch_id),
        )
        drop_working_tables(to_publish_df)

    init_landing_area(spark, landing)
    log_streams = create_stream_reader(spark, LISTING_LOG_SCHEMA).parquet(
        listing_dir
    ), create_stream_reader(spark, TRACK_LOG_SCHEMA).parquet(track_dir)
    apply_changes(_build_updates(*log_streams), process_batch, state_dir)

    files_df = read_document_texts(spark, landing).withColumn(
        "market", get_json_object("document", "$.market")
    )
    current_df = (
        landed_table.read(spark)
        .select(*LISTING_KEY, lit(True).alias("is_current"))
        .join(files_df, "market", "left")
    )
    return (
        progress_table.read(spark)
        .filter(col("requested_at").isNotNull())
        .join(current_df, LISTING_KEY, "left")
        .fillna(False, ["is_current"])
        .select(*LISTING_KEY, "open_entries", "is_current", "track_count", "document")
    )


def _build_updates(listing_log_df: DataFrame, track_log_df: DataFrame) -> DataFrame:
    valid_listings_df = responses.parse_listings(listing_log_df).filter(
        col("outcome") == "ok"
    )
    entries_df = valid_listings_df.select(
        "*", posexplode_outer("album_id").alias("album_pos", "listed_id")
    ).select(
        *ENTRY_KEY,
        col("listed_id").alias("album_id"),
        "requested_at",
        get("album_text", "album_pos").alias("album_text"),
    )
    attempt = col("attempt")
    attempts_df = responses.parse_track_responses(track_log_df, "items STRING").select(
        *ENTRY_KEY,
        "album_id",
        "attempt",
        (
            (attempt == 2)
            | ((attempt == 1) & ~col("status").eqNullSafe(HTTP_TOO_MANY_REQUESTS))
        ).alias("is_final"),
        col("answer").isNotNull().alias("succeeded"),
        when(col("answer").isNotNull(), responses.items_json()).alias("tracks_text"),
    )
    attempts_with_counts_df = attempts_df.withColumn(
        "track_count", json_array_length("tracks_text")
    )
    return entries_df.unionByName(attempts_with_counts_df, allowMissingColumns=True)


def _last_success_value(column_name: str) -> Column:
    return max_by(column_name, when(col("succeeded"), responses.attempt_order())).alias(
        column_name
    )


def _compute_progress(updates_df: DataFrame) -> DataFrame:
    """Aggregate the progress of each listing. `requested_at` is null while only its track responses have arrived."""

    def position_bitmask(condition: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("long"), col("album_pos"))
        return bit_or(
            when(
                condition & col("album_pos").between(0, ALBUMS_PER_LISTING - 1), bit
            ).otherwise(0)
        )

    open_entries = bit_count(
        bit_or("listed").bitwiseAND(bitwise_not(bit_or("answered")))
    )
    total_tracks = coalesce(
        F.sum(bit_count("listed").cast("long") * col("track_count")), lit(0)
    )
    return (
        updates_df.groupBy(*ALBUM_KEY)
        .agg(
            F.max("requested_at").alias("requested_at"),
            position_bitmask(col("requested_at").isNotNull()).alias("listed"),
            position_bitmask(col("is_final")).alias("answered"),
            _last_success_value("track_count"),
            collect_set(BATCH).alias("batches"),
        )
        .groupBy(*LISTING_KEY)
        .agg(
            F.max("requested_at").alias("requested_at"),
            open_entries.alias("open_entries"),
            when(open_entries == 0, total_tracks).alias("track_count"),
            array_distinct(flatten(collect_set("batches"))).alias("batches"),
        )
    )


def _build_documents(updates_df: DataFrame) -> DataFrame:
    entries_df = (
        updates_df.filter(col("requested_at").isNotNull())
        .select(*ENTRY_KEY, "album_id", "album_text")
        .distinct()
    )
    tracks_df = (
        updates_df.filter("succeeded")
        .groupBy(*ALBUM_KEY)
        .agg(_last_success_value("tracks_text"))
    )
    return nest_documents(
        entries_df.join(disable_broadcast(tracks_df), ALBUM_KEY, "left")
    )
