"""Tables maintained incrementally from the document archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from spinledger.functions.dates import to_utc_date, truncate_to_week
from spinledger.plans.catalog.sightings import (
    ALBUM_ORDER,
    extract_album_sightings,
    explode_tracks,
)
from spinledger.plans.catalog.tracks import TrackCatalog
from spinledger.schemas import build_archive_schema
from spinledger.sources.batch_tables import BatchLog, KeyedTable
from spinledger.streaming.runner import apply_changes, create_stream_reader
from spinledger.workspace import drop_working_tables, materialize


def update_track_catalog(
    spark: SparkSession, archive_dir: str, state_dir: str
) -> DataFrame:
    """Merge newly archived documents into the catalog, which has one current row per track, and return it."""
    schema = build_archive_schema(album=["id"], artist=["name"])
    catalog = TrackCatalog(f"{state_dir}/table")
    apply_changes(
        create_stream_reader(spark, schema).parquet(archive_dir),
        catalog.merge,
        state_dir,
    )
    return catalog.read(spark)


def update_first_seen_albums(
    spark: SparkSession, archive_dir: str, state_dir: str
) -> DataFrame:
    """Update and return the table of each album's first occurrence in each market.

    Streaming deduplication would keep the first row to arrive. Taking the minimum instead lets a
    late-arriving document with an earlier fetch time correct the row.
    """
    documents_df = create_stream_reader(
        spark, build_archive_schema(album=["id", "name", "release_date"], track=[])
    ).parquet(archive_dir)
    occurrence = struct(
        *ALBUM_ORDER, col("album.name").alias("album_name"), "album.release_date"
    )
    first_seen_df = (
        extract_album_sightings(documents_df.filter(col("market").isNotNull()))
        .groupBy("market", "album_id")
        .agg(F.min(occurrence).alias("first"))
        .select("market", "album_id", "first.*")
        .withColumnRenamed("fetched_at", "first_seen_at")
    )
    table = KeyedTable(
        f"{state_dir}/table",
        "market STRING, album_id STRING, first_seen_at TIMESTAMP, doc_id BIGINT, "
        "album_name STRING, release_date STRING",
        ["market", "album_id"],
    )
    apply_changes(first_seen_df, table.upsert, state_dir)
    return table.read(spark)


def update_weekly_artist_counts(
    spark: SparkSession, archive_dir: str, state_dir: str
) -> DataFrame:
    """Update and return each artist's weekly distinct counts of tracks, markets and documents.

    Exact distinct counts must track the values already seen, and a set per artist would be unbounded. Seen
    tracks and markets are therefore stored as table rows, and each batch appends only the new ones. Each
    document arrives only once, so documents are counted without storing their IDs.
    """
    key_cols = ["week_start", "artist_id"]
    metrics = {
        "track_count": "track.id",
        "market_count": "market",
        "document_count": "doc_id",
    }
    seen_log = BatchLog(
        f"{state_dir}/counted",
        "week_start DATE, artist_id STRING, kind STRING, value STRING",
    )
    table = KeyedTable(
        f"{state_dir}/table",
        "week_start DATE, artist_id STRING, track_count BIGINT, market_count BIGINT, document_count BIGINT",
        key_cols,
    )
    metric_structs = (
        struct(lit(metric).alias("kind"), col(source_col).cast("string").alias("value"))
        for metric, source_col in metrics.items()
    )
    documents_df = create_stream_reader(
        spark, build_archive_schema(album=[], track=["id", "artists"], artist=["id"])
    ).parquet(archive_dir)
    artist_values_df = (
        explode_tracks(documents_df)
        .withColumn("week_start", truncate_to_week(to_utc_date("fetched_at")))
        .withColumn("artist_id", explode("track.artists.id"))
        .select(*key_cols, inline(array(*metric_structs)))
        .dropna()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = materialize(batch_df.distinct())
        # Safe to collect: at most one row per calendar week. Only these weeks are read from earlier batches.
        weeks = [
            row.week_start
            for row in distinct_df.select("week_start").distinct().collect()
        ]
        seen_df = seen_log.read_before(spark, batch_id).filter(
            col("week_start").isin(weeks)
        )
        is_document = col("kind") == "document_count"
        seen_log.write(
            distinct_df.filter(~is_document).join(
                seen_df, seen_log.columns, "left_anti"
            ),
            batch_id,
        )

        new_df = (
            seen_log.read(spark, [batch_id])
            .select(*seen_log.columns)
            .unionByName(distinct_df.filter(is_document))
        )
        increments_df = new_df.select(
            *key_cols,
            *((col("kind") == metric).cast("long").alias(metric) for metric in metrics),
        )
        previous_df = table.read_before(
            batch_id, distinct_df.filter(is_document).select(*key_cols)
        )
        grouped = increments_df.unionByName(
            previous_df.filter(col("week_start").isin(weeks))
        ).groupBy(*key_cols)
        table.upsert(
            grouped.agg(*(F.sum(metric).alias(metric) for metric in metrics)), batch_id
        )
        drop_working_tables(distinct_df)

    apply_changes(artist_values_df, process_batch, state_dir)
    return table.read(spark)
