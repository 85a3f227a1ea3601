"""Album jobs: listing entries, version history, rank movements and market rollout delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from spinledger.functions.arrays import array_sum
from spinledger.functions.dates import to_utc_date, truncate_to_week, weeks_between
from spinledger.functions.text import join_artist_names
from spinledger.operators.ordered import SLICE_COLUMN, scan_in_order
from spinledger.plans.catalog.sightings import (
    ALBUM_ORDER,
    explode_albums,
    extract_album_sightings,
)
from spinledger.schemas import ALBUM_FIELDS
from spinledger.sources.tables import resolve_output_folder, read_archive, write_table
from spinledger.workspace import materialize

VERSIONED_FIELDS = ("name", "album_type", "release_date", "total_tracks")


def list_album_entries(documents: DataFrame) -> DataFrame:
    """Return one row per listed album, including albums without tracks, which are absent from the history."""
    return explode_albums(documents).select(
        "doc_id",
        "album_pos",
        "market",
        col("album.id").alias("album_id"),
        col("album.name").alias("album_name"),
        "album.album_type",
        "album.release_date",
        join_artist_names(col("album.artists")).alias("album_artists"),
        array_size("album.tracks").alias("track_count"),
        array_sum(col("album.tracks.duration_ms")).alias("duration_ms_total"),
    )


def album_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the album entries in the full archive."""
    return list_album_entries(
        read_archive(
            spark, data_dir, album=ALBUM_FIELDS, track=["duration_ms"], artist=["name"]
        )
    )


def album_versions(documents: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each album's name, type, release date and track count.

    A version starts whenever a sighting differs from the previous one, so reverting to earlier values creates a
    new version. A version's sighting count is derived from its first row number and that of the next version.
    """
    details = struct(*(col("album")[name].alias(name) for name in VERSIONED_FIELDS))
    sightings = scan_in_order(
        extract_album_sightings(documents).select(
            "album_id", *ALBUM_ORDER, details.alias("details")
        ),
        ["album_id"],
        ALBUM_ORDER,
        totals={"sighting_no": lit(1)},
        previous={"details_before": col("details")},
        following={"next_doc_id": col("doc_id")},
    )
    is_new_version = ~col("details").eqNullSafe(col("details_before"))
    # Also keep each album's last sighting, which is the end boundary for its final version's count.
    boundaries = sightings.withColumn("starts", is_new_version).filter(
        col("starts") | col("next_doc_id").isNull()
    )
    next_boundary = struct("starts", "fetched_at", "sighting_no")
    versions = scan_in_order(
        materialize(
            boundaries.select(
                "album_id",
                *ALBUM_ORDER,
                SLICE_COLUMN,
                "details",
                "starts",
                "sighting_no",
            )
        ),
        ["album_id"],
        ALBUM_ORDER,
        totals={"version_no": col("starts").cast("int")},
        following={"next": next_boundary},
    )
    is_superseded = col("next.starts")
    next_sighting_no = col("next.sighting_no")
    last_sighting_no = when(is_superseded, next_sighting_no - 1).otherwise(
        coalesce(next_sighting_no, "sighting_no")
    )
    return versions.filter("starts").select(
        "album_id",
        col("version_no").cast("int"),
        col("details.name").alias("album_name"),
        "details.album_type",
        "details.release_date",
        "details.total_tracks",
        col("fetched_at").alias("valid_from"),
        when(is_superseded, col("next.fetched_at")).alias("valid_to"),
        (last_sighting_no - col("sighting_no") + 1).alias("sighting_count"),
    )


def album_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the version history of all archived albums to a table."""
    versions = album_versions(
        read_archive(spark, data_dir, album=["id", *VERSIONED_FIELDS])
    )
    return write_table(versions, resolve_output_folder(spark, output, "album-versions"))


def get_weekly_listings(documents: DataFrame) -> DataFrame:
    """Return album sightings with a non-null market, adding `week_start` and the one-based rank `place`."""
    return extract_album_sightings(
        documents.filter(col("market").isNotNull())
    ).withColumns(
        {
            "week_start": truncate_to_week(to_utc_date("fetched_at")),
            "place": col("album_pos") + 1,
        }
    )


def compute_rank_movements(documents: DataFrame) -> DataFrame:
    """Compute each album's best rank per market and week, and classify its week-over-week movement
    as 'up', 'down', 'same', 'returned' (listed again after a gap) or 'new'."""
    week_window = Window.partitionBy("market", "album_id").orderBy("week_start")
    previous_listed_week = lag("week_start").over(week_window)
    was_listed_last_week = weeks_between(previous_listed_week, "week_start") == 1
    rank = col("best_place")
    previous_rank = col("previous_place")
    movement = (
        when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .when(rank == previous_rank, "same")
        .when(previous_listed_week.isNotNull(), "returned")
        .otherwise("new")
    )
    return (
        get_weekly_listings(documents)
        .groupBy("market", "week_start", "album_id")
        .agg(F.min("place").alias("best_place"))
        .withColumn(
            "previous_place", when(was_listed_last_week, lag(rank).over(week_window))
        )
        .withColumn("movement", movement)
    )


def album_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute album rank movements for the full archive."""
    return compute_rank_movements(read_archive(spark, data_dir, album=["id"]))


def compute_rollout_delays(documents: DataFrame) -> DataFrame:
    """Summarize each market's delay in weeks behind the earliest market, for albums listed in multiple markets."""
    album_window = Window.partitionBy("album_id")
    delay = col("delay")
    return (
        get_weekly_listings(documents)
        .groupBy("album_id", "market")
        .agg(F.min("week_start").alias("first_week"))
        .withColumn(
            "delay", weeks_between(F.min("first_week").over(album_window), "first_week")
        )
        .withColumn("markets", count("*").over(album_window))
        .filter(col("markets") > 1)
        .groupBy("market")
        .agg(
            count("*").alias("album_count"),
            count_if(delay == 0).alias("first_wave_count"),
            avg(delay).alias("avg_delay_weeks"),
            F.max(delay).alias("max_delay_weeks"),
        )
    )


def market_rollout_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market rollout delays for the full archive."""
    return compute_rollout_delays(read_archive(spark, data_dir, album=["id"]))
