"""Detection of duplicate recordings and near-duplicate albums with different IDs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    last,
    lit,
    lower,
    replace,
    when,
)

from spinledger.functions.arrays import sorted_distinct_values, integer_divide
from spinledger.operators import graphs
from spinledger.operators.joins import join_on
from spinledger.operators.ranking import last_per_key
from spinledger.operators.set_similarity import find_similar_sets
from spinledger.plans.catalog.sightings import (
    TRACK_ORDER,
    explode_tracks,
    extract_track_sightings,
)
from spinledger.sources.tables import read_archive
from spinledger.workspace import materialize

DURATION_TOLERANCE_MS = 2_000
ALBUM_SIMILARITY_THRESHOLD = Fraction(7, 10)
MIN_TITLES = 3


def group_recordings(
    documents: DataFrame, tolerance_ms: int = DURATION_TOLERANCE_MS
) -> DataFrame:
    """Cluster transitively matching tracks into recordings, each labeled by its minimum track ID.

    Two tracks match if their latest sightings have the same title (ignoring case and spaces), share an
    artist, and differ in duration by at most `tolerance_ms`. To avoid pairwise comparisons, durations are
    bucketed by the tolerance: all tracks with the same title, artist and bucket (`cell`) match, so only
    the minimum and maximum durations of adjacent buckets need to be compared.
    """
    sightings = extract_track_sightings(documents).select(
        "track_id",
        *TRACK_ORDER,
        "track.name",
        "track.duration_ms",
        col("track.artists.id").alias("artist_ids"),
    )
    tracks = materialize(
        last_per_key(sightings, ["track_id"], TRACK_ORDER).drop(*TRACK_ORDER)
    )
    bucket_keys = ["title", "artist_id", "cell"]
    bucketed_tracks = tracks.filter(col("duration_ms") > 0).select(
        "track_id",
        "duration_ms",
        replace(lower("name"), lit(" "), lit("")).alias("title"),
        integer_divide(col("duration_ms"), tolerance_ms + 1).alias("cell"),
        explode(sorted_distinct_values(col("artist_ids"))).alias("artist_id"),
    )
    bucketed_tracks = bucketed_tracks.filter(col("title") != "")

    duration_window = Window.partitionBy("title", "artist_id").orderBy("cell")
    matches_previous = (
        col("shortest") - lag("longest").over(duration_window) <= tolerance_ms
    )
    # Map each bucket to the first bucket in its run of consecutive matches, which keeps the graph shallow.
    run_start_id = last(
        when(col("joins_previous"), None).otherwise(col("least_id")), ignorenulls=True
    )
    buckets = (
        bucketed_tracks.groupBy(*bucket_keys)
        .agg(
            F.min("track_id").alias("least_id"),
            F.min("duration_ms").alias("shortest"),
            F.max("duration_ms").alias("longest"),
        )
        .withColumn("joins_previous", matches_previous)
        .select(*bucket_keys, run_start_id.over(duration_window).alias("target"))
    )
    edges = join_on(bucketed_tracks, buckets, bucket_keys).select(
        col("track_id").alias("source"), "target"
    )
    components = materialize(
        graphs.connected_components(edges.filter(col("source") != col("target")))
    )
    groups = graphs.with_group_sizes(
        components.toDF("track_id", "recording_id"), "recording_id", "group_size"
    )
    return tracks.join(groups, "track_id", "left").select(
        "track_id",
        coalesce("recording_id", "track_id").alias("recording_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def same_recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tracks in the archive by recording."""
    fields = {"track": ["id", "name", "duration_ms", "artists"], "artist": ["id"]}
    return group_recordings(read_archive(spark, data_dir, **fields))


def find_similar_albums(
    documents: DataFrame, threshold: Fraction = ALBUM_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find album pairs, such as standard and deluxe editions, whose lowercased track titles have a Jaccard similarity
    of at least `threshold` (default 70%). Albums with fewer than three titles are excluded as too small to compare.
    """
    titles = (
        explode_tracks(documents)
        .select(col("album.id").alias("set_id"), col("track.name").alias("token"))
        .dropna()
        .withColumn("token", lower("token"))
    )
    return find_similar_sets(titles, threshold, MIN_TITLES).select(
        col("first").alias("album_a"),
        col("second").alias("album_b"),
        col("shared").cast("int").alias("shared_titles"),
        "similarity",
    )


def near_duplicate_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate albums in the full archive."""
    return find_similar_albums(
        read_archive(spark, data_dir, album=["id"], track=["name"])
    )
