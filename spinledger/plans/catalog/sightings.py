"""Helpers for flattening the archive. A sighting is one occurrence of an album or a track in a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, posexplode

from spinledger.functions.arrays import sorted_distinct_values

DOCUMENT_COLUMNS = ["doc_id", "fetched_at", "market"]
# Sort keys that define a total order over sightings, from earliest to latest.
ALBUM_ORDER = ["fetched_at", "doc_id", "album_pos"]
TRACK_ORDER = [*ALBUM_ORDER, "track_pos"]


def explode_albums(documents: DataFrame) -> DataFrame:
    """Explode `data` into one row per element, including nulls, with the struct `album` and its index `album_pos`."""
    listing_length = array_size("data").alias("listing_length")
    return documents.select(*DOCUMENT_COLUMNS, listing_length, "data").select(
        *DOCUMENT_COLUMNS,
        "listing_length",
        posexplode("data").alias("album_pos", "album"),
    )


def extract_album_sightings(documents: DataFrame) -> DataFrame:
    """Return the exploded albums that have a non-null ID, exposed as `album_id`."""
    return (
        explode_albums(documents)
        .withColumn("album_id", col("album.id"))
        .filter(col("album_id").isNotNull())
    )


def explode_tracks(documents: DataFrame) -> DataFrame:
    """Explode each album's `tracks`, including null elements, into the struct `track` and its index `track_pos`."""
    return explode_albums(documents).select(
        "*", posexplode("album.tracks").alias("track_pos", "track")
    )


def extract_track_sightings(documents: DataFrame) -> DataFrame:
    """Return the exploded tracks that have a non-null ID, exposed as `track_id`."""
    return (
        explode_tracks(documents)
        .withColumn("track_id", col("track.id"))
        .filter(col("track_id").isNotNull())
    )


def lineup() -> Column:
    """Return the distinct artist IDs credited on a track, in ascending order."""
    return sorted_distinct_values(col("track.artists.id"))
