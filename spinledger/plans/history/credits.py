"""Resolve the history's concatenated artist names to individual artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    posexplode_outer,
    struct,
)

from spinledger.functions.text import join_artist_names
from spinledger.operators.joins import disable_broadcast
from spinledger.plans.catalog.sightings import TRACK_ORDER, explode_tracks
from spinledger.sources.tables import read_archive, read_history


def build_credit_lookup(history: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per credit and artist, with a zero-based `artist_pos` and the credit's history row count.

    Artist names can contain commas, so credits are never split on a delimiter. Instead, they are joined to the
    archive's lineups on the concatenated names. If several lineups match (e.g. artists with the same name),
    `lineup_count` is above 1 and the most recently seen one is used. An unmatched credit yields one row with
    null artist columns.
    """
    named_artists = F.filter("track.artists", lambda artist: artist["name"].isNotNull())
    lineups = (
        explode_tracks(documents)
        .groupBy(named_artists.alias("lineup"))
        .agg(F.max(struct(*TRACK_ORDER)).alias("last_seen"))
        .groupBy(join_artist_names(col("lineup")).alias("artists"))
        .agg(
            max_by("lineup", "last_seen").alias("lineup"),
            count("*").alias("lineup_count"),
        )
    )
    credit_counts = (
        history.filter(col("artists") != "")
        .groupBy("artists")
        .agg(count("*").alias("row_count"))
    )
    return (
        credit_counts.join(disable_broadcast(lineups), "artists", "left")
        .select("*", posexplode_outer("lineup").alias("artist_pos", "artist"))
        .select(
            "artists",
            "artist_pos",
            col("artist.id").alias("artist_id"),
            col("artist.name").alias("artist_name"),
            coalesce("lineup_count", lit(0)).alias("lineup_count"),
            "row_count",
        )
    )


def split_history_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table mapping every credit in the history to its individual artists."""
    return build_credit_lookup(
        read_history(spark, data_dir), read_archive(spark, data_dir, track=["artists"])
    )
