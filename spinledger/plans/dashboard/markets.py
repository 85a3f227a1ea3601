"""Track overlap between markets and market-exclusive tracks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set

from spinledger.operators.joins import join_on
from spinledger.operators.overlap import count_shared_items
from spinledger.plans.history.terms import TRACK, filter_listed_tracks
from spinledger.sources.tables import read_history
from spinledger.workspace import materialize


def find_market_exclusive_tracks(history: DataFrame) -> DataFrame:
    """Return tracks listed in exactly one market, flagging whether their artist credit is also exclusive to it."""
    # collect_set is bounded: at most one date per load for each track.
    tracks = materialize(
        filter_listed_tracks(history)
        .groupBy(*TRACK)
        .agg(
            F.min("market").alias("market"),
            F.max("market").alias("last_market"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
            array_size(collect_set("load_date")).cast("long").alias("load_count"),
        )
    )
    credit_flags = (
        tracks.filter(col("artists") != "")
        .groupBy("artists")
        .agg((F.min("market") == F.max("last_market")).alias("artist_is_local"))
    )
    exclusive_tracks = tracks.filter(col("market") == col("last_market")).drop(
        "last_market"
    )
    return join_on(exclusive_tracks, credit_flags, ["artists"], "left")


def market_exclusive_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-exclusive tracks across the full history."""
    return find_market_exclusive_tracks(read_history(spark, data_dir))


def compute_market_similarities(df: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    """For each ordered market pair (`first`, `second`), including self-pairs, return the number of
    `shared` items and each market's distinct item count (`first_size`, `second_size`).
    """
    pair_counts = materialize(count_shared_items(df, "market", item_cols))
    market_sizes = pair_counts.filter(col("first") == col("second"))
    for side in ("first", "second"):
        pair_counts = pair_counts.join(
            market_sizes.select(side, col("shared").alias(f"{side}_size")), side
        )
    return pair_counts


def compare_markets(history: DataFrame) -> DataFrame:
    """For each market pair, count the tracks listed in both or only one and compute the Jaccard similarity."""
    shared = col("shared")
    first_size = col("first_size")
    second_size = col("second_size")
    return (
        compute_market_similarities(filter_listed_tracks(history), TRACK)
        .filter(col("first") < col("second"))
        .select(
            col("first").alias("market_a"),
            col("second").alias("market_b"),
            shared.alias("shared_tracks"),
            (first_size - shared).alias("only_a"),
            (second_size - shared).alias("only_b"),
            (shared / (first_size + second_size - shared)).alias("similarity"),
        )
    )


def market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise track overlap of all markets in the history table."""
    return compare_markets(read_history(spark, data_dir))
