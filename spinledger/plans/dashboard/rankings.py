"""Top-N rankings of artists, tracks and title words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    explode,
    sort_array,
)

from spinledger.functions.dates import truncate_to_month
from spinledger.functions.text import distinct_words, format_duration
from spinledger.operators.joins import join_on
from spinledger.operators.ranking import top_n_per_key
from spinledger.plans.history.terms import (
    TRACK,
    filter_credited_rows,
    filter_listed_tracks,
    filter_tracks_with_duration,
)
from spinledger.sources.tables import read_history
from spinledger.workspace import materialize


def rank_credits(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top artist credits by track count per market and month, with their share of credited tracks."""
    group_cols = ["market", "load_month"]
    credit_counts = materialize(
        filter_listed_tracks(filter_credited_rows(history))
        .select("market", truncate_to_month("load_date").alias("load_month"), *TRACK)
        .distinct()
        .groupBy(*group_cols, "artists")
        .agg(count("*").alias("track_count"))
    )
    totals = credit_counts.groupBy(*group_cols).agg(
        F.sum("track_count").alias("all_tracks")
    )
    return (
        top_n_per_key(
            credit_counts, group_cols, [desc("track_count"), asc("artists")], top_n
        )
        .join(totals, group_cols)
        .withColumn("track_share", col("track_count") / col("all_tracks"))
        .select(*group_cols, "place", "artists", "track_count", "track_share")
    )


def top_artists_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 artist credits for each market and month."""
    return rank_credits(read_history(spark, data_dir))


def rank_by_reach(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top tracks by market count per load date, with the markets that list them."""
    # collect_set is bounded: at most one code per market for each track.
    track_markets = (
        filter_listed_tracks(history)
        .groupBy("load_date", *TRACK)
        .agg(sort_array(collect_set("market")).alias("market_list"))
        .withColumn("market_count", array_size("market_list").cast("long"))
    )
    order_by = [
        desc("market_count"),
        asc("track_name"),
        asc("artists"),
        asc_nulls_last("duration_ms"),
    ]
    ranked = top_n_per_key(track_markets, ["load_date"], order_by, top_n)
    return ranked.select("load_date", "place", *TRACK, "market_count", "market_list")


def widest_released_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most widely released tracks for each load date."""
    return rank_by_reach(read_history(spark, data_dir))


def rank_by_duration(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the longest tracks per market and load date. Tied tracks share a rank and are all kept.

    The number of ties is unbounded, so distinct durations are ranked instead of tracks. Only the few rows
    that match a top duration are then deduplicated by track key.
    """
    group_cols = ["market", "load_date"]
    valid_rows = filter_tracks_with_duration(history)
    durations = valid_rows.select(*group_cols, "duration_ms").distinct()
    top_durations = materialize(
        top_n_per_key(durations, group_cols, [desc("duration_ms")], top_n).drop("place")
    )
    tracks = materialize(
        join_on(valid_rows, top_durations, [*group_cols, "duration_ms"], "left_semi")
        .select(*group_cols, *TRACK)
        .distinct()
    )
    cumulative_count = F.sum("tied").over(
        Window.partitionBy(*group_cols).orderBy(desc("duration_ms"))
    )
    ranked = (
        tracks.groupBy(*group_cols, "duration_ms")
        .agg(count("*").alias("tied"))
        .withColumn("place", cumulative_count - col("tied") + 1)
        .filter(col("place") <= top_n)
    )
    return join_on(tracks, ranked, [*group_cols, "duration_ms"]).select(
        *group_cols,
        *TRACK,
        col("place").cast("int"),
        format_duration(col("duration_ms")).alias("length_text"),
    )


def longest_tracks_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 tracks by duration, including ties, for each market and load date."""
    return rank_by_duration(read_history(spark, data_dir))


def rank_title_words(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top title words per month, ranked by the number of distinct tracks containing them."""
    word_counts = (
        history.filter(col("track_name").isNotNull())
        .select(truncate_to_month("load_date").alias("load_month"), *TRACK)
        .distinct()
        .select("load_month", explode(distinct_words(col("track_name"))).alias("word"))
        .groupBy("load_month", "word")
        .agg(count("*").alias("track_count"))
    )
    ranked = top_n_per_key(
        word_counts, ["load_month"], [desc("track_count"), asc("word")], top_n
    )
    return ranked.select("load_month", "place", "word", "track_count")


def top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 title words for each month."""
    return rank_title_words(read_history(spark, data_dir))
