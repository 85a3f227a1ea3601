"""Track duration histograms and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    map_values,
    sequence,
    struct,
    try_element_at,
)

from spinledger.functions.arrays import integer_divide, array_sum
from spinledger.functions.dates import truncate_to_month
from spinledger.operators.quantiles import exact_percentiles, value_counts
from spinledger.plans.history.terms import (
    TRACK,
    repartition_by_track,
    filter_tracks_with_duration,
)
from spinledger.sources.tables import read_history

BUCKET_SECONDS = 30
LAST_BUCKET_SECONDS = 600
PERCENTILES = {"p25_ms": 0.25, "median_ms": 0.5, "p75_ms": 0.75, "p95_ms": 0.95}


def compute_duration_histogram(history: DataFrame) -> DataFrame:
    """Count distinct tracks per market in 30-second buckets, including empty ones. The last bucket is open-ended."""
    bucket_start = least(
        integer_divide(col("duration_ms"), BUCKET_SECONDS * 1000) * BUCKET_SECONDS,
        lit(LAST_BUCKET_SECONDS),
    )
    market_buckets = (
        repartition_by_track(filter_tracks_with_duration(history), "market")
        .select("market", *TRACK)
        .distinct()
        .groupBy("market", bucket_start.cast("int").alias("start"))
        .agg(count("*").alias("tracks"))
        .groupBy("market")
        .agg(map_from_entries(collect_list(struct("start", "tracks"))).alias("buckets"))
    )
    all_bucket_starts = sequence(lit(0), lit(LAST_BUCKET_SECONDS), lit(BUCKET_SECONDS))
    track_count = coalesce(try_element_at("buckets", "bucket_start_seconds"), lit(0))
    return market_buckets.withColumn(
        "bucket_start_seconds", explode(all_bucket_starts)
    ).select(
        "market",
        "bucket_start_seconds",
        track_count.alias("track_count"),
        (track_count / array_sum(map_values("buckets"))).alias("track_share"),
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track duration histogram for each market."""
    return compute_duration_histogram(read_history(spark, data_dir))


def compute_duration_percentiles(history: DataFrame) -> DataFrame:
    """Compute the exact quartiles and 95th percentile of track duration per market and month."""
    group_cols = ["market", "load_month"]
    tracks = (
        filter_tracks_with_duration(history)
        .select("market", truncate_to_month("load_date").alias("load_month"), *TRACK)
        .distinct()
    )
    percentiles = exact_percentiles(
        value_counts(tracks, group_cols, "duration_ms"), group_cols, PERCENTILES
    )
    return percentiles.withColumnRenamed("size", "track_count")


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track duration percentiles for each market and month."""
    return compute_duration_percentiles(read_history(spark, data_dir))
