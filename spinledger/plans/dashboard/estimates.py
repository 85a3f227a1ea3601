"""Approximate metrics from sketches and samples. Sketches have a fixed size, so very little data is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from spinledger.functions.dates import truncate_to_month
from spinledger.operators.sampling import sample_per_key
from spinledger.plans.history.terms import (
    TRACK,
    filter_credited_rows,
    filter_listed_tracks,
)
from spinledger.sources.tables import resolve_output_folder, read_history, write_table
from spinledger.workspace import materialize

# A HyperLogLog sketch with 2**14 registers takes 8 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
ROLLING_WINDOW_DAYS = 28
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Tracking this many artist credits keeps the count error below 0.006% of all rows.
MAX_TRACKED_CREDITS = 40_000
# A credit is frequent above 0.1% of rows. The threshold is lowered by more than the maximum undercount.
FREQUENT_CREDIT_THRESHOLD = 0.00087
# Per-task credit sketches take megabytes each, too large to merge in a single task, so they are merged in groups.
MERGE_GROUPS = 1_000


def estimate_distinct_tracks(history: DataFrame) -> DataFrame:
    """Estimate distinct tracks per market and month, plus a per-market total where `load_month` is null."""
    monthly_sketches = (
        filter_listed_tracks(history)
        .groupBy("market", truncate_to_month("load_date").alias("load_month"))
        .agg(hll_sketch_agg(xxhash64(*TRACK), SKETCH_BITS).alias("sketch"))
    )
    grouped = monthly_sketches.groupingSets(
        [["market", "load_month"], ["market"]], "market", "load_month"
    )
    return grouped.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("track_estimate")
    )


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct track counts for each market."""
    return estimate_distinct_tracks(read_history(spark, data_dir))


def credit_sketches(history: DataFrame) -> DataFrame:
    """Build one HLL sketch of artist credits per market and load date, so new loads can be added incrementally."""
    grouped = filter_credited_rows(history).groupBy("market", "load_date")
    return grouped.agg(hll_sketch_agg("artists", SKETCH_BITS).alias("sketch"))


def estimate_rolling_credits(sketches: DataFrame) -> DataFrame:
    """Estimate distinct artist credits per market over the 28-day window ending on each load date,
    using only the output of `credit_sketches`."""
    window = (
        Window.partitionBy("market")
        .orderBy(unix_date("load_date"))
        .rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
    )
    return sketches.select(
        "market",
        "load_date",
        count("*").over(window).cast("int").alias("load_count"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "credit_estimate"
        ),
    )


def approx_rolling_distinct_artists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the credit sketches for the full history and compute the rolling estimates from them."""
    sketches = credit_sketches(read_history(spark, data_dir))
    return estimate_rolling_credits(
        write_table(sketches, resolve_output_folder(spark, output, "credit-sketches"))
    )


def estimate_duration_deciles(history: DataFrame) -> DataFrame:
    """Estimate the nine duration deciles per market, without deduplicating rows. Each is an observed value."""
    deciles = percentile_approx(
        "duration_ms", [decile / 10 for decile in range(1, 10)], QUANTILE_ACCURACY
    )
    return (
        history.filter(col("market").isNotNull() & (col("duration_ms") > 0))
        .groupBy("market")
        .agg(count("*").alias("row_count"), deciles.alias("deciles"))
        .select(
            "market",
            "row_count",
            posexplode("deciles").alias("at", "duration_estimate_ms"),
        )
        .select(
            "market",
            (col("at") + 1).alias("decile"),
            "row_count",
            "duration_estimate_ms",
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate track duration deciles for each market."""
    return estimate_duration_deciles(read_history(spark, data_dir))


def estimate_frequent_credits(history: DataFrame) -> DataFrame:
    """Find the artist credits that account for more than 0.1% of credited rows, using frequent-items sketches.

    One sketch is built per group of partitions, and each credit's counts are summed across sketches. There
    are no false negatives, and no credit with less than 0.08% of the rows is returned.
    """
    max_tracked = lit(MAX_TRACKED_CREDITS)
    group_top_k = materialize(
        history.filter(col("artists") != "")
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k", col("artists"), max_tracked, max_tracked
            ).alias("leaders"),
            count("*").alias("rows"),
        )
    )
    return (
        group_top_k.select(inline("leaders"))
        .groupBy(col("item").alias("artists"))
        .agg(F.sum("count").alias("row_estimate"))
        .withColumn("total_rows", group_top_k.agg(F.sum("rows")).scalar())
        .filter(col("row_estimate") >= FREQUENT_CREDIT_THRESHOLD * col("total_rows"))
    )


def frequent_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent artist credits across the full history."""
    return estimate_frequent_credits(read_history(spark, data_dir))


def sample_markets(
    history: DataFrame, rows_per_market: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of equal size per market, so small markets appear in previews.
    Each row's `weight` is the number of source rows it represents."""
    return sample_per_key(history, ["market"], rows_per_market, seed)


def dashboard_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a sample of 200 rows from each market."""
    return sample_markets(read_history(spark, data_dir), seed=seed)
