"""Trend reports on release timing, listing lag, new tracks and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    substring,
    weekday,
    when,
)

from spinledger.functions.dates import (
    parse_strict_date,
    week_start_sequence,
    truncate_to_week,
    weeks_between,
)
from spinledger.operators.quantiles import exact_percentiles, value_counts
from spinledger.plans.history.terms import (
    ENTRY,
    TRACK,
    repartition_by_track,
    filter_listed_tracks,
)
from spinledger.sources.tables import read_history
from spinledger.workspace import materialize

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
FIRST_WEEK_DAYS = 7
AVERAGE_WEEKS = 4


def _filter_full_release_dates(releases: DataFrame) -> DataFrame:
    """Keep rows with a valid, full release date. Year-only and month-only dates are dropped, not imputed."""
    return releases.withColumn(
        "released_on", parse_strict_date(col("release_date"))
    ).filter(col("released_on").isNotNull())


def count_releases_by_weekday(history: DataFrame) -> DataFrame:
    """Count releases per release month and weekday, deduplicated across markets and loads."""
    releases = (
        history.filter(col("track_name").isNotNull())
        .select("release_date", *TRACK)
        .distinct()
    )
    return (
        _filter_full_release_dates(releases)
        .groupBy(substring("release_date", 1, 7).alias("release_month"))
        .agg(
            *(
                count_if(weekday("released_on") == day_index).alias(name)
                for day_index, name in enumerate(WEEKDAYS)
            ),
            count("*").alias("release_count"),
        )
    )


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly release counts by weekday for the full history."""
    return count_releases_by_weekday(read_history(spark, data_dir))


def compute_listing_lags(history: DataFrame) -> DataFrame:
    """Count each market's releases by listing lag (days from release date to first load): early, within
    the first week, or later. Also compute the exact median lag."""
    listed_tracks = repartition_by_track(
        filter_listed_tracks(history), "market", "release_date", "load_date"
    )
    releases = listed_tracks.groupBy(*ENTRY).agg(F.min("load_date").alias("first_load"))
    lags = _filter_full_release_dates(releases).withColumn(
        "lag", datediff("first_load", "released_on")
    )
    lag_counts = value_counts(lags, ["market"], "lag")
    lag = col("value")
    lag_buckets = {
        "early_count": lag < 0,
        "first_week_count": lag.between(0, FIRST_WEEK_DAYS),
        "later_count": lag > FIRST_WEEK_DAYS,
    }
    return (
        lag_counts.groupBy("market")
        .agg(
            *(
                F.sum(when(condition, col("occurrences")).otherwise(0)).alias(name)
                for name, condition in lag_buckets.items()
            )
        )
        .join(
            exact_percentiles(lag_counts, ["market"], {"median_lag_days": 0.5}),
            "market",
        )
        .select(
            "market",
            col("size").alias("release_count"),
            *lag_buckets,
            "median_lag_days",
        )
    )


def release_listing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing lag statistics for every market."""
    return compute_listing_lags(read_history(spark, data_dir))


def count_new_tracks_by_week(history: DataFrame) -> DataFrame:
    """Count first-seen tracks per market and week, with the week-over-week change, a four-week moving average
    and a running total. Weeks without a load are filled with zero."""
    weekly_counts = materialize(
        repartition_by_track(filter_listed_tracks(history), "market", "load_date")
        .groupBy("market", *TRACK)
        .agg(
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
        .groupBy("market", truncate_to_week("first_load").alias("week_start"))
        .agg(count("*").alias("new_tracks"), F.max("last_load").alias("last_load"))
    )
    all_weeks = weekly_counts.agg(
        week_start_sequence(F.min("week_start"), truncate_to_week(F.max("last_load")))
    ).scalar()
    markets = weekly_counts.select("market").distinct()
    market_weeks = markets.select("market", all_weeks.alias("weeks")).select(
        "market", explode("weeks").alias("week_start")
    )
    market_window = Window.partitionBy("market").orderBy("week_start")
    return (
        market_weeks.join(weekly_counts, ["market", "week_start"], "left")
        .fillna(0, ["new_tracks"])
        .select(
            "market",
            "week_start",
            "new_tracks",
            (col("new_tracks") - F.lag("new_tracks").over(market_window)).alias(
                "week_change"
            ),
            avg("new_tracks")
            .over(market_window.rowsBetween(1 - AVERAGE_WEEKS, 0))
            .alias("avg_4_weeks"),
            F.sum("new_tracks").over(market_window).alias("total_so_far"),
        )
    )


def weekly_new_track_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly new-track trend for every market."""
    return count_new_tracks_by_week(read_history(spark, data_dir))


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Group (market, track) pairs into cohorts by first listed week and compute the share listed N weeks later."""
    # The collected set is bounded: at most one date per calendar week.
    track_weeks = (
        filter_listed_tracks(history)
        .groupBy("market", *TRACK)
        .agg(collect_set(truncate_to_week("load_date")).alias("weeks"))
    )
    cohort_size = F.max("still_listed").over(Window.partitionBy("cohort_week"))
    return (
        track_weeks.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week", weeks_between("cohort_week", "week").alias("weeks_later")
        )
        .agg(count("*").alias("still_listed"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("still_listed") / col("cohort_size"))
    )


def listing_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rates for every weekly cohort."""
    return compute_cohort_retention(read_history(spark, data_dir))
