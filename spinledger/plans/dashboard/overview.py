"""Summary metrics, latest market snapshots, the totals cube and track search."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from spinledger.functions.dates import truncate_to_month
from spinledger.operators.joins import join_on
from spinledger.plans.history.terms import (
    ENTRY,
    TRACK,
    repartition_by_track,
    filter_listed_tracks,
    positive_duration,
)
from spinledger.sources.tables import resolve_output_folder, read_history, write_table
from spinledger.workspace import materialize

MS_PER_MINUTE = 60_000
# Maps each dashboard filter dimension to the flag column indicating whether a total is grouped by it.
FILTER_FLAGS = {
    "load_month": "by_month",
    "market": "by_market",
    "release_year": "by_year",
}


def get_current_snapshot(history: DataFrame) -> DataFrame:
    """Return the entries in each market's latest load and how many days it lags the latest load overall."""
    latest_loads = materialize(
        history.groupBy("market").agg(F.max("load_date").alias("load_date"))
    )
    max_load_date = latest_loads.agg(F.max("load_date")).scalar()
    return (
        join_on(
            history.filter(col("market").isNotNull()),
            latest_loads,
            ["market", "load_date"],
            "left_semi",
        )
        .groupBy(*ENTRY, "load_date")
        .agg(count("*").alias("copies"))
        .withColumn("days_behind", datediff(max_load_date, "load_date"))
    )


def latest_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each market."""
    return get_current_snapshot(read_history(spark, data_dir))


def summarize_loads(history: DataFrame) -> DataFrame:
    """Compute row, track and credit counts and durations per load date and market. All metrics except
    `row_count` use deduplicated tracks, so rerunning a load doesn't change them."""
    duration = positive_duration()
    return (
        repartition_by_track(filter_listed_tracks(history), "load_date", "market")
        .groupBy("load_date", "market", *TRACK)
        .agg(F.sum("copies").alias("copies"))
        .groupBy("load_date", "market")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("track_count"),
            count_distinct(nullif("artists", lit(""))).alias("credit_count"),
            (coalesce(F.sum(duration), lit(0)) / MS_PER_MINUTE).alias("total_minutes"),
            try_divide(F.sum(duration), count(duration)).alias("avg_duration_ms"),
        )
    )


def market_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each load date and market."""
    return summarize_loads(read_history(spark, data_dir))


def compute_totals_cube(history: DataFrame) -> DataFrame:
    """Compute totals for every combination of the load month, market and release year dimensions.

    Distinct track counts aren't additive, so they are computed for every grouping set. `cube` would shuffle
    each track eight times to do that. Instead, rows are pre-aggregated to one per track at the finest grain
    and repartitioned by track, so they can be expanded into grouping sets and counted within each partition.
    """
    year = nullif(regexp_extract("release_date", "^[0-9]{4}", 0), lit("")).cast("int")
    cube_cols = [*FILTER_FLAGS.values(), *FILTER_FLAGS]

    def build_cube_key(mask: tuple[bool, ...]) -> Column:
        flags = (
            lit(is_grouped).alias(flag)
            for is_grouped, flag in zip(mask, FILTER_FLAGS.values())
        )
        values = (
            when(lit(is_grouped), col(name)).alias(name)
            for is_grouped, name in zip(mask, FILTER_FLAGS)
        )
        return struct(*flags, *values)

    cube_keys = array(
        *map(build_cube_key, product([True, False], repeat=len(FILTER_FLAGS)))
    )
    return (
        history.withColumns(
            {"load_month": truncate_to_month("load_date"), "release_year": year}
        )
        .groupBy(*TRACK, *FILTER_FLAGS)
        .agg(count("*").alias("rows"), F.sum("duration_ms").alias("length"))
        .repartition(*TRACK)
        .select(*TRACK, "rows", "length", inline(cube_keys))
        .groupBy(*TRACK, *cube_cols)
        .agg(F.sum("rows").alias("rows"), F.sum("length").alias("length"))
        .groupBy(*cube_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            count("track_name").alias("track_count"),
            coalesce(F.sum("length"), lit(0)).alias("duration_ms_total"),
        )
    )


def dashboard_totals_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the totals cube to a table."""
    return write_table(
        compute_totals_cube(read_history(spark, data_dir)),
        resolve_output_folder(spark, output, "totals"),
    )


def find_tracks(history: DataFrame, term: str) -> DataFrame:
    """Return tracks whose title or artists contain `term` (case-insensitive), with market and load statistics."""
    lowercase_term = lower(lit(term))
    return (
        filter_listed_tracks(history)
        .filter(
            lower("track_name").contains(lowercase_term)
            | lower("artists").contains(lowercase_term)
        )
        .groupBy(*TRACK)
        .agg(
            count_distinct("market").alias("market_count"),
            count_distinct("load_date").alias("load_count"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
    )


def search_tracks(spark: SparkSession, data_dir: str, term: str = "remix") -> DataFrame:
    """Search the full history for tracks matching `term`."""
    return find_tracks(read_history(spark, data_dir), term)
