"""Data quality checks for missing, stale or invalid data in the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    when,
    xxhash64,
)

from spinledger.functions.dates import (
    parse_strict_date,
    week_start_sequence,
    parse_release_period,
    truncate_to_week,
)
from spinledger.operators.joins import join_on
from spinledger.plans.history.terms import ENTRY, SNAPSHOT
from spinledger.plans.loading.facts import read_archive_facts
from spinledger.schemas import HISTORY_COLUMNS
from spinledger.sources.tables import read_history, read_table
from spinledger.workspace import materialize

# With this many hashes, two snapshots with 90% Jaccard similarity have the same MinHash signature about 1 time in 30.
NUM_MIN_HASHES = 32


def profile_loads(history: DataFrame, markets: DataFrame) -> DataFrame:
    """Count duplicate rows and rows with missing or invalid values in each load."""
    market = col("market")
    duration = col("duration_ms")
    failure_conditions = {
        "no_track_name": coalesce("track_name", lit("")) == "",
        "null_duration": duration.isNull(),
        "nonpositive_duration": duration <= 0,
        "no_artist": col("artists") == "",
        "no_full_date": parse_strict_date(col("release_date")).isNull(),
    }

    def sum_if(condition, count_column: str):
        return F.sum(when(condition, col(count_column)).otherwise(0))

    market_metrics = (
        history.groupBy(*HISTORY_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("load_date", "market")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
            *(
                sum_if(condition, "copies").alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )
    return (
        market_metrics.join(
            markets.select("market", lit(True).alias("known")), "market", "left"
        )
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(market.isNull(), "rows").alias("null_market"),
            sum_if(market.isNotNull() & col("known").isNull(), "rows").alias(
                "unknown_market"
            ),
            *(
                F.sum(name).alias(name)
                for name in [*failure_conditions, "surplus_rows"]
            ),
        )
    )


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality profile of every load."""
    return profile_loads(
        read_history(spark, data_dir), read_table(spark, data_dir, "markets")
    )


def find_stale_candidates(history: DataFrame) -> DataFrame:
    """Return snapshots with the same MinHash signature as their market's previous one (`may_repeat`), plus those predecessors.

    Equal sets have equal signatures regardless of order or duplicates, so there are no false negatives. Tasks hold
    only a few hashes per snapshot, not its entries. Rows with a null load date can't be ordered among the loads,
    so they are always kept as candidates.
    """
    market_window = Window.partitionBy("market").orderBy("load_date")
    min_hashes = (
        F.min(xxhash64("digest", lit(seed))) for seed in range(NUM_MIN_HASHES)
    )
    return (
        history.select(*SNAPSHOT, xxhash64(*ENTRY).alias("digest"))
        .groupBy(*SNAPSHOT)
        .agg(array(*min_hashes).alias("min_hashes"))
        .withColumn(
            "may_repeat",
            col("min_hashes").eqNullSafe(lag("min_hashes").over(market_window)),
        )
        .withColumn("may_be_repeated", lead("may_repeat").over(market_window))
        .filter(col("may_repeat") | col("may_be_repeated") | col("load_date").isNull())
        .select(*SNAPSHOT, "may_repeat")
    )


def find_stale_loads(history: DataFrame) -> DataFrame:
    """Find loads in which a market has exactly the same entries as in its previous load. This happens when a
    failed fetch leaves the old file in place.

    Two snapshots are equal if they have the same distinct count and every entry of the later one was last seen
    in the earlier one. This gives an exact comparison without collecting the sets. MinHash is only a prefilter:
    it prunes snapshots that definitely differ, so their rows are neither shuffled nor sorted.
    """
    market_rows = history.filter(col("market").isNotNull())
    # Materialize so the planner sees how small the candidate set is and can join it without shuffling the history.
    candidates = materialize(find_stale_candidates(market_rows))
    last_seen = lag("load_date").over(Window.partitionBy(*ENTRY).orderBy("load_date"))
    snapshots = (
        join_on(
            market_rows.select(*ENTRY, "load_date"), candidates, SNAPSHOT, "left_semi"
        )
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy("market", "load_date")
        .agg(
            count("*").alias("distinct_rows"),
            count("last_seen").alias("seen_before"),
            F.min("last_seen").alias("all_seen_since"),
        )
    )
    market_window = Window.partitionBy("market").orderBy("load_date")
    distinct_count = col("distinct_rows")
    is_stale = (
        col("may_repeat")
        & (col("seen_before") == distinct_count)
        & (col("all_seen_since") == lag("load_date").over(market_window))
        & (distinct_count == lag(distinct_count).over(market_window))
    )
    return (
        join_on(snapshots, candidates, SNAPSHOT)
        .withColumn("fresh_on", when(is_stale, None).otherwise(col("load_date")))
        .withColumn("fresh_load_date", F.max("fresh_on").over(market_window))
        .filter(col("fresh_on").isNull())
        .withColumn("days_stale", datediff("load_date", "fresh_load_date"))
        .select("market", "load_date", "fresh_load_date", "days_stale", "distinct_rows")
    )


def stale_market_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale loads for every market."""
    return find_stale_loads(read_history(spark, data_dir))


def find_missing_weeks(history: DataFrame, markets: DataFrame) -> DataFrame:
    """Find weeks within the history's date range in which a configured market has no rows."""
    weekly_loads = materialize(
        history.groupBy(
            "market", truncate_to_week("load_date").alias("week_start")
        ).agg(F.max("load_date").alias("loaded_on"))
    )
    all_weeks = weekly_loads.agg(
        week_start_sequence(F.min("week_start"), F.max("week_start"))
    ).scalar()
    expected_weeks = markets.select("market", all_weeks.alias("weeks")).select(
        "market", explode("weeks").alias("week_start")
    )
    weeks_with_rows = weekly_loads.select(
        "week_start", lit(False).alias("whole_load_missing")
    ).distinct()
    return (
        expected_weeks.join(weekly_loads, ["market", "week_start"], "left")
        .withColumn(
            "last_load_date",
            F.max("loaded_on").over(Window.partitionBy("market").orderBy("week_start")),
        )
        .filter(col("loaded_on").isNull())
        .join(weeks_with_rows, "week_start", "left")
        .fillna(True, ["whole_load_missing"])
        .select("market", "week_start", "whole_load_missing", "last_load_date")
    )


def missing_market_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing weeks for every configured market."""
    return find_missing_weeks(
        read_history(spark, data_dir), read_table(spark, data_dir, "markets")
    )


def reconcile(history: DataFrame, facts: DataFrame) -> DataFrame:
    """Count matched, history-only and archive-only rows per load date and market. Only load dates present
    on both sides are compared, and duplicates are counted individually."""
    history_dates, archive_dates = (
        df.select("load_date").distinct() for df in (history, facts)
    )
    # Safe to broadcast (at most one row per calendar day); this filters out all other dates before the shuffle.
    common_dates = broadcast(
        materialize(history_dates.join(archive_dates, "load_date"))
    )

    def filter_and_tag(df: DataFrame, is_history: bool) -> DataFrame:
        return df.join(common_dates, "load_date", "left_semi").withColumn(
            "is_history", lit(is_history)
        )

    history_count = col("stored")
    archive_count = col("archived")
    matched_count = least(history_count, archive_count)
    return (
        filter_and_tag(history, True)
        .unionByName(filter_and_tag(facts, False))
        .groupBy(*HISTORY_COLUMNS)
        .agg(
            count_if("is_history").alias("stored"),
            count_if(~col("is_history")).alias("archived"),
        )
        .groupBy("load_date", "market")
        .agg(
            F.sum(matched_count).alias("matched_rows"),
            F.sum(history_count - matched_count).alias("history_only_rows"),
            F.sum(archive_count - matched_count).alias("archive_only_rows"),
        )
    )


def reconcile_history_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the history with the rows that the archive should have produced."""
    return reconcile(read_history(spark, data_dir), read_archive_facts(spark, data_dir))


def build_release_date_lookup(history: DataFrame) -> DataFrame:
    """Return each distinct release date string with its precision, date range and row count. Year-only and
    month-only values stay ranges; no day is imputed."""
    return (
        history.groupBy("release_date")
        .agg(count("*").alias("row_count"))
        .withColumn("period", parse_release_period(col("release_date")))
        .select("release_date", "period.*", "row_count")
    )


def normalize_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table for all release dates in the history."""
    return build_release_date_lookup(read_history(spark, data_dir))
