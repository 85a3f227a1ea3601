"""Monitor the response logs for error rates, throttling episodes and stale markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from spinledger.functions.arrays import integer_divide
from spinledger.functions.dates import to_utc_date
from spinledger.operators.ordered import scan_in_order
from spinledger.plans.ingestion.responses import ATTEMPT_KEY, retry_after_seconds
from spinledger.schemas import LISTING_LOG_SCHEMA, TRACK_LOG_SCHEMA
from spinledger.sources.batch_tables import BatchLog, KeyedTable
from spinledger.sources.web_api import HTTP_OK, HTTP_TOO_MANY_REQUESTS
from spinledger.streaming.runner import apply_changes, create_stream_reader

RATE_WINDOW = "5 minutes"
EPISODE_GAP_MICROS = 10_000_000
ALERT_FAILURE_THRESHOLD = 3


def update_error_rates(
    spark: SparkSession, track_dir: str, state_dir: str
) -> DataFrame:
    """Update and return the counts and rate of throttled and failed track attempts per market and 5-minute window."""
    status = col("status")
    error_rates_df = (
        create_stream_reader(spark, TRACK_LOG_SCHEMA)
        .parquet(track_dir)
        .select(*ATTEMPT_KEY, "requested_at", "status")
        .dropDuplicates(ATTEMPT_KEY)
        .groupBy(window("requested_at", RATE_WINDOW), "market")
        .agg(
            count("*").alias("attempt_count"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled_count"),
            count_if(
                status.isNull() | ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)
            ).alias("failed_count"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn(
            "error_rate",
            (col("throttled_count") + col("failed_count")) / col("attempt_count"),
        )
    )
    table = KeyedTable(
        f"{state_dir}/table",
        "window_start TIMESTAMP, market STRING, attempt_count BIGINT, throttled_count BIGINT, failed_count BIGINT, "
        "error_rate DOUBLE",
        ["window_start", "market"],
    )
    apply_changes(error_rates_df, table.upsert, state_dir)
    return table.read(spark)


def sessionize_throttled_attempts(attempts_df: DataFrame) -> DataFrame:
    """Sessionize each run's deduplicated throttled attempts into episodes, split at gaps of over ten seconds.

    Attempts in the same ten-second bucket always share an episode, so only the pre-aggregated buckets are
    sorted. A run's bucket count is bounded by its duration, regardless of its number of attempts.
    """
    micros = unix_micros("requested_at")
    buckets_df = attempts_df.groupBy(
        "run_id", integer_divide(micros, EPISODE_GAP_MICROS).alias("cell"), "market"
    ).agg(
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
        count("*").alias("attempts"),
        F.sum("wait").alias("wait"),
    )
    run_window = Window.partitionBy("run_id").orderBy("first", "market")
    gap = col("first") - F.max("last").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn("starts", gap > EPISODE_GAP_MICROS)
        .withColumn("episode", count_if("starts").over(run_window))
        .groupBy("run_id", "episode")
        .agg(
            timestamp_micros(F.min("first")).alias("first_at"),
            timestamp_micros(F.max("last")).alias("last_at"),
            F.sum("attempts").alias("throttled_count"),
            count_distinct("market").alias("market_count"),
            F.sum("wait").alias("wait_seconds"),
        )
        .drop("episode")
    )


def update_throttle_episodes(
    spark: SparkSession, track_dir: str, state_dir: str
) -> DataFrame:
    """Update and return the throttling episodes of each run.

    A late attempt can extend an episode or merge two, which a session window allows only within the
    watermark. Throttled attempts are therefore stored, and any run with a new one is sessionized again.
    """
    wait_seconds = when(col("attempt") == 1, retry_after_seconds()).otherwise(0)
    log_df = create_stream_reader(spark, TRACK_LOG_SCHEMA).parquet(track_dir)
    throttled_df = log_df.filter(col("status") == HTTP_TOO_MANY_REQUESTS).select(
        *ATTEMPT_KEY, "requested_at", wait_seconds.alias("wait")
    )
    attempt_log = BatchLog(
        f"{state_dir}/attempts",
        "run_id BIGINT, market STRING, album_pos INT, attempt INT, requested_at TIMESTAMP, wait INT",
    )
    table = KeyedTable(
        f"{state_dir}/table",
        "run_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, throttled_count BIGINT, market_count BIGINT, "
        "wait_seconds BIGINT",
        ["run_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        attempt_log.write(batch_df, batch_id)
        table.upsert(
            sessionize_throttled_attempts(
                attempt_log.read_touched(spark, batch_id, ["run_id"]).distinct()
            ),
            batch_id,
        )

    apply_changes(throttled_df, process_batch, state_dir)
    return table.read(spark)


def summarize_days(requests_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated listing requests into mergeable summaries per market and day: the latest request,
    the success count (`oks`), the last success time, and the leading, trailing and longest failure streaks.
    """
    key_cols = ["market", "day"]
    is_ok = col("status").eqNullSafe(HTTP_OK)
    streaks_df = (
        scan_in_order(
            requests_df,
            key_cols,
            ["requested_at", "run_id"],
            totals={"streak": is_ok.cast("int")},
        )
        .groupBy(*key_cols, "streak")
        .agg(
            count_if(~is_ok).alias("failures"),
            F.max(struct("requested_at", "run_id", "status")).alias("last"),
            F.max(when(is_ok, col("requested_at"))).alias("last_ok_at"),
        )
    )
    return streaks_df.groupBy(*key_cols).agg(
        F.max("last").alias("last"),
        F.max("last_ok_at").alias("last_ok_at"),
        F.max("streak").alias("oks"),
        F.sum(when(col("streak") == 0, col("failures")).otherwise(0)).alias("leading"),
        max_by("failures", "streak").alias("trailing"),
        F.max("failures").alias("longest"),
    )


def merge_daily_summaries(daily_df: DataFrame) -> DataFrame:
    """Merge daily summaries into each market's state. A multi-day failure streak is keyed by the number of prior
    successes, and sums one day's trailing failures, any days without a success, and a later day's leading failures.
    """
    cumulative_oks = F.sum("oks").over(Window.partitionBy("market").orderBy("day"))
    trailing_failures = when(col("oks") > 0, col("trailing")).otherwise(0)
    streak_segments = array(
        struct(
            (col("oks_so_far") - col("oks")).alias("streak"),
            col("leading").alias("failures"),
        ),
        struct(col("oks_so_far").alias("streak"), trailing_failures.alias("failures")),
    )
    failures_since_ok = max_by("failures", "streak")
    return (
        daily_df.withColumn("oks_so_far", cumulative_oks)
        .select("market", "last", "last_ok_at", "longest", inline(streak_segments))
        .groupBy("market", "streak")
        .agg(
            F.sum("failures").alias("failures"),
            *(F.max(name).alias(name) for name in ("last", "last_ok_at", "longest")),
        )
        .groupBy("market")
        .agg(
            F.max("last")["run_id"].alias("last_run_id"),
            F.max("last")["status"].alias("last_status"),
            F.max("last_ok_at").alias("last_ok_at"),
            failures_since_ok.alias("failures_since_ok"),
            greatest(F.max("failures"), F.max("longest")).alias(
                "longest_failure_streak"
            ),
            (failures_since_ok >= ALERT_FAILURE_THRESHOLD).alias("alert"),
        )
    )


def update_market_freshness(
    spark: SparkSession, listing_dir: str, state_dir: str
) -> DataFrame:
    """Update and return each market's fetch state, with an alert after three consecutive failures.

    A late-arriving success can split any past failure streak, so the requests are stored. Each batch
    recomputes only the days for which it has requests.
    """
    log_df = create_stream_reader(spark, LISTING_LOG_SCHEMA).parquet(listing_dir)
    request_log = BatchLog(
        f"{state_dir}/requests",
        "market STRING, day DATE, requested_at TIMESTAMP, run_id BIGINT, status INT",
    )
    daily_table = KeyedTable(
        f"{state_dir}/table",
        "market STRING, day DATE, last STRUCT<requested_at: TIMESTAMP, run_id: BIGINT, status: INT>, "
        "last_ok_at TIMESTAMP, oks BIGINT, leading BIGINT, trailing BIGINT, longest BIGINT",
        ["market", "day"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        request_log.write(batch_df, batch_id)
        daily_table.upsert(
            summarize_days(
                request_log.read_touched(spark, batch_id, ["day", "market"]).distinct()
            ),
            batch_id,
        )

    apply_changes(
        log_df.withColumn("day", to_utc_date("requested_at")).select(
            *request_log.columns
        ),
        process_batch,
        state_dir,
    )
    return merge_daily_summaries(daily_table.read(spark))
