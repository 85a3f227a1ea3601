"""Monitoring reports for ingestion runs, built from the response logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spinledger.functions import json_text
from spinledger.functions.dates import truncate_to_utc_hour
from spinledger.operators.joins import disable_broadcast
from spinledger.operators.ordered import scan_in_order
from spinledger.plans.ingestion import responses
from spinledger.plans.ingestion.responses import (
    ALBUM_KEY,
    ATTEMPT_KEY,
    ENTRY_KEY,
    LISTING_KEY,
)
from spinledger.sources.markets import market_codes_array
from spinledger.sources.tables import read_logs, read_table
from spinledger.sources.web_api import HTTP_OK, HTTP_TOO_MANY_REQUESTS

RATE_WINDOW_SECONDS = 30


def deduplicate_attempts(listing_log: DataFrame, track_log: DataFrame) -> DataFrame:
    """Return the distinct attempts from both logs, tagged by `kind` and without response bodies."""
    listings = listing_log.select(
        lit("listing").alias("kind"), *LISTING_KEY, "requested_at", "status"
    )
    tracks = track_log.select(
        lit("tracks").alias("kind"), *ENTRY_KEY, "attempt", "requested_at", "status"
    )
    return (
        listings.withColumn("attempt", lit(1))
        .unionByName(tracks, allowMissingColumns=True)
        .distinct()
    )


def audit_requests(listing_log: DataFrame, track_log: DataFrame) -> DataFrame:
    """Count requests and runs per market, kind and outcome. A request is classified by its highest
    recorded attempt, so a retry counts even if the first attempt was never logged."""
    listings = listing_log.select(
        lit("listing").alias("kind"), *LISTING_KEY, lit(1).alias("attempt"), "status"
    )
    tracks = track_log.select(
        lit("tracks").alias("kind"), *ENTRY_KEY, "attempt", "status"
    )
    last_status = max_by("status", "attempt")
    was_retried = F.max("attempt") > 1
    outcome = (
        when(was_retried & (last_status == HTTP_OK), "ok_after_retry")
        .when(was_retried, "failed_after_retry")
        .when(last_status == HTTP_OK, "ok")
        .when(last_status == HTTP_TOO_MANY_REQUESTS, "throttled")
        .when(last_status.isNull(), "no_answer")
        .otherwise("failed")
    )
    return (
        listings.unionByName(tracks, allowMissingColumns=True)
        .groupBy("kind", *ENTRY_KEY)
        .agg(outcome.alias("outcome"))
        .groupBy("market", "kind", "outcome")
        .agg(
            count("*").alias("request_count"),
            count_distinct("run_id").alias("run_count"),
        )
    )


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts for all recorded requests."""
    return audit_requests(*read_logs(spark, data_dir))


def summarize_runs(
    runs: DataFrame, markets: DataFrame, listing_log: DataFrame, track_log: DataFrame
) -> DataFrame:
    """Summarize each run's progress, duration and throttling, including runs with no logged requests."""
    is_listing = col("kind") == "listing"
    status = col("status")
    is_configured_market = array_contains(market_codes_array(markets), col("market"))
    requests = (
        deduplicate_attempts(listing_log, track_log)
        .withColumn("configured", is_listing & is_configured_market)
        .groupBy("kind", *ENTRY_KEY, "configured")
        .agg(
            count_if(is_listing & (status == HTTP_OK)).alias("listings_ok"),
            count_if(col("attempt") > 1).alias("retries"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            F.max("requested_at").alias("last_at"),
        )
    )
    count_exprs = {
        "listings_sent": count_if(is_listing),
        "listings_ok": F.sum("listings_ok"),
        "markets_reached": count_if("configured"),
        "track_requests": count_if(~is_listing),
        "retries": F.sum("retries"),
        "throttled": F.sum("throttled"),
    }
    run_stats = requests.groupBy("run_id").agg(
        F.max("last_at").alias("last_at"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    return (
        runs.join(run_stats, "run_id", "left")
        .fillna(0, list(count_exprs))
        .select(
            "run_id",
            "listings_sent",
            "listings_ok",
            (markets.agg(count("*")).scalar() - col("markets_reached")).alias(
                "markets_missing"
            ),
            "track_requests",
            "retries",
            "throttled",
            ((unix_micros("last_at") - unix_micros("started_at")) / 1e6).alias(
                "elapsed_seconds"
            ),
        )
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each recorded run."""
    runs = read_table(spark, data_dir, "ingest_runs")
    markets = read_table(spark, data_dir, "markets")
    return summarize_runs(runs, markets, *read_logs(spark, data_dir))


def compute_hourly_peaks(listing_log: DataFrame, track_log: DataFrame) -> DataFrame:
    """Compute each hour's request count and peak 30-second window across all runs, which share one rate limit.

    Each request emits +1 when sent and -1 after 30 seconds, so the sliding-window count (`pressure`) is a
    running total. The cost is independent of the number of requests in a window.
    """
    sent_at = unix_micros("requested_at")
    is_throttled = col("status").eqNullSafe(HTTP_TOO_MANY_REQUESTS)
    send_event = struct(sent_at.alias("at"), lit(1).alias("change"))
    expiry_event = struct(
        (sent_at + RATE_WINDOW_SECONDS * 1_000_000).alias("at"), lit(-1).alias("change")
    )
    is_request = col("change") > 0
    deltas_by_timestamp = (
        deduplicate_attempts(listing_log, track_log)
        .select(
            is_throttled.alias("is_throttled"), inline(array(send_event, expiry_event))
        )
        .groupBy("at")
        .agg(
            F.sum("change").alias("net_change"),
            count_if(is_request).alias("requests"),
            count_if(is_request & col("is_throttled")).alias("throttled"),
        )
    )
    return (
        scan_in_order(
            deltas_by_timestamp, [], ["at"], totals={"pressure": col("net_change")}
        )
        .filter(col("requests") > 0)
        .groupBy(truncate_to_utc_hour(timestamp_micros("at")).alias("hour_start"))
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("throttled").alias("throttled_count"),
            F.max("pressure").alias("peak_pressure"),
            timestamp_micros(min_by("at", struct(-col("pressure"), "at"))).alias(
                "peak_at"
            ),
        )
    )


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly peak request rates across all recorded requests."""
    return compute_hourly_peaks(*read_logs(spark, data_dir))


def summarize_retries(track_log: DataFrame) -> DataFrame:
    """Summarize throttled requests per Retry-After delay: how many were retried, and how many of those
    recovered, were throttled again or were retried too early. This shows whether a single retry
    is enough."""

    def value_for_attempt(attempt: int, value: Column) -> Column:
        return F.max(when(col("attempt") == attempt, value))

    status = col("status")
    sent_at = unix_micros("requested_at")
    return (
        track_log.filter((status == HTTP_TOO_MANY_REQUESTS) | (col("attempt") == 2))
        .groupBy(*ENTRY_KEY)
        .agg(
            value_for_attempt(1, responses.retry_after_seconds()).alias("wait_seconds"),
            value_for_attempt(2, status).alias("retry_status"),
            (value_for_attempt(2, sent_at) - value_for_attempt(1, sent_at)).alias(
                "waited_micros"
            ),
        )
        .filter(col("wait_seconds").isNotNull())
        .groupBy("wait_seconds")
        .agg(
            count("*").alias("throttled_count"),
            count("waited_micros").alias("retried_count"),
            count_if(col("retry_status") == HTTP_OK).alias("recovered_count"),
            count_if(col("retry_status") == HTTP_TOO_MANY_REQUESTS).alias(
                "throttled_again_count"
            ),
            count_if(col("waited_micros") < col("wait_seconds") * 1e6).alias(
                "too_early_count"
            ),
        )
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts for all recorded retries."""
    return summarize_retries(read_table(spark, data_dir, "track_responses"))


def find_dropped_entries(
    listing_log: DataFrame, track_log: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the listing entries that are silently dropped from the history for lack of tracks, with the cause."""
    outcomes = responses.compute_album_outcomes(track_log).withColumn(
        "recorded", lit(True)
    )
    status = col("last_status")
    cause = (
        when(col("recorded").isNull(), "not_recorded")
        .when(col("has_tracks").isNotNull(), "no_tracks")
        .when(status == HTTP_TOO_MANY_REQUESTS, "throttled")
        .when(status == HTTP_OK, "bad_body")
        .when(status.isNull(), "no_answer")
        .otherwise("http_error")
    )
    return (
        responses.extract_listing_entries(listing_log, *extra_columns)
        .join(disable_broadcast(outcomes), ALBUM_KEY, "left")
        .filter(~col("has_tracks").eqNullSafe(True))
        .select(*ENTRY_KEY, "album_id", *extra_columns, cause.alias("cause"))
    )


def albums_lost_in_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropped listing entries for all recorded runs."""
    return find_dropped_entries(*read_logs(spark, data_dir))


def find_truncated_albums(track_log: DataFrame) -> DataFrame:
    """Return the albums whose latest successful response reports more tracks than its single page contains."""
    page_info = struct(
        array_size("answer.items").alias("tracks_received"),
        col("answer.total").alias("tracks_total"),
        json_text.variant_string_or_null(col("answer.next")).alias("next_url"),
    )
    return (
        responses.get_successful_attempts(
            track_log, "items ARRAY<STRUCT<id: STRING>>, total INT, next VARIANT"
        )
        .filter(col("answer.items").isNotNull())
        .select(
            "album_id",
            "market",
            struct("requested_at", *ATTEMPT_KEY).alias("sent"),
            page_info.alias("page"),
        )
        .groupBy("album_id")
        .agg(
            max_by("page", "sent").alias("page"),
            count_distinct("market").alias("market_count"),
        )
        .select("album_id", "page.*", "market_count")
        .filter(
            col("next_url").isNotNull() | (col("tracks_total") > col("tracks_received"))
        )
    )


def incomplete_track_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums with truncated track lists in the recorded responses."""
    return find_truncated_albums(read_table(spark, data_dir, "track_responses"))
