"""Plan, rate-limit and send the API requests for an ingestion run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from spinledger.functions.arrays import chunk_count, split_into_chunks
from spinledger.operators.joins import join_on, disable_broadcast
from spinledger.plans.ingestion import responses
from spinledger.plans.ingestion.responses import (
    ALBUM_KEY,
    ALBUMS_PER_LISTING,
    ENTRY_KEY,
    LISTING_KEY,
)
from spinledger.sources.markets import market_codes_array
from spinledger.sources.replay import RecordedApi
from spinledger.sources.tables import (
    resolve_output_folder,
    read_logs,
    read_table,
    write_table,
)
from spinledger.sources.web_api import HTTP_TOO_MANY_REQUESTS, WebApi

# Throttling settings that keep a single run under the API's rate limit.
BATCH_SIZE = 10
PAUSE_AFTER_BATCH_SECONDS = 2
PAUSE_AFTER_MARKET_SECONDS = 5


def create_recorded_api(spark: SparkSession, data_dir: str) -> RecordedApi:
    listing_log, track_log = read_logs(spark, data_dir)
    return RecordedApi(listing_log=listing_log, track_log=track_log)


def plan_listing_requests(runs: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one listing request per run and configured market."""
    market_codes = market_codes_array(markets)
    return runs.select("run_id", market_codes.alias("codes")).select(
        "run_id", explode("codes").alias("market")
    )


def send_listing_requests(pending: DataFrame, api: WebApi, log_path: str) -> DataFrame:
    """Send one request per pending (`run_id`, `market`), without retries, then write and return the responses."""
    url = responses.format_url(
        api.listing_url, limit=lit(str(ALBUMS_PER_LISTING)), market=col("market")
    )
    requests = pending.select(
        *LISTING_KEY,
        url.alias("url"),
        lit(PAUSE_AFTER_MARKET_SECONDS).alias("pause_seconds"),
    )
    return write_table(api.get_listings(requests), log_path)


def track_requests(entries: DataFrame, api: WebApi) -> DataFrame:
    """Build one track request per listing entry, with a pause after each batch."""
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("album_pos")
    is_batch_end = (row_number().over(listing_window) % BATCH_SIZE == 0) | lead(
        "album_pos"
    ).over(listing_window).isNull()
    return entries.select(
        *ENTRY_KEY,
        "album_id",
        responses.tracks_url(api).alias("url"),
        when(is_batch_end, PAUSE_AFTER_BATCH_SECONDS)
        .otherwise(0)
        .alias("pause_seconds"),
    )


def send_track_requests(entries: DataFrame, api: WebApi, log_path: str) -> DataFrame:
    """Send the entries' `track_requests`, then write and return all attempts. Throttled requests are retried once."""
    return write_table(api.get_tracks(track_requests(entries, api)), log_path)


def fetch_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay every run's listing requests against the recorded API and classify each response."""
    pending = plan_listing_requests(
        read_table(spark, data_dir, "ingest_runs"),
        read_table(spark, data_dir, "markets"),
    )
    listing_log = send_listing_requests(
        pending,
        create_recorded_api(spark, data_dir),
        resolve_output_folder(spark, output, "listing-log"),
    )
    return responses.parse_listings(listing_log).select(
        *LISTING_KEY, "url", "status", "body", "outcome"
    )


def fetch_album_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay every run's track requests against the recorded API and return the final response to each."""
    entries = responses.extract_listing_entries(
        read_table(spark, data_dir, "listing_responses")
    )
    track_log = send_track_requests(
        entries,
        create_recorded_api(spark, data_dir),
        resolve_output_folder(spark, output, "track-log"),
    )
    return track_log.filter("is_final").select(
        *ENTRY_KEY,
        "album_id",
        col("attempt").alias("attempts"),
        "wait_seconds",
        "status",
        "body",
    )


def plan_batches(listing_log: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each run's track request batches and the cumulative pause in seconds before each batch.
    Markets are processed sequentially, and each adds its pause regardless of its listing's outcome.
    """
    # Both windows are small: the unpartitioned one sorts only the configured markets, the next has one row per market of a run.
    market_order = markets.select(
        "market",
        (row_number().over(Window.orderBy("market_pos", "market")) - 1).alias("turn"),
    )
    preceding_markets_window = (
        Window.partitionBy("run_id")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batches = (
        responses.get_usable_listings(listing_log, "album_id")
        .join(market_order, "market")
        .withColumn("batch_total", chunk_count("album_id", BATCH_SIZE))
        .withColumn(
            "earlier_batches",
            coalesce(F.sum("batch_total").over(preceding_markets_window), lit(0)),
        )
        .select(
            "*",
            posexplode(split_into_chunks("album_id", BATCH_SIZE)).alias(
                "batch_pos", "album_ids"
            ),
        )
    )
    cumulative_pause_seconds = (
        col("turn") * PAUSE_AFTER_MARKET_SECONDS
        + (col("earlier_batches") + col("batch_pos")) * PAUSE_AFTER_BATCH_SECONDS
    )
    return batches.select(
        *LISTING_KEY,
        (col("batch_pos") + 1).alias("batch_no"),
        "batch_total",
        "album_ids",
        cumulative_pause_seconds.alias("paused_before_seconds"),
    )


def fetch_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches and pauses for all recorded runs."""
    return plan_batches(
        read_table(spark, data_dir, "listing_responses"),
        read_table(spark, data_dir, "markets"),
    )


def deduplicate_album_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry per run and album, ordered by market and position, with the album's entry and
    market counts. Track requests are market-independent, so one response covers all of those entries.
    """
    return (
        entries.groupBy(*ALBUM_KEY)
        .agg(F.min("album_pos").alias("album_pos"), count("*").alias("entries"))
        .groupBy("run_id", "album_id")
        .agg(
            F.min(struct("market", "album_pos")).alias("asked"),
            F.sum("entries").alias("entry_count"),
            count("*").alias("market_count"),
        )
        .select("run_id", "album_id", "asked.*", "entry_count", "market_count")
    )


def compute_request_savings(listing_log: DataFrame, track_log: DataFrame) -> DataFrame:
    """Report the savings from sending one request per run and album, and the status all markets would share."""
    first_status, retry_status = (
        F.max(when(col("attempt") == attempt, col("status"))) for attempt in (1, 2)
    )
    statuses = track_log.groupBy(*ENTRY_KEY).agg(
        when(first_status == HTTP_TOO_MANY_REQUESTS, retry_status)
        .otherwise(first_status)
        .alias("status")
    )
    return (
        deduplicate_album_entries(responses.extract_listing_entries(listing_log))
        .join(disable_broadcast(statuses), ENTRY_KEY, "left")
        .select(
            "run_id",
            "album_id",
            "entry_count",
            "market_count",
            col("market").alias("asked_market"),
            "status",
        )
    )


def fetch_once_per_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated track requests for all recorded runs."""
    listing_log = read_table(spark, data_dir, "listing_responses")
    return compute_request_savings(
        listing_log, read_table(spark, data_dir, "track_responses")
    )


def find_pending_requests(
    runs: DataFrame, markets: DataFrame, listing_log: DataFrame, track_log: DataFrame
) -> DataFrame:
    """Return the requests each run still has to send on restart, with their last status.

    These cover missing or unusable listings, and listed albums with no successful attempt.
    """
    is_usable = col("outcome") == "ok"
    listings = responses.parse_listings(listing_log).select(
        *LISTING_KEY,
        "status",
        when(is_usable, array_distinct("album_id")).alias("album_ids"),
    )
    # A pending listing has null `album_ids`, so it explodes to a single row with a null `album_id`.
    candidate_requests = (
        plan_listing_requests(runs, markets)
        .join(disable_broadcast(listings.distinct()), LISTING_KEY, "left")
        .withColumn(
            "album_id", explode(coalesce("album_ids", array(lit(None).cast("string"))))
        )
        .drop("album_ids")
    )
    is_listing = col("album_id").isNull()
    return (
        join_on(
            candidate_requests,
            disable_broadcast(responses.compute_album_outcomes(track_log)),
            ALBUM_KEY,
            "left",
        )
        .filter(col("has_tracks").isNull())
        .select(
            *LISTING_KEY,
            when(is_listing, "listing").otherwise("tracks").alias("kind"),
            "album_id",
            when(is_listing, col("status"))
            .otherwise(col("last_status"))
            .alias("last_status"),
        )
    )


def get_completed_requests(
    listing_log: DataFrame, track_log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the log rows a restarted run can reuse: usable listings and successful track attempts."""
    usable_listings = responses.parse_listings(listing_log).filter(
        col("outcome") == "ok"
    )
    return usable_listings.select(
        *listing_log.columns
    ), responses.get_successful_attempts(track_log, "total INT").select(
        *track_log.columns
    )


def resume_stopped_ingestion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pending requests needed to resume the recorded runs."""
    runs = read_table(spark, data_dir, "ingest_runs")
    markets = read_table(spark, data_dir, "markets")
    pending = find_pending_requests(runs, markets, *read_logs(spark, data_dir))
    return write_table(pending, resolve_output_folder(spark, output, "work-list"))
