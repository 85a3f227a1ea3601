"""Reports the markets that a run failed to land, and the stale documents loaded in their place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    current_timestamp,
    datediff,
    lit,
    struct,
    when,
)

from spinledger.functions.dates import to_utc_date
from spinledger.operators.joins import disable_broadcast
from spinledger.operators.ordered import scan_in_order
from spinledger.operators.ranking import first_per_key
from spinledger.plans.ingestion import responses
from spinledger.plans.ingestion.documents import albums_with_tracks
from spinledger.plans.ingestion.fetching import plan_listing_requests
from spinledger.plans.ingestion.responses import LISTING_KEY
from spinledger.plans.loading.facts import track_count
from spinledger.plans.loading.refresh import failed_markets, run_turns
from spinledger.session import run_concurrently
from spinledger.sources.landing import read_documents
from spinledger.sources.tables import read_logs, read_stored_logs, read_table
from spinledger.workspace import drop_working_tables, materialize


def report_failures(
    runs: DataFrame, markets: DataFrame, listing_log: DataFrame, track_log: DataFrame
) -> DataFrame:
    """Return one row per run and configured market without a usable listing, with the `cause` and the API response.

    The market's document from `stale_run_id`, the last earlier run that landed one, is reloaded instead. `stale_days`
    is its age and `stale_rows` its row count. `whole_run_failed` distinguishes an outage from a market-specific failure.
    """
    is_usable = col("outcome").eqNullSafe("ok")
    outcome = col("outcome")
    deduplicated = first_per_key(
        listing_log.select(*LISTING_KEY, "status", "body"), LISTING_KEY, ["status"]
    )
    body = when(~is_usable, col("body")).alias("body")
    album_ids = when(is_usable, col("album_id")).alias("album_id")
    parsed = responses.parse_listings(deduplicated).select(
        *LISTING_KEY, "status", "outcome", body, album_ids
    )
    listings, run_order = run_concurrently(
        runs.sparkSession, lambda: materialize(parsed), lambda: run_turns(runs)
    )
    row_counts = (
        albums_with_tracks(
            listings.filter(is_usable), track_log, "ARRAY<STRUCT<id: STRING>>"
        )
        .groupBy(*LISTING_KEY)
        .agg(F.sum(array_size("tracks")).alias("rows"))
    )
    expected_listings = (
        plan_listing_requests(run_order, markets)
        .join(run_order, "run_id")
        .join(disable_broadcast(listings.drop("album_id")), LISTING_KEY, "left")
        .join(row_counts, LISTING_KEY, "left")
        # Each window partition has only one row per configured market.
        .withColumn(
            "whole_run_failed", ~bool_or(is_usable).over(Window.partitionBy("run_id"))
        )
    )
    landed = when(is_usable, struct("turn", "run_id", "load_date", "rows"))
    failed = scan_in_order(
        expected_listings, ["market"], ["turn"], maxima={"stale": landed}
    ).filter(~is_usable)
    drop_working_tables(listings, run_order)
    cause = (
        when(outcome.isNull(), "not_recorded")
        .when(outcome == "failed", "http_error")
        .otherwise(outcome)
    )
    return failed.select(
        *LISTING_KEY,
        cause.alias("cause"),
        "status",
        "body",
        col("stale.run_id").alias("stale_run_id"),
        datediff("load_date", "stale.load_date").alias("stale_days"),
        coalesce("stale.rows", lit(0)).alias("stale_rows"),
        "whole_run_failed",
    )


def failed_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed markets of all recorded runs, with the age and row count of the documents loaded instead."""
    runs = read_table(spark, data_dir, "ingest_runs")
    markets = read_table(spark, data_dir, "markets")
    return report_failures(runs, markets, *read_logs(spark, data_dir))


def report_live_failures(spark: SparkSession, folder: str, run_id: int) -> DataFrame:
    """Return the `failed_markets` of a run that has just finished, each with its response `body`.

    `stale_days` and `stale_rows` describe the market's existing file in the landing area, or are null if it has none.
    """
    bodies = read_stored_logs(spark, f"{folder}/runs/{run_id}")[0].select(
        "market", "body"
    )
    age_days = datediff(to_utc_date(current_timestamp()), to_utc_date("modified_at"))
    files_by_market = read_documents(spark, f"{folder}/landing").groupBy("market")
    stale = files_by_market.agg(
        F.max(age_days).alias("stale_days"), F.sum(track_count()).alias("stale_rows")
    )
    return (
        failed_markets(spark, folder, run_id)
        .join(bodies, "market")
        .join(stale, "market", "left")
        .orderBy("market")
    )
