"""Command-line interface. Commands exit with a non-zero status on any failure so that schedulers can detect it."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spinledger.jobs import JOBS, JOBS_BY_SUBJECT
from spinledger.plans.history.retirement import RETENTION_DAYS, retire
from spinledger.plans.ingestion.track_store import TrackStore
from spinledger.plans.loading.bundles import load_bundles
from spinledger.plans.loading.facts import load_landing
from spinledger.plans.loading.failures import report_live_failures
from spinledger.plans.loading.refresh import MARKETS_PER_WAVE, refresh_from_api
from spinledger.session import build_session
from spinledger.sources.history import HistoryTable
from spinledger.sources.markets import EUROPEAN_MARKETS, build_market_table
from spinledger.sources.tables import write_table
from spinledger.sources.web_api import Client, WebApi, fetch_bearer_headers
from spinledger.streaming import (
    archive_feeds,
    fetch_health,
    file_load,
    market_landing,
    track_facts,
)

STREAMS = {
    "load": file_load.load_new_files,
    "repairing-load": file_load.load_and_repair_new_files,
    "land-markets": market_landing.land_finished_markets,
    "track-facts": track_facts.update_track_facts,
    "error-rates": fetch_health.update_error_rates,
    "throttle-episodes": fetch_health.update_throttle_episodes,
    "market-freshness": fetch_health.update_market_freshness,
    "track-catalog": archive_feeds.update_track_catalog,
    "first-seen-albums": archive_feeds.update_first_seen_albums,
    "weekly-artists": archive_feeds.update_weekly_artist_counts,
}

SHOWN_ANSWER_CHARACTERS = 200

# Parsers for --set values, keyed by the type of the job parameter's default value.
_CONVERTERS = {date: date.fromisoformat, int: int, str: str}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
    else:
        options.run(build_session(options.local), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spinledger", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not on a cluster",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that run on a data folder")

    job_parser = subparsers.add_parser(
        "job", help="run a job on the tables of a data folder"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--result",
        help="store the returned rows in this new Parquet table instead of showing them",
    )
    job_parser.add_argument(
        "--output", help="the folder for what the job itself writes"
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    job_parser.set_defaults(run=_run_job)

    load_parser = subparsers.add_parser(
        "load", help="append the documents of a landing folder to the history"
    )
    load_parser.add_argument("landing")
    _add_history_options(load_parser)
    error_mode_group = load_parser.add_mutually_exclusive_group()
    error_mode_group.add_argument(
        "--strict", action="store_true", help="fail on a broken or mistyped document"
    )
    error_mode_group.add_argument(
        "--quarantine",
        help="read files of any size in pieces, and add the broken ones to this table",
    )
    load_parser.set_defaults(run=_run_load)

    retire_parser = subparsers.add_parser(
        "retire", help="move a catalog table's old snapshots to a cold table"
    )
    retire_parser.add_argument("history")
    retire_parser.add_argument("cold")
    retire_parser.add_argument("--kept-days", type=int, default=RETENTION_DAYS)
    retire_parser.set_defaults(run=_run_retire)

    refresh_parser = subparsers.add_parser(
        "refresh",
        help="do one weekly run against the live API",
        epilog="The credentials are taken from SPINLEDGER_CLIENT_ID and SPINLEDGER_CLIENT_SECRET.",
    )
    refresh_parser.add_argument(
        "folder", help="holds the landing area and each run's logs and documents"
    )
    _add_history_options(refresh_parser)
    refresh_parser.add_argument("--run-id", type=int, required=True)
    refresh_parser.add_argument(
        "--markets",
        nargs="+",
        default=EUROPEAN_MARKETS,
        metavar="CODE",
        help="by default Europe's",
    )
    refresh_parser.add_argument("--token-url", required=True)
    refresh_parser.add_argument(
        "--listing-url", required=True, help="with {limit} and {market} in it"
    )
    refresh_parser.add_argument(
        "--tracks-url", required=True, help="with {album_id} in it"
    )
    refresh_parser.add_argument("--workers", type=int, default=4)
    refresh_parser.add_argument(
        "--requests-per-second", type=float, default=5.0, help="of all workers together"
    )
    refresh_parser.add_argument(
        "--markets-per-wave",
        type=int,
        default=MARKETS_PER_WAVE,
        help="what a stop can cost",
    )
    refresh_parser.add_argument(
        "--once-per-album",
        action="store_true",
        help="share each album's answer among markets",
    )
    track_fetch_group = refresh_parser.add_mutually_exclusive_group()
    track_fetch_group.add_argument(
        "--all-pages",
        action="store_true",
        help="follow each track list to its last page",
    )
    track_fetch_group.add_argument(
        "--track-store",
        type=TrackStore,
        metavar="FOLDER",
        help="reuse answers for two weeks",
    )
    refresh_parser.add_argument(
        "--resume-from",
        type=int,
        metavar="RUN_ID",
        help="ask only for what that run didn't get",
    )
    refresh_parser.set_defaults(run=_run_refresh)

    stream_parser = subparsers.add_parser(
        "stream", help="take in what has arrived, then stop"
    )
    stream_subparsers = stream_parser.add_subparsers(dest="name", required=True)
    for name, stream_func in STREAMS.items():
        stream_subparser = stream_subparsers.add_parser(
            name, help=_get_docstring_summary(stream_func)
        )
        for folder_param in _get_folder_parameters(stream_func):
            stream_subparser.add_argument(folder_param)
    stream_parser.set_defaults(run=_run_stream)
    return parser


def _add_history_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "history", help="the history table's path, or its name with --in-catalog"
    )
    parser.add_argument(
        "--load-date", type=date.fromisoformat, help="by default today, in UTC"
    )
    parser.add_argument("--format", default="parquet")
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for the format's writer",
    )
    parser.add_argument("--in-catalog", action="store_true")
    parser.add_argument(
        "--unpartitioned",
        action="store_true",
        help="for connectors that lay out tables themselves",
    )


def _build_history_table(options: argparse.Namespace) -> HistoryTable:
    writer_options = _parse_key_value_pairs(options.option)
    return HistoryTable(
        options.history,
        options.format,
        writer_options,
        options.in_catalog,
        not options.unpartitioned,
    )


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _get_docstring_summary(func) -> str:
    return " ".join(inspect.getdoc(func).split("\n\n")[0].split())


def _get_folder_parameters(stream_func) -> list[str]:
    return list(inspect.signature(stream_func).parameters)[1:]


def _list_jobs() -> None:
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__}: {_get_docstring_summary(job)}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    overrides = {
        **_parse_key_value_pairs(options.set),
        **({"output": options.output} if options.output else {}),
    }
    if unknown_params := overrides.keys() - defaults.keys():
        raise SystemExit(
            f"{options.name} has no parameter {', '.join(sorted(unknown_params))}"
        )
    job_kwargs = {
        name: _CONVERTERS.get(type(defaults[name]), str)(value)
        for name, value in overrides.items()
    }
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.result:
        write_table(result_df, options.result)
    else:
        result_df.show(truncate=40)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.quarantine:
        chunks_df = load_bundles(
            spark,
            options.landing,
            _build_history_table(options),
            options.quarantine,
            options.load_date,
        )
        agg_exprs = count("*"), count("corrupt_text"), F.sum("row_count")
        chunks_df.agg(*agg_exprs).toDF("pieces", "quarantined", "facts").show()
    else:
        print(
            load_landing(
                spark,
                options.landing,
                _build_history_table(options),
                options.load_date,
                strict=options.strict,
            )
        )


def _run_retire(spark: SparkSession, options: argparse.Namespace) -> None:
    history_table, cold_table = (
        HistoryTable(name, in_catalog=True) for name in (options.history, options.cold)
    )
    retire(spark, history_table, cold_table, options.kept_days).groupBy("tier").agg(
        F.sum("row_count").alias("rows")
    ).show()
    for folder in history_table.superseded(spark):
        print(f"No longer used: {folder}")


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    credentials = (
        os.environ["SPINLEDGER_CLIENT_ID"],
        os.environ["SPINLEDGER_CLIENT_SECRET"],
    )
    client_config = Client(
        headers=fetch_bearer_headers(options.token_url, *credentials),
        workers=options.workers,
        requests_per_second=options.requests_per_second,
    )
    counts = refresh_from_api(
        options.run_id,
        build_market_table(spark, options.markets),
        WebApi(client_config, options.listing_url, options.tracks_url),
        options.folder,
        _build_history_table(options),
        options.load_date,
        once_per_album=options.once_per_album,
        all_pages=options.all_pages,
        store=options.track_store,
        resume_from=options.resume_from,
        markets_per_wave=options.markets_per_wave,
    )
    print(counts)
    failed_markets = report_live_failures(
        spark, options.folder, options.run_id
    ).collect()
    for market, status, outcome, body, stale_days, stale_rows in failed_markets:
        body_preview = repr(body[:SHOWN_ANSWER_CHARACTERS]) if body else "none"
        fallback = (
            "Nothing"
            if stale_days is None
            else f"A document of {stale_rows} rows, {stale_days} days old,"
        )
        print(
            f"Market {market} was not landed: {outcome}, status {status}, answer {body_preview}. {fallback} was loaded."
        )
    if len(failed_markets) == len(set(options.markets)):
        raise SystemExit(
            "No market could be fetched, so only old documents were loaded."
        )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_func = STREAMS[options.name]
    stream_func(
        spark,
        *(getattr(options, param) for param in _get_folder_parameters(stream_func)),
    ).show(truncate=40)
