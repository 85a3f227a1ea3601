"""Tests for pagination, the response cache, task retries and rate limiting. All responses are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark import TaskContext

from spinledger.operators.shipping import register_pickle_by_value
from spinledger.plans.ingestion import track_store
from spinledger.plans.ingestion.fetching import send_track_requests
from spinledger.plans.ingestion.paging import summarize_track_lists
from spinledger.plans.ingestion.track_store import TrackStore
from spinledger.sources.web_api import Response, Client, Request, WebApi
from spinledger.workspace import materialize
from tests.comparison import to_sorted_tuples
from tests.test_ingestion import read_events, create_mock_api, tracks

register_pickle_by_value(__name__)

START = datetime(2024, 10, 7, tzinfo=timezone.utc)
ENTRIES_SCHEMA = (
    "run_id BIGINT, market STRING, album_pos INT, album_id STRING, started_at TIMESTAMP"
)


def page(next_url, *track_ids: str) -> Response:
    return Response(
        200,
        json.dumps(
            {"items": [{"id": id, "more": [1]} for id in track_ids], "next": next_url},
            indent=1,
        ),
    )


def read_requests(event_log_path) -> list[str]:
    return sorted(
        event for event in read_events(event_log_path) if isinstance(event, str)
    )


def with_one_time_failure(api: WebApi, url: str, marker_path) -> WebApi:
    def transport(request: Request) -> Response:
        if request.url == url and not marker_path.exists():
            marker_path.touch()
            raise SystemExit("stopped for the test")
        return api.client.transport(request)

    return replace(api, client=replace(api.client, transport=transport))


def test_retried_task_does_not_resend_completed_requests(spark, tmp_path):
    responses = {
        "a": [Response(429), tracks("One")],
        "b": [Response(500)],
        "c": [tracks("Two")],
    }
    api = with_one_time_failure(
        create_mock_api(responses, tmp_path / "diary"), "c", tmp_path / "stopped"
    )
    entries_df = spark.createDataFrame(
        [(1, "DK", pos, album_id, START) for pos, album_id in enumerate("abbc")],
        ENTRIES_SCHEMA,
    )
    attempts_df = api.get_tracks(
        entries_df.selectExpr("*", "album_id AS url", "0 AS pause_seconds")
    )
    with pytest.raises(Exception, match="stopped for the test|exited unexpectedly"):
        attempts_df.collect()
    assert [row.status for row in attempts_df.select("status").collect()] == [
        429,
        200,
        500,
        500,
        200,
    ]
    assert read_events(tmp_path / "diary") == ["a", 1, "a", "b", "b", "c"]


def test_active_workers_share_full_rate_limit(spark, tmp_path):
    def record_wait(seconds: float) -> None:
        with (tmp_path / "clock").open("a") as log_file:
            log_file.write(
                json.dumps([TaskContext.get().partitionId(), seconds]) + "\n"
            )

    album_counts = {"DK": 12, "NO": 5, "SE": 3}
    rows = [
        (1, market, pos, "a", START)
        for market, count in album_counts.items()
        for pos in range(count)
    ]
    api = WebApi(
        Client(
            lambda request: tracks(),
            wait=record_wait,
            workers=16,
            requests_per_second=0.01,
        )
    )
    send_track_requests(
        spark.createDataFrame(rows, ENTRIES_SCHEMA), api, str(tmp_path / "log")
    )
    waits_by_partition = defaultdict(list)
    for partition_id, seconds in read_events(tmp_path / "clock"):
        waits_by_partition[partition_id].append(seconds)
    assert len(waits_by_partition) > 1 and sum(
        1 / waits[0] for waits in waits_by_partition.values()
    ) == pytest.approx(0.01, rel=0.01)
    assert [sum(waits) for waits in waits_by_partition.values()] == pytest.approx(
        [len(rows) / 0.01] * len(waits_by_partition), rel=0.01
    )


@pytest.mark.parametrize("entries_per_round", [2, 1000])
def test_requests_only_albums_without_fresh_cached_response(
    spark, tmp_path, entries_per_round
):
    def create_batch(*runs: tuple[int, int, str]):
        rows = [
            (run_id, "DK", *entry, START + timedelta(hours=offset_hours))
            for run_id, offset_hours, album_ids in runs
            for entry in enumerate(album_ids)
        ]
        return spark.createDataFrame(rows, ENTRIES_SCHEMA)

    responses = {
        "a": [Response(429), tracks("One", "Two")],
        "e": [tracks()],
        "z": [tracks("Three")],
    }
    api = with_one_time_failure(
        create_mock_api(responses, tmp_path / "diary", workers=1),
        "z",
        tmp_path / "stopped",
    )
    store = TrackStore(
        str(tmp_path / "store"), fresh_hours=10, entries_per_round=entries_per_round
    )
    batches = [
        create_batch((9, 0, "aeae")),
        create_batch((7, 9, "a"), (8, 10, "aaaz"), (6, 20, "a")),
    ]
    store.serve(batches[0], api, 0)
    with pytest.raises(Exception, match="stopped for the test|exited unexpectedly"):
        store.serve(batches[1], api, 1)
    assert not any(
        b"made-up-token" in path.read_bytes()
        for path in (tmp_path / "store").rglob("*")
        if path.is_file()
    )
    for batch_id in (1, 0):
        store.serve(batches[batch_id], api, batch_id)

    outcomes_df = store.outcomes.read(spark).drop("market", "batch_id")
    assert to_sorted_tuples(outcomes_df) == to_sorted_tuples(
        [
            (9, 0, "a", "api", 2, 9, 2),
            (9, 2, "a", "store", 0, 9, 2),
            (7, 0, "a", "store", 0, 9, 2),
        ]
        + [(9, pos, "e", "failed", 1, None, None) for pos in (1, 3)]
        + [
            (8, 0, "a", "api", 2, 8, 2),
            (8, 1, "a", "store", 0, 8, 2),
            (8, 2, "a", "store", 0, 8, 2),
        ]
        + [(8, 3, "z", "api", 1, 8, 1), (6, 0, "a", "api", 2, 6, 2)]
    )
    assert read_requests(tmp_path / "diary") == list("aaaaaaeez")
    track_log_df = store.track_log(spark).select("album_id", "body")
    assert to_sorted_tuples(track_log_df) == [("a", responses["a"][1].body)] * 7 + [
        ("z", responses["z"][0].body)
    ]


def create_repeated_album_entries(spark):
    """Create entries that list the same album five times in each of three runs, one day apart."""
    rows = [
        (run_id, "DK", pos, "a", START + timedelta(days=run_id))
        for run_id in range(3)
        for pos in range(5)
    ]
    return spark.createDataFrame(rows, ENTRIES_SCHEMA)


def test_single_round_covers_all_runs_of_frequently_listed_album(
    spark, tmp_path, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(track_store, "materialize", materialize_spy)
    store = TrackStore(str(tmp_path / "store"), fresh_hours=10, entries_per_round=2)
    store.serve(
        create_repeated_album_entries(spark),
        create_mock_api({"a": [tracks("One")]}, tmp_path / "diary"),
        0,
    )
    assert row_counts == [3, 0]
    assert to_sorted_tuples(store.outcomes.read(spark).groupBy("source").count()) == [
        ("api", 3),
        ("store", 12),
    ]


def test_failures_beyond_round_limit_preserve_request_order(spark, tmp_path):
    def transport(request: Request) -> Response:
        entry_key = request.row["run_id"], request.row["album_pos"]
        with (tmp_path / "diary").open("a") as log_file:
            log_file.write(json.dumps(entry_key) + "\n")
        return Response(500) if entry_key < (1, 1) else tracks("One")

    store = TrackStore(str(tmp_path / "store"), fresh_hours=30, entries_per_round=4)
    store.serve(create_repeated_album_entries(spark), WebApi(Client(transport)), 0)
    assert read_events(tmp_path / "diary") == [
        *([0, pos] for pos in range(5)),
        [1, 0],
        [1, 1],
    ]
    source_counts_df = (
        store.outcomes.read(spark).groupBy("source", "answer_run_id").count()
    )
    assert to_sorted_tuples(source_counts_df) == to_sorted_tuples(
        [("failed", None, 6), ("api", 1, 1), ("store", 1, 8)]
    )


def test_store_handles_empty_cached_duplicate_and_null_timestamp_batches(
    spark, tmp_path
):
    api = create_mock_api(
        {"a": [tracks("One")], "e": [Response(500)], "u": [tracks("Two")]},
        tmp_path / "diary",
    )
    store = TrackStore(str(tmp_path / "store"))
    batches = [
        [],
        [(1, "DK", 0, "a", START), (1, "DK", 1, "a", START), (1, "DK", 2, "e", START)]
        * 2,
        [(2, None, 0, "a", START)],
        [(3, "DK", pos, "u", None) for pos in (0, 1)],
    ]
    for batch_id, rows in enumerate(batches):
        store.serve(spark.createDataFrame(rows, ENTRIES_SCHEMA), api, batch_id)
    assert to_sorted_tuples(
        store.outcomes.read(spark).select("run_id", "market", "album_pos", "source")
    ) == to_sorted_tuples(
        [
            (1, "DK", 0, "api"),
            (1, "DK", 1, "store"),
            (1, "DK", 2, "failed"),
            (1, "DK", 2, "failed"),
        ]
        + [(2, None, 0, "store"), (3, "DK", 0, "api"), (3, "DK", 1, "api")]
    )
    assert read_requests(tmp_path / "diary") == list("aeuu")
