"""Tests that track stream micro-batches are not rescanned to find affected buckets. All responses are synthetic."""

from __future__ import annotations

import json

from spinledger.schemas import LISTING_LOG_SCHEMA, TRACK_LOG_SCHEMA
from spinledger.sources.batch_tables import KeyedTable
from spinledger.streaming.track_facts import update_track_facts
from tests.comparison import to_sorted_tuples


def listing(run_id: int | None) -> tuple:
    return (
        run_id,
        "DK",
        None,
        None,
        200,
        json.dumps({"albums": {"items": [{"id": "a"}]}}),
    )


def answer(run_id: int | None, attempt: int, *track_names: str | None) -> tuple:
    return (
        run_id,
        "DK",
        0,
        attempt,
        "a",
        None,
        None,
        200,
        None,
        json.dumps({"items": [{"name": n} for n in track_names]}),
    )


def test_no_bucket_scan_for_null_duplicate_empty_or_late_input(
    spark, tmp_path, monkeypatch
):
    scanned_paths = []
    original_scan = KeyedTable._touched
    monkeypatch.setattr(
        KeyedTable,
        "_touched",
        lambda table, df: scanned_paths.append(table.path) or original_scan(table, df),
    )
    listing_dir, track_dir, state_dir = (
        str(tmp_path / name) for name in ("listings", "tracks", "state")
    )
    initial_responses = [
        answer(1, 1, "One", "Two"),
        answer(2, 1, "Early"),
        answer(None, 1, None),
    ]
    batches = [
        ([listing(1), listing(None)] * 2, initial_responses * 2),
        ([], []),
        ([listing(2)], [answer(1, 2, "New")]),
    ]
    for listings, responses in batches:
        spark.createDataFrame(listings, LISTING_LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(listing_dir)
        spark.createDataFrame(responses, TRACK_LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(track_dir)
        facts_df = update_track_facts(spark, listing_dir, track_dir, state_dir)
    assert to_sorted_tuples(
        facts_df.select("run_id", "track_name")
    ) == to_sorted_tuples([(1, "New"), (2, "Early"), (None, None)])
    assert scanned_paths == []
