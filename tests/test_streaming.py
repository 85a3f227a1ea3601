"""Tests for the streaming jobs. Each stream restarts between batches; later batches hold late and duplicate rows."""

from __future__ import annotations

import json
import os
import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger.schemas import TABLE_SCHEMAS
from spinledger.streaming import archive_feeds, fetch_health, file_load, track_facts
from tests.comparison import to_sorted_tuples

MONDAY = datetime(2024, 10, 7, tzinfo=timezone.utc)


def at(seconds: float = 0, days: int = 0) -> datetime:
    return MONDAY + timedelta(days=days, seconds=seconds)


@pytest.fixture
def stream(spark, tmp_path):
    """Return a function that runs a job after each input batch and returns its final output rows. The last batch
    is replayed to simulate a crash between writing its output and committing the checkpoint.
    """

    def run_job(job, table_names: list[str], *batches: list[list[dict]]) -> list[tuple]:
        input_dirs = [tmp_path / name for name in table_names]
        for batch in batches:
            for input_dir, rows in zip(input_dirs, batch):
                input_dir.mkdir(exist_ok=True)
                schema = to_arrow_schema(
                    StructType.fromDDL(TABLE_SCHEMAS[input_dir.name])
                )
                pq.write_table(
                    pa.Table.from_pylist(rows, schema),
                    input_dir / f"{uuid.uuid4().hex}.parquet",
                )
            result = to_sorted_tuples(
                job(spark, *map(str, input_dirs), str(tmp_path / "state"))
            )
        delete_last_commit(tmp_path / "state")
        assert (
            to_sorted_tuples(job(spark, *map(str, input_dirs), str(tmp_path / "state")))
            == result
        )
        return result

    return run_job


def delete_last_commit(state_dir: Path) -> None:
    commits_dir = state_dir / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def attempt(album_pos: int, requested_at: datetime, status: int | None, **more) -> dict:
    defaults = {
        "run_id": 1,
        "market": "DK",
        "attempt": 1,
        "album_id": "a",
        "logged_at": requested_at,
    }
    return {
        **defaults,
        "album_pos": album_pos,
        "requested_at": requested_at,
        "status": status,
        **more,
    }


def listing(
    run_id: int,
    requested_at: datetime,
    status: int | None,
    market: str = "DK",
    body: str | None = None,
) -> dict:
    return {
        "run_id": run_id,
        "market": market,
        "requested_at": requested_at,
        "logged_at": requested_at,
        "status": status,
        "body": body,
    }


def document(
    doc_id: int, fetched_at: datetime, market: str | None, *albums: dict
) -> dict:
    return {
        "doc_id": doc_id,
        "fetched_at": fetched_at,
        "market": market,
        "data": list(albums),
    }


def test_files_are_loaded_exactly_once_including_late_arrivals(spark, tmp_path):
    def write_landing_file(
        relative_path: str, track_name: str, modified_at: datetime
    ) -> None:
        file_path = tmp_path / "inbox" / relative_path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_text(
            json.dumps(
                {"market": "DK", "data": [{"tracks": [{"name": track_name}]}]}, indent=2
            )
        )
        os.utime(file_path, (modified_at.timestamp(), modified_at.timestamp()))

    def run_load() -> list[tuple]:
        history_df = file_load.load_new_files(
            spark, *(str(tmp_path / name) for name in ("inbox", "history", "state"))
        )
        return to_sorted_tuples(history_df.select("file_id", "track_name", "load_date"))

    write_landing_file("1-new_releases_DK.json", "One", at(86_399))
    write_landing_file("2-new_releases_DK.json.tmp", "Ignored", at())
    assert run_load() == [(1, "One", date(2024, 10, 7))]
    write_landing_file(
        "written_on=2023-01-02/3-new_releases_DK.json", "One", at(days=-400)
    )
    # Synthetic JSON file, intentionally truncated.
    (tmp_path / "inbox" / "4-new_releases_DK.json").write_text(
        '{"data": [{"tracks": [{"name": "Cut"}]}'
    )
    expected = [(1, "One", date(2024, 10, 7)), (3, "One", date(2023, 1, 2))]
    assert run_load() == expected
    delete_last_commit(tmp_path / "state")
    assert run_load() == run_load() == expected


def test_track_facts_use_latest_successful_response_regardless_of_arrival_order(stream):
    def make_response(album_pos: int, album_id: str, *track_names: str, **more) -> dict:
        return attempt(
            album_pos,
            at(),
            200,
            album_id=album_id,
            body=json.dumps({"items": [{"name": n} for n in track_names]}),
            **more,
        )

    albums = [{"id": album_id, "release_date": "2024"} for album_id in "abab"]
    listing_row = listing(1, at(), 200, body=json.dumps({"albums": {"items": albums}}))
    rows = stream(
        track_facts.update_track_facts,
        ["listing_responses", "track_responses"],
        [
            [],
            [
                make_response(0, "a", "Old", "Older"),
                make_response(1, "b", "Withdrawn"),
                make_response(0, "a", "Unlisted", market="NO"),
            ],
        ],
        [[listing_row], []],
        [
            [listing_row],
            [
                make_response(2, "a", "New"),
                attempt(2, at(), 500, attempt=2),
                make_response(3, "b"),
                make_response(0, "a", "Old", "Older"),
            ],
        ],
    )
    assert rows == [
        (1, "DK", album_pos, 0, "2024", "New", None, "") for album_pos in (0, 2)
    ]


def test_error_rates_include_late_rows_and_ignore_duplicates(stream):
    initial_attempts = [
        attempt(0, at(0), 200),
        attempt(1, at(299.999), 429),
        attempt(2, at(300), None),
        attempt(3, at(days=30), 200),
    ]
    rows = stream(
        fetch_health.update_error_rates,
        ["track_responses"],
        [initial_attempts],
        [[*initial_attempts, attempt(1, at(5), 500, attempt=2)]],
    )
    assert rows == to_sorted_tuples(
        [
            (at(0), "DK", 3, 1, 1, 2 / 3),
            (at(300), "DK", 1, 0, 1, 1.0),
            (at(days=30), "DK", 1, 0, 0, 0.0),
        ]
    )


def test_late_attempt_merges_two_throttle_episodes(stream):
    initial_attempts = [
        attempt(0, at(0), 429, retry_after="12"),
        attempt(1, at(20), 429, attempt=2),
        attempt(2, at(30.000001), 429),
    ]
    other_run_attempt = attempt(0, at(5), 429, run_id=2, retry_after="1.5")
    late_attempts = [
        attempt(0, at(10), 429, market="NO", retry_after="3"),
        attempt(5, at(25), 200),
        initial_attempts[0],
    ]
    rows = stream(
        fetch_health.update_throttle_episodes,
        ["track_responses"],
        [[*initial_attempts, other_run_attempt]],
        [[]],
        [late_attempts],
    )
    assert rows == to_sorted_tuples(
        [
            (1, at(0), at(20), 3, 2, 15),
            (1, at(30.000001), at(30.000001), 1, 1, 1),
            (2, at(5), at(5), 1, 1, 1),
        ]
    )


def test_late_success_splits_failure_streak(stream):
    dk_listings = [
        listing(run_id, at(run_id, days=run_id // 2), 500 if run_id else 200)
        for run_id in (0, 1, 2, 4, 5, 6, 7)
    ]
    no_market_listings = [listing(2, at(), 200, "NO"), listing(1, at(), None, "NO")]
    late_listings = [
        listing(3, at(3, days=1), 200),
        dk_listings[4],
        listing(1, at(), None, "SE"),
    ]
    rows = stream(
        fetch_health.update_market_freshness,
        ["listing_responses"],
        [dk_listings + no_market_listings],
        [late_listings],
    )
    assert rows == [
        ("DK", 7, 500, at(3, days=1), 4, 4, True),
        ("NO", 2, 200, at(), 0, 1, False),
        ("SE", 1, None, None, 1, 1, False),
    ]


def test_late_document_corrects_first_seen_record(stream):
    rows = stream(
        archive_feeds.update_first_seen_albums,
        ["market_documents"],
        [
            [
                document(
                    1,
                    at(),
                    "DK",
                    {"id": "a", "name": "Later"},
                    {"id": "b", "name": "First"},
                    {"id": "b"},
                    {},
                    None,
                )
            ]
        ],
        [
            [
                document(2, at(days=-90), "DK", {"id": "a"}),
                document(3, at(days=90), "DK", {"id": "b"}),
                document(4, at(), None, {"id": "c"}),
            ]
        ],
    )
    assert rows == [
        ("DK", "a", at(days=-90), 2, None, None),
        ("DK", "b", at(), 1, "First", None),
    ]


def test_weekly_artist_counts_stay_distinct_across_batches(stream):
    def make_album(*track_ids: str | None) -> dict:
        return {
            "tracks": [
                {"id": track_id, "artists": [{"id": "x"}, {"id": "x"}, {}]}
                for track_id in track_ids
            ]
        }

    rows = stream(
        archive_feeds.update_weekly_artist_counts,
        ["market_documents"],
        [[document(1, at(), "DK", make_album("t1", "t2"))]],
        [[document(2, at(days=7), None, make_album(None))]],
        [
            [
                document(3, at(days=6), "DK", make_album("t2", "t3")),
                document(4, at(), "NO", make_album("t1")),
            ]
        ],
    )
    assert rows == to_sorted_tuples(
        [(date(2024, 10, 7), "x", 3, 2, 3), (date(2024, 10, 14), "x", 0, 0, 1)]
    )


def test_late_document_does_not_overwrite_newer_catalog_attributes(stream):
    def make_album(album_id: str, *tracks: tuple) -> dict:
        return {
            "id": album_id,
            "tracks": [{"id": track_id, "name": name} for track_id, name in tracks],
        }

    rows = stream(
        archive_feeds.update_track_catalog,
        ["market_documents"],
        [
            [
                document(
                    1, at(), "DK", make_album("a", ("t1", "Kept"), ("t2", "Replaced"))
                )
            ]
        ],
        [
            [
                document(
                    2, at(days=-9), None, make_album("b", ("t1", "Late"), ("t3", "New"))
                ),
                document(3, at(), "NO", make_album("c", ("t2", None))),
            ]
        ],
    )
    assert rows == [
        ("t1", "a", "Kept", None, None, "", at(days=-9), at(), 2),
        ("t2", "c", None, None, None, "", at(), at(), 2),
        ("t3", "b", "New", None, None, "", at(days=-9), at(days=-9), 1),
    ]
