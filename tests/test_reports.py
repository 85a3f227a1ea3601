"""Compare reports with hand-computed expected rows. All responses and names are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

from spinledger.plans.dashboard.charts import hosted_dashboard_report
from spinledger.plans.history.credits import split_history_credits
from spinledger.plans.ingestion.monitoring import retry_outcomes
from spinledger.plans.ingestion.recovery import recover_lost_albums
from tests.comparison import to_sorted_tuples
from tests.odd_tables import write_tables

START = datetime(2024, 10, 7, tzinfo=timezone.utc)
MONDAY = date(2024, 1, 8)


def listing(run_id: int, market: str, *album_ids: str, status: int = 200) -> dict:
    albums = [{"id": album_id, "release_date": "2024"} for album_id in album_ids]
    return {
        "run_id": run_id,
        "market": market,
        "status": status,
        "body": json.dumps({"albums": {"items": albums}}),
    }


def answer(
    run_id: int,
    market: str,
    album_pos: int,
    album_id: str,
    *track_names: str,
    second: float = 0,
    **overrides,
) -> dict:
    key = {
        "run_id": run_id,
        "market": market,
        "album_pos": album_pos,
        "album_id": album_id,
        "attempt": 1,
    }
    body = json.dumps(
        {"items": [{"name": name, "duration_ms": 1000} for name in track_names]}
    )
    return {
        **key,
        "status": 200,
        "body": body,
        "requested_at": START + timedelta(seconds=second),
        **overrides,
    }


def test_lost_album_is_recovered_from_latest_response_with_tracks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listing_responses=[listing(1, "DK", "lost", "empty", "unknown", "fine")],
        track_responses=[
            answer(1, "DK", 0, "lost", status=503),
            answer(1, "DK", 1, "empty"),
            answer(1, "DK", 3, "fine", "Fine"),
            answer(2, "NO", 0, "lost", "Old", second=1),
            answer(3, "SE", 4, "lost", "One", "Two", second=2),
            answer(4, "SE", 4, "lost", second=3),
            answer(4, "SE", 5, "empty", "Not taken", second=3),
        ],
    )
    assert to_sorted_tuples(recover_lost_albums(spark, data_dir)) == [
        (1, "DK", 0, 0, "2024", "One", 1000, "", 3, "SE"),
        (1, "DK", 0, 1, "2024", "Two", 1000, "", 3, "SE"),
    ]


def test_retry_outcomes_are_grouped_by_retry_after(spark, tmp_path):
    retry_after_values = ["5", "5", "5", "soon"]
    throttled = [
        answer(1, "DK", album_pos, "a", status=429, retry_after=retry_after)
        for album_pos, retry_after in enumerate(retry_after_values)
    ]
    retries = [
        answer(1, "DK", 0, "a", attempt=2, second=5),
        answer(1, "DK", 1, "a", attempt=2, second=4.9, status=429),
        answer(1, "DK", 3, "a", attempt=2, second=1, status=500),
        answer(1, "DK", 9, "a", attempt=2),
    ]
    data_dir = write_tables(tmp_path, track_responses=throttled * 2 + retries)
    assert to_sorted_tuples(retry_outcomes(spark, data_dir)) == [
        (1, 1, 1, 0, 0, 0),
        (5, 3, 2, 1, 1, 1),
    ]


def test_credits_are_resolved_by_lookup_not_split_on_commas(spark, tmp_path):
    def make_document(doc_id: int, *artists: tuple[str, str]) -> dict:
        track = {
            "artists": [{"id": artist_id, "name": name} for artist_id, name in artists]
        }
        return {"doc_id": doc_id, "fetched_at": START, "data": [{"tracks": [track]}]}

    same_name_documents = [
        make_document(2, ("a1", "Ada")),
        make_document(3, ("a2", "Ada")),
    ]
    data_dir = write_tables(
        tmp_path,
        market_documents=[
            make_document(1, ("b", "Bo, Jr."), ("c", "Cy")),
            *same_name_documents,
        ],
        track_history=[
            {"artists": credit}
            for credit in ("Bo, Jr., Cy", "Ada", "Ada", "Di, Ed", "")
        ],
    )
    assert to_sorted_tuples(split_history_credits(spark, data_dir)) == [
        ("Ada", 0, "a2", "Ada", 2, 2),
        ("Bo, Jr., Cy", 0, "b", "Bo, Jr.", 1, 1),
        ("Bo, Jr., Cy", 1, "c", "Cy", 1, 1),
        ("Di, Ed", None, None, None, 0, 1),
    ]


def test_charts_deduplicate_tracks_per_view(spark, tmp_path):
    short_track = {
        "track_name": "Short",
        "artists": "Ada",
        "duration_ms": 90_000,
        "release_date": "2024-01-05",
    }
    long_track = {
        "track_name": "Long",
        "artists": "",
        "duration_ms": 3_600_000,
        "release_date": "2024",
    }
    market_tracks = [
        ("DK", short_track),
        ("DK", short_track),
        ("NO", short_track),
        ("NO", long_track),
        (None, long_track),
    ]
    history = [
        {**track, "market": market, "load_date": MONDAY}
        for market, track in market_tracks
    ]
    data_dir = write_tables(tmp_path, track_history=history)
    short_track_bars = [
        ("release_day", "2024-01-05", 1, 9e4),
        ("minutes", "1", 1, 9e4),
        ("artists", "Ada", 1, 9e4),
    ]
    all_track_bars = [
        *short_track_bars,
        ("release_day", None, 1, 3.6e6),
        ("minutes", "10", 1, 3.6e6),
        ("total", "all", 2, 1.845e6),
    ]
    expected_views = {
        "DK": [*short_track_bars, ("total", "all", 1, 9e4)],
        "NO": all_track_bars,
        None: all_track_bars,
    }
    assert to_sorted_tuples(
        hosted_dashboard_report(spark, data_dir)
    ) == to_sorted_tuples(
        (MONDAY, market, *bar)
        for market, bars in expected_views.items()
        for bar in bars
    )
