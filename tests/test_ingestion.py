from __future__ import annotations

import base64
import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import date
from email.message import Message
from pathlib import Path

import pytest

from spinledger.operators.shipping import register_pickle_by_value
from spinledger.plans.ingestion import fetching
from spinledger.sources.markets import build_market_table
from spinledger.sources.tables import read_logs
from spinledger.sources.web_api import (
    Response,
    Client,
    Request,
    WebApi,
    fetch_bearer_headers,
    http_get,
)
from tests.comparison import to_sorted_tuples

register_pickle_by_value(__name__)

# The token and client credentials are dummy test values.
HEADERS = {"Authorization": "Bearer made-up-token"}
CLIENT_ID = "made-up-client"
CLIENT_SECRET = "made-up-secret"


def listing(*album_ids: str) -> Response:
    return Response(
        200,
        json.dumps({"albums": {"items": [{"id": album_id} for album_id in album_ids]}}),
    )


def tracks(*names: str) -> Response:
    return Response(
        200,
        json.dumps(
            {"items": [{"name": name} for name in names], "next": "never asked for"}
        ),
    )


def create_mock_api(
    responses_by_url: dict[str, list[Response]], log_path: Path, **client_kwargs
) -> WebApi:
    """Create a mock API that returns a canned response per URL and attempt, logging requests and sleeps to a file."""

    def log_event(event) -> None:
        with log_path.open("a") as log_file:
            log_file.write(json.dumps(event) + "\n")

    def transport(request: Request) -> Response:
        assert request.headers == HEADERS
        log_event(request.url)
        if request.url not in responses_by_url:
            raise ConnectionError(f"refused with {request.headers}")
        return responses_by_url[request.url][request.attempt - 1]

    return WebApi(
        Client(transport, HEADERS, log_event, **client_kwargs),
        "{market}?{limit}",
        "{album_id}",
    )


def read_events(log_path: Path) -> list:
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_market_table_deduplicates_and_preserves_order(spark):
    assert to_sorted_tuples(build_market_table(spark, ["SE", "DK", "SE"])) == [
        ("DK", 1),
        ("SE", 0),
    ]
    assert build_market_table(spark).count() == 48


def parse_json_object(row: dict) -> dict | None:
    try:
        value = json.loads(row["body"]) if row["status"] == 200 else None
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def expected_documents(spark, data_dir: str) -> dict[tuple, dict]:
    """Build the expected documents in plain Python, one response at a time."""
    listing_log, track_log = (
        log.toArrow().to_pylist() for log in read_logs(spark, data_dir)
    )
    tracks_by_album = {}
    for row in sorted(track_log, key=lambda row: (row["album_pos"], row["attempt"])):
        if (payload := parse_json_object(row)) is not None:
            tracks_by_album[row["run_id"], row["market"], row["album_id"]] = (
                payload.get("items", [])
            )
    expected = {}
    for row in listing_log:
        payload, key = parse_json_object(row), (row["run_id"], row["market"])
        page = None if payload is None else payload.get("albums", {})
        items = page.get("items", []) if isinstance(page, dict) else None
        if isinstance(items, list) and all(
            isinstance(item, dict) and isinstance(item.get("id"), str) for item in items
        ):
            albums = [
                {**item, "tracks": tracks_by_album.get((*key, item["id"]), [])}
                for item in items[:50]
            ]
            expected[key] = {"data": albums, "market": row["market"]}
    return expected


def test_resume_ingestion_writes_pending_work(spark, small_dir, tmp_path):
    pending_df = fetching.resume_stopped_ingestion(
        spark, small_dir, str(tmp_path / "work")
    )
    assert (
        to_sorted_tuples(spark.read.parquet(str(tmp_path / "work")))
        == to_sorted_tuples(pending_df)
        != []
    )


def test_http_get_converts_http_error_to_response(monkeypatch):
    def mock_urlopen(request, timeout):
        assert (
            request.get_header("Authorization") == HEADERS["Authorization"]
            and timeout > 0
        )
        headers = Message()
        headers["Retry-After"] = "7"
        raise urllib.error.HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            headers,
            io.BytesIO("ø".encode()),
        )

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert http_get(Request("https://api.music.example/", HEADERS, 1, {})) == Response(
        429, "ø", "7"
    )


def test_fetches_bearer_token_with_client_credentials(monkeypatch):
    def mock_urlopen(request, timeout):
        scheme, credentials = request.get_header("Authorization").split()
        assert (scheme, base64.b64decode(credentials).decode()) == (
            "Basic",
            f"{CLIENT_ID}:{CLIENT_SECRET}",
        )
        assert (request.get_method(), request.data) == (
            "POST",
            b"grant_type=client_credentials",
        )
        return io.BytesIO(b'{"access_token": "made-up-token"}')

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    headers = fetch_bearer_headers(
        "https://accounts.music.example/token", CLIENT_ID, CLIENT_SECRET
    )
    assert headers == HEADERS and "made-up-token" not in repr(Client(headers=headers))
