"""Source for the music web API: takes a DataFrame of requests and returns a DataFrame of attempts."""

from __future__ import annotations

import base64
import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import count
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger.operators.shipping import register_pickle_by_value
from spinledger.sources.task_files import TaskFolder
from spinledger.workspace import qualify_path, create_temp_folder

register_pickle_by_value(__name__)

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
TIMEOUT_SECONDS = 30
# A Retry-After header is honored only if it is a whole number of seconds that fits in 32 bits.
RETRY_AFTER_PATTERN = "[0-9]{1,9}"
DEFAULT_RETRY_SECONDS = 1

ATTEMPT_SCHEMA = (
    "url STRING, page INT, attempt INT, requested_at TIMESTAMP, logged_at TIMESTAMP, status INT, retry_after STRING, "
    "body STRING, error STRING, wait_seconds INT, is_final BOOLEAN"
)


class Request(NamedTuple):
    """An HTTP request passed to a transport. `row` holds all columns of the input row."""

    url: str
    headers: Mapping[str, str]
    attempt: int
    row: Mapping[str, Any]


class Response(NamedTuple):
    status: int | None
    body: str | None = None
    retry_after: str | None = None

    def page(self) -> dict | None:
        """Return the parsed body if the status is 200 and it is a JSON object with an `items` array, else None."""
        try:
            # `int` rejects NaN and Infinity, which Python accepts by default although they are not valid JSON.
            payload = (
                json.loads(self.body or "", parse_constant=int)
                if self.status == HTTP_OK
                else None
            )
        except (ValueError, RecursionError):
            return None
        return (
            payload
            if isinstance(payload, dict) and isinstance(payload.get("items"), list)
            else None
        )


def http_get(request: Request) -> Response:
    """Live transport: send the request as an HTTP GET."""
    http_request = urllib.request.Request(request.url, headers=dict(request.headers))
    try:
        response = urllib.request.urlopen(http_request, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return Response(
            response.status,
            response.read().decode(errors="replace"),
            response.headers.get("Retry-After"),
        )


def fetch_bearer_headers(
    token_url: str, client_id: str, client_secret: str
) -> dict[str, str]:
    """Fetch an OAuth 2.0 client credentials token and return it as headers for all workers of a run to share."""
    credentials = base64.b64encode(f"{client_id}:{client_secret}".encode()).decode()
    headers = {"Authorization": f"Basic {credentials}"}
    token_request = urllib.request.Request(
        token_url, b"grant_type=client_credentials", headers
    )
    with urllib.request.urlopen(token_request, timeout=TIMEOUT_SECONDS) as response:
        return {"Authorization": f"Bearer {json.load(response)['access_token']}"}


@dataclass(frozen=True)
class Client:
    """HTTP client settings. They are serialized with the tasks, so `headers` never appear in any row.

    `workers` tasks send concurrently, by default one per core. `requests_per_second` is split among them in
    proportion to their request counts, so they use the full rate limit without exceeding it or coordinating.

    Each attempt is recorded immediately in the shared `journal` folder, and a retried task reads its earlier results
    from there instead of resending. True uses a temporary folder that lasts as long as the application, and False
    disables the journal.
    """

    transport: Callable[[Request], Response] = http_get
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    wait: Callable[[float], None] = time.sleep
    workers: int | None = None
    requests_per_second: float | None = None
    journal: str | bool = True


class WorkerPartitioning(NamedTuple):
    """Rows with the same `keys` go to the same worker, which processes them sorted by `order`. `work` is an aggregate
    expression for the number of requests that a group of rows will make, and defaults to one per row.
    """

    keys: Sequence[str] = ("run_id", "market")
    order: Sequence[str] = ()
    work: Column | None = None


# Per-row callback run by a worker. It receives the row and a function that fetches a URL and returns the final response.
RequestHandler = Callable[[Mapping[str, Any], Callable[[str], Response]], Any]


def ask_once(row: Mapping[str, Any], get: Callable[[str], Response]) -> None:
    get(row["url"])


@dataclass(frozen=True)
class WebApi:
    """Client for the API's two endpoints. Requests are sent lazily, when the returned DataFrame is evaluated, so
    callers should materialize it once and work from the stored table."""

    client: Client = Client()
    listing_url: str = (
        "https://api.music.example/v1/new-releases?limit={limit}&market={market}"
    )
    tracks_url: str = "https://api.music.example/v1/albums/{album_id}/tracks"

    def get_listings(self, requests_df: DataFrame) -> DataFrame:
        return send_requests(
            requests_df, self.client, ["run_id", "market"], retry=False
        )

    def get_tracks(self, requests_df: DataFrame, **kwargs) -> DataFrame:
        return send_requests(
            requests_df,
            self.client,
            ["run_id", "market", "album_pos", "album_id"],
            retry=True,
            **kwargs,
        )


def send_requests(
    requests_df: DataFrame,
    client: Client,
    key_cols: Sequence[str],
    *,
    retry: bool,
    errand: RequestHandler = ask_once,
    lanes: WorkerPartitioning = WorkerPartitioning(),
) -> DataFrame:
    """Run the `errand` handler for each row, by default one request to its `url`, and return one row per attempt.

    The worker waits `pause_seconds` after a row's first request, and `page` numbers the row's requests from 0. With
    `retry`, a throttled request is retried once after the Retry-After delay. A transport exception does not fail the
    job: it produces a row with a null `status` and the exception type in `error`.
    """
    spark = requests_df.sparkSession
    passthrough_cols = list(dict.fromkeys([*key_cols, *lanes.order]))
    num_workers = client.workers or spark.sparkContext.defaultParallelism
    assigned_df = requests_df.withColumn(
        "worker", pmod(F.hash(*lanes.keys), lit(num_workers))
    )
    intervals = (
        _compute_request_intervals(assigned_df, lanes, client.requests_per_second)
        if client.requests_per_second
        else {}
    )
    journal_dir = (
        create_temp_folder(spark, "answers")
        if client.journal is True
        else client.journal
    )
    journal_dir = journal_dir and qualify_path(spark, journal_dir)
    schema = StructType(
        [
            *requests_df.select(*passthrough_cols).schema,
            *StructType.fromDDL(ATTEMPT_SCHEMA),
        ]
    )
    output_names = schema.names
    attempt_types = to_arrow_schema(StructType.fromDDL(ATTEMPT_SCHEMA)).types

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _RequestSender(
            client,
            key_cols,
            retry,
            intervals,
            TaskFolder(journal_dir) if journal_dir else None,
        )
        for batch in batches:
            rows = enumerate(batch.to_pylist())
            if attempts := [
                (index, *attempt)
                for index, row in rows
                for attempt in sender.run(errand, row)
            ]:
                indices, *columns = zip(*attempts)
                arrays = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(columns, attempt_types)
                ]
                yield pa.record_batch(
                    [
                        *batch.select(passthrough_cols).take(list(indices)).columns,
                        *arrays,
                    ],
                    names=output_names,
                )

    sorted_df = assigned_df.repartitionById(num_workers, "worker").sortWithinPartitions(
        *lanes.keys, *lanes.order, *key_cols
    )
    return sorted_df.mapInArrow(send_batches, schema)


def _compute_request_intervals(
    assigned_df: DataFrame, lanes: WorkerPartitioning, requests_per_second: float
) -> dict[int, float]:
    """Compute the seconds between requests for each non-empty worker, so that all workers finish at the same time."""
    loads = dict(
        assigned_df.groupBy("worker")
        .agg(F.count("*") if lanes.work is None else lanes.work)
        .collect()
    )
    return {
        worker: sum(loads.values()) / load / requests_per_second
        for worker, load in loads.items()
    }


def parse_retry_after(retry_after: str | None) -> int:
    return (
        int(retry_after)
        if re.fullmatch(RETRY_AFTER_PATTERN, retry_after or "")
        else DEFAULT_RETRY_SECONDS
    )


def _now_micros() -> int:
    return time.time_ns() // 1000


@dataclass
class _RequestSender:
    """Sends one task's requests, handling rate limiting, retries and journaling."""

    client: Client
    identity: Sequence[str]
    retry: bool
    spacings: Mapping[int, float]
    journal: TaskFolder | None
    # Delay still pending after the last attempt read from the journal. The original task may not have waited it out.
    owed: float = 0.0

    def run(self, errand: RequestHandler, row: Mapping[str, Any]) -> list[tuple]:
        """Run the handler for one row and return its attempts as tuples matching `ATTEMPT_SCHEMA`."""
        attempts, page_counter = [], count()

        def get(url: str) -> Response:
            page, wait_seconds = next(page_counter), 0
            for attempt in (1, 2):
                was_sent, (sent_at, received_at, response, error) = self._attempt(
                    url, attempt, row
                )
                status, body, retry_after = response
                should_retry = (
                    self.retry and attempt == 1 and status == HTTP_TOO_MANY_REQUESTS
                )
                request_fields = url, page, attempt, sent_at, received_at
                attempts.append(
                    (
                        *request_fields,
                        status,
                        retry_after,
                        body,
                        error,
                        wait_seconds,
                        not should_retry,
                    )
                )

                wait_seconds = (
                    parse_retry_after(retry_after)
                    if should_retry
                    else 0 if page else row["pause_seconds"]
                )
                self.owed = max(
                    wait_seconds,
                    self.spacings.get(row["worker"], 0) - (received_at - sent_at) / 1e6,
                )
                if was_sent:
                    self._pause()
                if not should_retry:
                    return Response(*response)

        errand(row, get)
        return attempts

    def _attempt(
        self, url: str, attempt: int, row: Mapping[str, Any]
    ) -> tuple[bool, Sequence]:
        """Send the attempt unless it is journaled, and return (was_sent, (sent_at, received_at, response, error))."""
        if self.journal is None:
            return True, self._send(Request(url, self.client.headers, attempt, row))
        journal_key = sha256(
            repr([url, attempt, *(row[key] for key in self.identity)]).encode()
        ).hexdigest()
        if journal_entry := self.journal.read(journal_key):
            return False, json.loads(journal_entry)
        result = self._send(Request(url, self.client.headers, attempt, row))
        self.journal.commit([(journal_key, json.dumps(result).encode())])
        return True, result

    def _send(self, request: Request) -> tuple:
        self._pause()
        sent_at = _now_micros()
        try:
            response, error = self.client.transport(request), None
        except Exception as exc:
            # Record only the exception type, because the message could leak the headers.
            response, error = Response(None), type(exc).__name__
        return sent_at, _now_micros(), response, error

    def _pause(self) -> None:
        if self.owed > 0:
            self.client.wait(self.owed)
        self.owed = 0
