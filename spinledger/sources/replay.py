"""Replay API responses from the response logs, to repeat runs offline through the same request code."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, first, struct, when

from spinledger.operators.gathering import (
    ANSWERS_PER_TASK,
    join_packed_aggregates,
    packed,
    estimate_partition_count,
)
from spinledger.operators.joins import disable_broadcast
from spinledger.operators.shipping import register_pickle_by_value
from spinledger.sources.web_api import (
    Response,
    Client,
    WorkerPartitioning,
    Request,
    WebApi,
)
from spinledger.workspace import materialize

register_pickle_by_value(__name__)

_ENTRY_KEY = ["run_id", "market", "album_pos"]
MOST_BROADCAST_REQUESTS = 100_000


def recorded_answer(request: Request) -> Response:
    """Replay transport: return the response recorded in the request's row, or raise `LookupError` if there is none."""
    recorded = request.row.get(f"recorded_{request.attempt}")
    if recorded is None:
        raise LookupError("No answer was recorded for this attempt.")
    return Response(**recorded)


def skip_waiting(seconds: float) -> None:
    """Do nothing. A replay computes the same delays as a live run but does not need to sleep."""


def join_recorded_responses(
    requests_df: DataFrame, track_log: DataFrame, **agg_exprs: Column
) -> tuple[DataFrame, int]:
    """Join track requests to `agg_exprs` over their logged attempts, and return the result and its partition count.

    To limit the shuffle, the log is first filtered to the requested runs or, if there are few requests, to their
    exact keys. A response body that repeats within a run is shuffled only once.
    """
    requests_df = materialize(requests_df)
    can_broadcast = requests_df.count() <= MOST_BROADCAST_REQUESTS
    keys_df = (
        requests_df.select(*_ENTRY_KEY)
        if can_broadcast
        else requests_df.select("run_id").distinct()
    )
    attempts_df = track_log.join(broadcast(keys_df), keys_df.columns, "left_semi")
    packed_df = packed(
        attempts_df.select(*_ENTRY_KEY, "attempt", "status", "retry_after", "body"),
        ["run_id", "body"],
    )
    num_partitions = estimate_partition_count(requests_df, ANSWERS_PER_TASK)
    return (
        join_packed_aggregates(
            requests_df, packed_df, _ENTRY_KEY, num_partitions, **agg_exprs
        ),
        num_partitions,
    )


def replay_track_requests(
    api: WebApi, requests_df: DataFrame, num_partitions: int, **kwargs
) -> DataFrame:
    """Replay requests joined to their recorded responses. Unless the client sets a worker count or rate limit, use
    `num_partitions` workers keyed by run and album, which bounds each sort and keeps identical responses adjacent.
    """
    if not (api.client.workers or api.client.requests_per_second):
        api = replace(api, client=replace(api.client, workers=num_partitions))
        kwargs = {"lanes": WorkerPartitioning(["run_id", "album_id"]), **kwargs}
    return WebApi.get_tracks(api, requests_df, **kwargs)


@dataclass(frozen=True, kw_only=True)
class RecordedApi(WebApi):
    """Serves responses from the logs, which are joined to the requests because they are too large for one worker."""

    listing_log: DataFrame = field(repr=False)
    track_log: DataFrame = field(repr=False)
    client: Client = Client(transport=recorded_answer, wait=skip_waiting, journal=False)

    def get_listings(self, requests_df: DataFrame) -> DataFrame:
        join_keys = ["run_id", "market"]
        recorded_df = self.listing_log.groupBy(*join_keys).agg(
            first(struct("status", "body")).alias("recorded_1")
        )
        return super().get_listings(
            requests_df.join(disable_broadcast(recorded_df), join_keys, "left")
        )

    def get_tracks(self, requests_df: DataFrame, **kwargs) -> DataFrame:
        response = struct("status", "body", "retry_after")
        agg_exprs = {
            f"recorded_{n}": first(
                when(col("attempt") == n, response), ignorenulls=True
            )
            for n in (1, 2)
        }
        return replay_track_requests(
            self,
            *join_recorded_responses(requests_df, self.track_log, **agg_exprs),
            **kwargs,
        )
