"""A cache of track responses that persists across runs, so only albums without a fresh response are requested."""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_distinct,
    explode,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
)

from spinledger.functions.arrays import integer_divide
from spinledger.operators.joins import join_on, disable_broadcast
from spinledger.operators.ordered import build_range_predicates
from spinledger.operators.ranking import top_n_per_key
from spinledger.operators.shipping import register_pickle_by_value
from spinledger.plans.ingestion import responses
from spinledger.plans.ingestion.fetching import create_recorded_api
from spinledger.plans.ingestion.responses import ENTRY_KEY
from spinledger.sources.batch_tables import BATCH, BatchLog
from spinledger.sources.tables import resolve_output_folder, read_table, write_table
from spinledger.sources.web_api import HTTP_OK, Response, WorkerPartitioning, WebApi
from spinledger.workspace import (
    create_folder,
    drop_working_tables,
    exists,
    materialize,
    materialize_with_metrics,
    remove_owned_folder,
    replace_working_table,
)

register_pickle_by_value(__name__)

FRESH_HOURS = 336
MICROSECONDS_PER_HOUR = 3_600_000_000

# Processing order of the entries. `started` is the run's start time in epoch microseconds.
_ORDER = ["started", *ENTRY_KEY]
_ENTRY = "run_id BIGINT, market STRING, album_pos INT, album_id STRING"
_ANSWERS = f"{_ENTRY}, started BIGINT, attempts INT, track_count INT, body STRING"
_OUTCOMES = (
    f"{_ENTRY}, source STRING, attempts INT, answer_run_id BIGINT, track_count INT"
)


@dataclass
class _CacheAwareFetcher:
    """Processes an album's entries in order, requesting only those its last cached response doesn't cover.

    After the entry flagged `is_last_in_turn`, the input contains only the first entry of each run. If one of those
    requests fails, the next entry in order may be missing, so the album is deferred to the next round.
    """

    lifetime: int
    last: Mapping[str, Any] | None = None
    thinned_albums: set[str] = field(default_factory=set)
    waiting_albums: set[str] = field(default_factory=set)

    def __call__(
        self, row: Mapping[str, Any], http_get: Callable[[str], Response]
    ) -> None:
        if row["album_id"] in self.waiting_albums:
            return
        if row["is_last_in_turn"]:
            self.thinned_albums.add(row["album_id"])
        if self.last and self.last["album_id"] == row["album_id"]:
            if (
                self.last["run_id"] == row["run_id"]
                or row["started"] - self.last["started"] < self.lifetime
            ):
                return
        page = http_get(row["url"]).page()
        if page and page["items"]:
            self.last = row
        elif row["album_id"] in self.thinned_albums:
            self.waiting_albums.add(row["album_id"])


@dataclass(frozen=True)
class TrackStore:
    """A track response cache backed by the `answers` and `outcomes` tables in a folder.

    A response is reused for later entries of the same run, and of runs that start less than `fresh_hours` after that
    run. Only responses with status 200 and at least one track are cached.
    """

    folder: str
    fresh_hours: int = FRESH_HOURS
    entries_per_round: int = 1000

    @property
    def answers(self) -> BatchLog:
        return BatchLog(f"{self.folder}/answers", _ANSWERS)

    @property
    def outcomes(self) -> BatchLog:
        """The log of each entry's `source`: 'store', 'api' or 'failed'."""
        return BatchLog(f"{self.folder}/outcomes", _OUTCOMES)

    def serve(self, entries: DataFrame, api: WebApi, batch_id: int) -> None:
        """Resolve the tracks of listing entries from the cache or the API, as if processing them sequentially.

        `entries` must include the run's `started_at`, which determines the order. In each round, a single worker
        receives an album's first entry per run plus up to `entries_per_round` of its other entries. A join then
        resolves every entry that the new responses cover, so an album may appear in any number of listings.
        Batch IDs must increase. An interrupted batch is replayed from its journal, and a completed one is skipped.
        """
        spark = entries.sparkSession
        journal_path = f"{self.folder}/journals/{batch_id}"
        if batch_id in self.outcomes.batch_ids(spark):
            return
        journal_path = (
            journal_path
            if exists(spark, journal_path)
            else create_folder(spark, journal_path)
        )
        api = replace(api, client=replace(api.client, journal=journal_path))

        timestamped = entries.select(
            *ENTRY_KEY, "album_id", unix_micros("started_at").alias("started")
        )
        queue, metrics = materialize_with_metrics(timestamped, oldest=F.min("started"))
        is_recent = col("started") >= (metrics["oldest"] or 0) - self._lifetime
        cached = self.answers.read_before(spark, batch_id).filter(is_recent).drop(BATCH)
        rounds = [
            materialize(self._ask(self._with_answers(queue, cached, "left_anti"), api))
        ]
        pending = materialize(
            self._left_over(queue, rounds[0], rounds[0].unionByName(cached))
        )
        while not pending.isEmpty():
            rounds.append(materialize(self._ask(pending, api)))
            pending = replace_working_table(
                pending, self._left_over(pending, rounds[-1], rounds[-1])
            )

        requested = reduce(DataFrame.unionByName, rounds)
        self.answers.write(requested.filter(_is_usable()), batch_id)
        cache_hits = self._served(
            queue.join(requested, ENTRY_KEY, "left_anti"), requested.unionByName(cached)
        )
        source = when(_is_usable(), "api").otherwise("failed")
        fetched = requested.withColumns(
            {"source": source, "answer_run_id": when(_is_usable(), col("run_id"))}
        )
        self.outcomes.write(
            fetched.select(*cache_hits.columns).unionByName(cache_hits), batch_id
        )
        drop_working_tables(queue, pending, *rounds)
        remove_owned_folder(spark, journal_path)

    def fetch(
        self, entries: DataFrame, api: WebApi, log_path: str, runs: DataFrame
    ) -> DataFrame:
        """Run `serve` on the entries of `runs` as the next batch, then write and return that batch's `track_log`."""
        spark = entries.sparkSession
        batch_id = max(self.outcomes.batch_ids(spark), default=-1) + 1
        self.serve(entries.join(runs, "run_id"), api, batch_id)
        return write_table(self.track_log(spark, [batch_id]), log_path)

    def track_log(
        self, spark: SparkSession, deliveries: Container[int] | None = None
    ) -> DataFrame:
        """Return the response used for each entry, in the track log format that ingestion reads."""
        outcomes = self.outcomes.read(spark, deliveries)
        recent = self.answers.read(spark).filter(
            col("run_id") >= outcomes.agg(F.min("answer_run_id")).scalar()
        )
        bodies = recent.select("album_id", col("run_id").alias("answer_run_id"), "body")
        joined = join_on(
            outcomes, disable_broadcast(bodies), ["album_id", "answer_run_id"]
        )
        return joined.select(
            *ENTRY_KEY,
            "album_id",
            lit(1).alias("attempt"),
            lit(HTTP_OK).alias("status"),
            "body",
        )

    @property
    def _lifetime(self) -> int:
        return self.fresh_hours * MICROSECONDS_PER_HOUR

    def _period(self, epoch_micros: Column) -> Column:
        return integer_divide(
            epoch_micros - pmod(epoch_micros, lit(self._lifetime + 1)),
            self._lifetime + 1,
        )

    def _ask(self, pending: DataFrame, api: WebApi) -> DataFrame:
        """Fetch tracks as needed for each album's first pending entries, and return each request's final response.

        A response covers the rest of its run, so the first entry of each run is exempt from `entries_per_round`.
        This lets a single round reach every run of a frequently listed album.
        """
        run_window = Window.partitionBy("album_id", "started", "run_id").orderBy(
            "market", "album_pos"
        )
        flagged = pending.withColumn(
            "opens",
            when(row_number().over(run_window) == 1, struct("started", "run_id")),
        )
        requests = top_n_per_key(
            flagged, ["album_id", "opens"], _ORDER, self.entries_per_round
        ).select(
            *pending.columns,
            (col("place") == self.entries_per_round).alias("is_last_in_turn"),
            responses.tracks_url(api).alias("url"),
            lit(0).alias("pause_seconds"),
        )
        partitioning = WorkerPartitioning(
            ["album_id"],
            _ORDER,
            count_distinct("album_id", self._period(col("started"))),
        )
        attempts = api.get_tracks(
            requests, errand=_CacheAwareFetcher(self._lifetime), lanes=partitioning
        )
        return responses.parse_track_responses(
            attempts.filter("is_final"), "items ARRAY<STRUCT<id: STRING>>"
        ).select(
            *pending.columns,
            col("attempt").alias("attempts"),
            nullif(array_size("answer.items"), lit(0)).alias("track_count"),
            "body",
        )

    def _left_over(
        self, entries: DataFrame, requested: DataFrame, cached: DataFrame
    ) -> DataFrame:
        """Return the entries that were neither `requested` nor covered by a `cached` response."""
        return self._with_answers(
            entries.join(requested, ENTRY_KEY, "left_anti"), cached, "left_anti"
        )

    def _with_answers(
        self, entries: DataFrame, cached: DataFrame, how: str
    ) -> DataFrame:
        """Join each entry to the earlier responses that are still fresh for it, in the `answer` column.

        Time is bucketed into periods of one TTL. A response can only cover its own period and the next, so each entry
        is compared with only a few responses, however many its album has.
        """
        response = col("answer")
        period = self._period(col("started"))
        candidates = cached.filter(_is_usable()).select(
            struct(struct(*_ORDER).alias("place"), "album_id", "track_count").alias(
                "answer"
            ),
            explode(array(period, period + 1)).alias("period"),
        )
        is_fresh = (response.place.run_id == col("run_id")) | (
            col("started") - response.place.started < self._lifetime
        )
        conditions = [
            response.album_id == col("album_id"),
            col("period") == period,
            response.place < struct(*_ORDER),
        ]
        return entries.join(candidates, [*conditions, is_fresh], how)

    def _served(self, entries: DataFrame, cached: DataFrame) -> DataFrame:
        latest = F.max("answer")
        return (
            self._with_answers(entries, cached, "inner")
            .groupBy(*ENTRY_KEY, "album_id")
            .agg(
                latest["place"]["run_id"].alias("answer_run_id"),
                latest["track_count"].alias("track_count"),
            )
            .withColumns({"source": lit("store"), "attempts": lit(0)})
        )


def _is_usable() -> Column:
    return col("track_count").isNotNull()


def incremental_track_fetch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fresh_hours: int = FRESH_HOURS,
    deliveries: int = 3,
) -> DataFrame:
    """Resolve the entries of all recorded runs through a `TrackStore`, calling the recorded API only on cache misses."""
    folder = resolve_output_folder(spark, output, "track-store")
    runs = read_table(spark, data_dir, "ingest_runs")
    api = create_recorded_api(spark, data_dir)
    entries = materialize(
        responses.extract_listing_entries(api.listing_log).join(runs, "run_id")
    )
    for batch_id, in_batch in enumerate(
        build_range_predicates(runs, unix_micros("started_at"), deliveries)
    ):
        batch_api = replace(
            api,
            track_log=api.track_log.join(runs.filter(in_batch), "run_id", "left_semi"),
        )
        TrackStore(folder, fresh_hours).serve(
            entries.filter(in_batch), batch_api, batch_id
        )
    drop_working_tables(entries)
    return TrackStore(folder).outcomes.read(spark).drop(BATCH)
