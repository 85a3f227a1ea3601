"""Tests for the shuffle, sort and write volumes that determine how far the jobs scale. All rows are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, timestamp_seconds

from spinledger.operators import gathering, quantiles
from spinledger.plans.dashboard import charts, durations, overview, trends
from spinledger.plans.history import exports, star_schema, terms, upkeep
from spinledger.plans.ingestion import fetching, paging
from spinledger.schemas import HISTORY_SCHEMA
from spinledger.sources import batch_tables, landing, replay
from spinledger.sources.replay import RecordedApi
from tests.comparison import to_sorted_tuples

LISTINGS_SCHEMA = "run_id BIGINT, market STRING, status INT, body STRING"
RESPONSES_SCHEMA = "run_id BIGINT, market STRING, album_pos INT, attempt INT, album_id STRING, status INT, retry_after STRING"


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle, last shuffle first."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan(df))
    ]


def get_track_shuffle_task_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each hash shuffle whose keys include track_name."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*track_name.*, (\d+)\)", plan(df)
        )
    ]


@pytest.fixture
def history(spark, monkeypatch):
    """Return five tracks in three markets and two loads, each row duplicated, with ROWS_PER_TASK patched to 10."""
    monkeypatch.setattr(terms, "ROWS_PER_TASK", 10)
    load_dates = (date(2024, 1, 1), date(2024, 1, 8))
    markets = ("DK", "NO", "SE")
    rows = [
        (market, "2024-01-01", f"T{n}", 1000, "A", load_date)
        for n in range(5)
        for market in markets
        for load_date in load_dates
    ]
    return spark.createDataFrame(rows * 2, HISTORY_SCHEMA)


@pytest.fixture
def stored_by(monkeypatch):
    """Return a function that records the DataFrames a module materializes."""

    def spy_on_materialize(module) -> list[DataFrame]:
        materialized_dfs = []
        original_materialize = module.materialize
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or original_materialize(df),
        )
        return materialized_dfs

    return spy_on_materialize


@pytest.fixture
def logs(spark):
    """Return listing and track logs for two runs in which three markets list the same album."""
    listing_body = json.dumps({"albums": {"items": [{"id": "a"}]}})
    tracks_body = json.dumps({"items": [{"id": "t", "name": "T"}]})
    keys = [(run_id, market) for run_id in (1, 2) for market in ("DK", "NO", "SE")]
    responses = [(*key, 0, 1, "a", 200, None, tracks_body) for key in keys]
    return (
        spark.createDataFrame(
            [(*key, 200, listing_body) for key in keys], LISTINGS_SCHEMA
        ),
        spark.createDataFrame(responses, f"{RESPONSES_SCHEMA}, body STRING"),
    )


@pytest.mark.parametrize("chunk_bytes", [1, 2**20])
def test_packing_preserves_all_rows_including_nulls_and_duplicates(
    spark, settings, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(gathering, "CHUNK_BYTES", chunk_bytes)
    rows = [
        (name, day) for name in ("a", "", None) for day in (date(2024, 1, 1), None)
    ] * 3
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        packed_rows = gathering.packed(
            spark.createDataFrame(rows, "name STRING, day DATE").coalesce(1), ["name"]
        ).collect()
    assert to_sorted_tuples(
        (name, day)
        for name, members in packed_rows
        for day, count in members
        for _ in range(count)
    ) == to_sorted_tuples(rows)
    assert (len(packed_rows) == 3) == (chunk_bytes > 1)


def test_lookup_preserves_all_rows_and_does_not_match_null_keys(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (1, None), (None, "a")]
    log_df = spark.createDataFrame(
        [(1, "a", 5), (1, None, 6), (None, "a", 7), (2, "a", 8)],
        "run INT, key STRING, n INT",
    )
    keys_df = spark.createDataFrame(rows, "run INT, key STRING")
    packed_df = gathering.packed(log_df, ["run"])
    joined_df = gathering.join_packed_aggregates(
        keys_df, packed_df, ["run", "key"], 2, n=F.max("n")
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        (*row, 5 if row == (1, "a") else None) for row in rows
    )


def test_snapshot_metrics_partitions_scale_with_row_count(history):
    metrics_df = terms.compute_snapshot_metrics(history)
    assert get_track_shuffle_task_counts(metrics_df) == [6]
    assert [row[2:] for row in metrics_df.collect()] == [(10, 5, 10_000)] * 6


def test_nest_history_is_independent_of_size_threshold_and_shuffles_small_snapshots_once(
    history, monkeypatch
):
    skewed_df = history.unionByName(
        history.filter("market = 'DK'").withColumn("market", lit(None).cast("string"))
    )
    skewed_df = skewed_df.unionByName(history.filter("market = 'SE'"))
    nested_df = exports.nest_history(skewed_df, 3)
    assert len(get_shuffle_keys(nested_df)) == 1
    expected = to_sorted_tuples(nested_df)
    monkeypatch.setattr(exports, "ROWS_PER_TASK", 10)
    for max_rows in (0, 10):
        monkeypatch.setattr(exports, "MOST_SNAPSHOT_ROWS", max_rows)
        assert to_sorted_tuples(exports.nest_history(skewed_df, 3)) == expected


def test_keyed_table_skips_rematerialization_and_compacts_only_due_buckets(
    spark, monkeypatch, tmp_path
):
    table = batch_tables.KeyedTable(
        str(tmp_path), "key BIGINT, value INT", ["key"], snapshot_every=4, buckets=4
    )
    merged_row_counts = []
    original_newest = batch_tables.KeyedTable._newest

    def newest_spy(self, versions_df):
        merged_row_counts.append(versions_df.count())
        return original_newest(self, versions_df)

    monkeypatch.setattr(batch_tables.KeyedTable, "_newest", newest_spy)
    monkeypatch.delattr(batch_tables, "materialize")
    for batch_id in (0, 1):
        table.upsert(
            spark.range(400).selectExpr("id AS key", f"{batch_id} AS value"),
            batch_id,
            is_stored=True,
        )
    assert max(merged_row_counts) < 400
    assert to_sorted_tuples(table.read(spark)) == to_sorted_tuples(
        (key, 1) for key in range(400)
    )


def test_star_schema_joins_tracks_and_credits_once_per_track(
    spark, history, monkeypatch, tmp_path
):
    left_row_counts = []
    original_join_on = star_schema.join_on

    def join_spy(left, right, keys, how="inner"):
        if not keys[0].startswith("market"):
            left_row_counts.append(left.count())
        return original_join_on(left, right, keys, how)

    monkeypatch.setattr(star_schema, "join_on", join_spy)
    star = star_schema.StarSchema(str(tmp_path))
    star.add(history, 0)
    facts_df = star.read(spark).select(*history.columns, "row_count")
    assert to_sorted_tuples(facts_df) == to_sorted_tuples(
        (*row, 2) for row in set(history.collect())
    )
    assert max(left_row_counts) == 5


def test_deduplication_partitions_scale_with_row_count(history, stored_by):
    materialized_dfs = stored_by(upkeep)
    assert to_sorted_tuples(
        upkeep.deduplicate_repeated_loads(history)
    ) == to_sorted_tuples((*row, 2) for row in set(history.collect()))
    assert get_track_shuffle_task_counts(materialized_dfs[0]) == [6]


def test_page_merge_partitions_by_album_and_scales_with_page_count(logs, monkeypatch):
    monkeypatch.setattr(paging, "ANSWERS_PER_TASK", 2)
    timestamp = timestamp_seconds(lit(0))
    page_columns = {
        "page": explode(lit([0, 1])),
        "is_final": lit(True),
        "requested_at": timestamp,
        "logged_at": timestamp,
    }
    track_lists_df = paging.summarize_track_lists(
        paging.merge_pages(logs[1].withColumns(page_columns))
    )
    assert re.findall(
        r"Exchange hashpartitioning\(run_id\S+ album_id\S+ (\d+)\)",
        plan(track_lists_df),
    ) == ["6"]
    assert [row[4:] for row in track_lists_df.collect()] == [
        (2, "complete", ["t", "t"])
    ] * 6


def test_find_spells_shuffles_tracks_once(history):
    spells_df = upkeep.find_spells(history)
    assert get_track_shuffle_task_counts(spells_df) == [6]
    assert [(row.load_count, row.row_count) for row in spells_df.collect()] == [
        (2, 4)
    ] * 15


def test_charts_shuffle_tracks_once_for_all_views(history, stored_by):
    materialized_dfs = stored_by(charts)
    assert [row.track_count for row in charts.build_chart_data(history).collect()] == [
        5
    ] * 32
    assert get_track_shuffle_task_counts(materialized_dfs[0]) == [6]


def test_histogram_partitions_scale_with_row_count(history):
    histogram_df = durations.compute_duration_histogram(history)
    assert get_track_shuffle_task_counts(histogram_df) == [6]
    assert [row[1:] for row in histogram_df.filter("track_count > 0").collect()] == [
        (0, 5, 1.0)
    ] * 3


def test_small_request_batch_shuffles_only_matching_recorded_responses(
    logs, monkeypatch
):
    shuffled_row_counts = []
    monkeypatch.setattr(
        replay,
        "packed",
        lambda df, by: shuffled_row_counts.append(df.count())
        or gathering.packed(df, by),
    )
    api = RecordedApi(listing_log=logs[0], track_log=logs[1])
    requested_df = logs[1].filter("market = 'DK'")
    assert to_sorted_tuples(
        api.get_tracks(fetching.track_requests(requested_df, api)).select(
            *requested_df.columns
        )
    ) == to_sorted_tuples(requested_df)
    assert shuffled_row_counts == [2]


def test_load_summary_partitions_scale_with_row_count(history):
    summary_df = overview.summarize_loads(history)
    assert get_track_shuffle_task_counts(summary_df) == [6]
    assert [row[2:5] for row in summary_df.collect()] == [(10, 5, 1)] * 6


def test_listing_lag_partitions_scale_with_row_count(history, stored_by):
    materialized_dfs = stored_by(quantiles)
    assert [row[1:] for row in trends.compute_listing_lags(history).collect()] == [
        (5, 0, 5, 0, 0.0)
    ] * 3
    assert get_track_shuffle_task_counts(materialized_dfs[0]) == [6]


def test_weekly_trend_partitions_scale_with_row_count(history, stored_by):
    materialized_dfs = stored_by(trends)
    assert to_sorted_tuples(
        trends.count_new_tracks_by_week(history).select("new_tracks", "total_so_far")
    ) == to_sorted_tuples([(5, 5), (0, 5)] * 3)
    assert get_track_shuffle_task_counts(materialized_dfs[0]) == [6]


def test_change_feed_partitions_scale_with_row_count(history):
    change_feed_df = exports.build_change_feed(
        history.filter("track_name <> 'T0' OR load_date = '2024-01-01'")
    )
    assert get_track_shuffle_task_counts(change_feed_df) == [6]
    assert [(row.track_name, row.change_type) for row in change_feed_df.collect()] == [
        ("T0", "removed")
    ] * 3
