"""Tests for the physical plan properties that job performance at scale depends on."""

from __future__ import annotations

import json
import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from spinledger.jobs import JOBS
from spinledger.operators import joins
from spinledger.plans.catalog import artists
from spinledger.plans.ingestion.responses import describe_entries
from spinledger.session import FILE_OPEN_COST, tune_for_small_files
from spinledger.sources import tables
from spinledger.workspace import drop_working_tables, materialize, get_shared_root


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_artist_profiles_use_hash_aggregate_for_distinct_counts(
    spark, small_dir, plan_of
):
    plan = plan_of(artists.artist_profiles(spark, small_dir))
    assert re.search(r"HashAggregate \(\d+\)\n[ :]*\+- Expand", plan)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("fetch_audit", "body"),
        ("run_summary", "body"),
        ("retry_outcomes", "body"),
        ("album_rank_movement", "tracks"),
        ("artist_collaboration_pairs", "name"),
        ("approx_duration_quantiles", "track_name"),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, plan_of, name, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(JOBS[name](spark, small_dir)))
    assert schemas and not any(re.search(rf"\b{unread}:", schema) for schema in schemas)


def test_filters_are_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(JOBS["duration_histogram"](spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(duration_ms,0\)", plan)


@pytest.mark.parametrize(
    "name", ["top_title_words", "widest_released_tracks", "dashboard_sample"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, small_dir))
    )


def test_listing_json_is_parsed_once(spark, small_dir, plan_of):
    assert (
        plan_of(
            describe_entries(tables.read_table(spark, small_dir, "listing_responses"))
        ).count("from_json(")
        == 1
    )


@pytest.mark.parametrize("most_rows", [0, 10])
def test_skewed_join_spreads_low_cardinality_key_across_partitions(
    spark, settings, monkeypatch, most_rows
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", most_rows)
    left_df = spark.range(4000).selectExpr("id", "'DK' AS voter")
    right_df = materialize(spark.sql("SELECT 'DK' AS voter"))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = (
            joins.join_skewed(left_df, right_df, "voter", "id")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(row["count"] for row in partition_sizes) == 4000
        and max(row["count"] for row in partition_sizes) < 2400
    )


def test_small_file_tuning_sets_only_unset_configs_and_restores_them(spark, settings):
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    open_cost_key = "spark.sql.files.openCostInBytes"
    with settings({open_cost_key: "1m"}), pytest.raises(
        ZeroDivisionError
    ), tune_for_small_files(spark):
        assert (spark.conf.get(parallelism_key), spark.conf.get(open_cost_key)) == (
            "4",
            "1m",
        )
        raise ZeroDivisionError
    assert (spark.conf.get(parallelism_key, None), spark.conf.get(open_cost_key)) == (
        None,
        FILE_OPEN_COST,
    )


def test_working_tables_are_written_under_shared_root(spark):
    assert get_shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(get_shared_root(spark) in path for path in files)


def test_only_working_tables_are_dropped(spark, tmp_path):
    working_df = materialize(spark.range(10))
    external_df = tables.write_table(spark.range(10), str(tmp_path / "given"))
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (working_df, external_df)
    ]
    drop_working_tables(working_df, external_df, working_df)
    assert [file.exists() for file in files] == [False, True]
