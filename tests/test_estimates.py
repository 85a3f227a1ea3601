"""Compare approximate aggregations and samples against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from spinledger.plans.dashboard import estimates
from spinledger.sources.tables import read_history
from tests.comparison import to_sorted_tuples

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "odd"], indirect=True
)


def assert_estimates_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


@parametrize_datasets
def test_approx_distinct_tracks(spark, data_dir):
    tracks = defaultdict(set)
    for row in (
        read_history(spark, data_dir).dropna(subset=["market", "track_name"]).collect()
    ):
        for month in (row.load_date.replace(day=1), None):
            tracks[row.market, month].add(
                (row.track_name, row.artists, row.duration_ms)
            )
    estimated = {
        row[:2]: row.track_estimate
        for row in estimates.approx_distinct_tracks(spark, data_dir).collect()
    }
    assert_estimates_close(
        estimated,
        {key: len(distinct_tracks) for key, distinct_tracks in tracks.items()},
    )


@parametrize_datasets
def test_approx_rolling_distinct_artists(spark, data_dir, tmp_path):
    artists_by_load = defaultdict(set)
    for row in (
        read_history(spark, data_dir)
        .filter("market IS NOT NULL AND artists <> ''")
        .collect()
    ):
        artists_by_load[row.market, row.load_date].add(row.artists)
    windows = {
        (market, day): [
            artists_by_load[key]
            for lag in range(28)
            if (key := (market, day - timedelta(lag))) in artists_by_load
        ]
        for market, day in artists_by_load
    }
    rows = estimates.approx_rolling_distinct_artists(
        spark, data_dir, str(tmp_path / "sketches")
    ).collect()
    assert {row[:2]: row.load_count for row in rows} == {
        key: len(window) for key, window in windows.items()
    }
    assert_estimates_close(
        {row[:2]: row.credit_estimate for row in rows},
        {key: len(set().union(*window)) for key, window in windows.items()},
    )
    assert spark.read.parquet(str(tmp_path / "sketches")).count() == len(
        artists_by_load
    )


@parametrize_datasets
def test_approx_duration_quantiles(spark, data_dir):
    durations = defaultdict(list)
    valid_df = read_history(spark, data_dir).filter(
        "market IS NOT NULL AND duration_ms > 0"
    )
    for row in valid_df.sort("duration_ms").collect():
        durations[row.market].append(row.duration_ms)
    rows = estimates.approx_duration_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (market, decile) for market in durations for decile in range(1, 10)
    )
    for market, decile, row_count, estimate in rows:
        values = durations[market]
        assert row_count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (decile / 10 + 0.01) * row_count
        assert bisect_right(values, estimate) >= (decile / 10 - 0.01) * row_count


def assert_frequent_credits(history) -> None:
    counts = Counter(
        dict(history.filter("artists <> ''").groupBy("artists").count().collect())
    )
    total = counts.total()
    heavy_hitters = {
        row.artists: row
        for row in estimates.estimate_frequent_credits(history).collect()
    }
    assert {
        credit for credit, count in counts.items() if count > 0.001 * total
    } <= heavy_hitters.keys()
    for credit, row in heavy_hitters.items():
        assert row.total_rows == total and counts[credit] >= 0.0008 * total
        assert abs(row.row_estimate - counts[credit]) <= math.ceil(0.0002 * total)


@parametrize_datasets
def test_frequent_credits(spark, data_dir):
    assert_frequent_credits(read_history(spark, data_dir))


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_id = col("id")
    credit = (
        when(row_id % 2 == 0, floor(sqrt(row_id))).otherwise(-row_id).cast("string")
    )
    history = spark.range(500_000).select(
        lit("DK").alias("market"),
        lit("Same").alias("track_name"),
        lit(None).cast("int").alias("duration_ms"),
        credit.alias("artists"),
        lit(date(2024, 1, 8)).alias("load_date"),
    )
    assert_frequent_credits(history)
    exact_count = history.distinct().count()
    assert_estimates_close(
        dict(estimates.estimate_distinct_tracks(history).drop("load_month").collect()),
        {"DK": exact_count},
    )


@parametrize_datasets
def test_sample_is_stratified_weighted_and_deterministic(spark, data_dir):
    history = read_history(spark, data_dir)
    population = defaultdict(list)
    sampled = defaultdict(list)
    for row in history.collect():
        population[row.market].append(row)
    sample = estimates.dashboard_sample(spark, data_dir).collect()
    for row in sample:
        sampled[row.market].append(row)

    for market, rows in population.items():
        assert len(sampled[market]) == min(len(rows), 200)
        assert Counter(row[:6] for row in sampled[market]) <= Counter(map(tuple, rows))
        assert {row.weight for row in sampled[market]} == {
            len(rows) / len(sampled[market])
        }
        for column in ("load_date", "duration_ms"):
            population_values, sample_values = (
                sorted(row[column] for row in group if row[column] is not None)
                for group in (rows, sampled[market])
            )
            cdf_diffs = (
                bisect_right(population_values, value) / len(rows)
                - bisect_right(sample_values, value) / len(sampled[market])
                for value in population_values
            )
            assert max(map(abs, cdf_diffs)) <= 0.2

    assert to_sorted_tuples(
        estimates.sample_markets(history.repartition(7))
    ) == to_sorted_tuples(sample)
    assert to_sorted_tuples(
        estimates.sample_markets(history, seed=1)
    ) != to_sorted_tuples(sample)
