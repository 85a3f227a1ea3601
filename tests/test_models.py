"""Compare each model with a simple baseline on held-out data and check for target leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform, when

from spinledger.functions.dates import to_utc_date
from spinledger.plans.catalog.sql import SIGHTINGS_CTES
from spinledger.plans.models import albums, markets, tracks
from spinledger.sources.tables import read_history, read_table
from tests.comparison import to_sorted_tuples, run_duckdb_query
from tests.odd_tables import write_tables

CUTOFF = date(2024, 8, 5)
WEEK = date(2024, 8, 19)
SUGGESTION_CUTOFF = date(2024, 6, 3)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["small", "medium", "large", "odd"], indirect=True
)


def run_query(sql: str, data_dir: str) -> list[tuple]:
    return to_sorted_tuples(run_duckdb_query(sql, data_dir))


def transform_albums_since(documents_df, start_date: date, transform_album):
    transformed_albums = transform("data", transform_album)
    return documents_df.withColumn(
        "data",
        when(to_utc_date("fetched_at") >= start_date, transformed_albums).otherwise(
            col("data")
        ),
    ).repartition(5)


@parametrize_datasets
def test_album_classifier_beats_majority_class_baseline(spark, data_dir):
    first_records = run_query(
        f"""WITH {SIGHTINGS_CTES} SELECT album.id, album.album_type, fetched_on FROM albums WHERE album.id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY album.id ORDER BY fetched_at, doc_id, album_pos) = 1""",
        data_dir,
    )
    train_label_counts = Counter(
        album_type
        for _, album_type, fetched_on in first_records
        if fetched_on < CUTOFF and album_type is not None
    )
    rows = albums.album_type_classifier(spark, data_dir).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        record[:2] for record in first_records if record[2] >= CUTOFF
    )
    assert {row.predicted_type for row in rows} <= train_label_counts.keys()
    labeled_rows = [row for row in rows if row.actual_type is not None]
    model_errors = sum(row.predicted_type != row.actual_type for row in labeled_rows)
    baseline_errors = sum(
        row.actual_type != train_label_counts.most_common(1)[0][0]
        for row in labeled_rows
    )
    assert len(labeled_rows) < 30 or model_errors <= baseline_errors * (
        0.5 if len(labeled_rows) >= 300 else 1
    )


def test_album_classifier_has_no_target_leakage(spark, medium_dir):
    documents_df = read_table(spark, medium_dir, "market_documents")
    modified_df = transform_albums_since(
        documents_df, CUTOFF, lambda album: album.withField("album_type", lit("other"))
    )
    before, after = (
        to_sorted_tuples(albums.classify_albums(df, CUTOFF).drop("actual_type"))
        for df in (documents_df, modified_df)
    )
    assert before == after


@pytest.mark.parametrize("only_type", ["single", ""])
def test_single_training_class_is_always_predicted(spark, odd_dir, only_type):
    documents_df = transform_albums_since(
        read_table(spark, odd_dir, "market_documents"),
        date(2000, 1, 1),
        lambda album: album.withField("album_type", lit(only_type)),
    )
    assert {
        row.predicted_type
        for row in albums.classify_albums(documents_df, CUTOFF).collect()
    } == {only_type}


@parametrize_datasets
def test_duration_model_beats_median_baseline(spark, data_dir):
    first_records = run_query(
        f"""WITH {SIGHTINGS_CTES} SELECT track.id, track.duration_ms, fetched_on < DATE '{CUTOFF}' AND track.duration_ms > 0
        FROM tracks WHERE track.id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY track.id ORDER BY fetched_at, doc_id, album_pos, track_pos) = 1""",
        data_dir,
    )
    median_ms = median(
        duration_ms for _, duration_ms, is_train in first_records if is_train
    )
    rows = tracks.impute_track_durations(spark, data_dir).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        record[:2] for record in first_records if not record[2]
    )
    assert all(0 < row.predicted_ms < math.inf for row in rows)
    labeled_rows = [row for row in rows if (row.actual_ms or 0) > 0]
    model_error = fmean(
        abs(math.log(row.predicted_ms / row.actual_ms)) for row in labeled_rows
    )
    baseline_error = fmean(
        abs(math.log(median_ms / row.actual_ms)) for row in labeled_rows
    )
    assert len(labeled_rows) < 100 or model_error <= baseline_error * (
        0.9 if len(labeled_rows) >= 1000 else 1.05
    )


def test_duration_model_has_no_target_leakage(spark, medium_dir):
    def overwrite_durations(album):
        return album.withField(
            "tracks",
            transform(
                album["tracks"], lambda track: track.withField("duration_ms", lit(1))
            ),
        )

    documents_df = read_table(spark, medium_dir, "market_documents")
    modified_df = transform_albums_since(documents_df, CUTOFF, overwrite_durations)
    before, after = (
        to_sorted_tuples(tracks.predict_durations(df, CUTOFF).drop("actual_ms"))
        for df in (documents_df, modified_df)
    )
    assert before == after


@parametrize_datasets
def test_relisted_albums_get_higher_probabilities(spark, data_dir):
    listings = set(
        run_query(
            f"WITH {SIGHTINGS_CTES} SELECT market, album.id, week_start FROM albums WHERE market || album.id IS NOT NULL",
            data_dir,
        )
    )
    next_week_listings = {
        (market, album)
        for market, album, week in listings
        if week == WEEK + timedelta(7)
    }
    active_markets = {market for market, _ in next_week_listings}
    rows = albums.album_relisting_prediction(spark, data_dir).collect()
    assert to_sorted_tuples(
        (row.market, row.album_id, row.relisted) for row in rows
    ) == to_sorted_tuples(
        (
            market,
            album,
            (market, album) in next_week_listings if market in active_markets else None,
        )
        for market, album, week in listings
        if week == WEEK
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    positive_scores, negative_scores = (
        np.array([row.probability for row in rows if row.relisted is label])
        for label in (True, False)
    )
    if min(len(positive_scores), len(negative_scores)) >= 50:
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.7


def test_relisting_model_ignores_future_documents(spark, medium_dir):
    documents_df = read_table(spark, medium_dir, "market_documents")
    past_df = documents_df.filter(
        to_utc_date("fetched_at") < WEEK + timedelta(7)
    ).repartition(5)
    before, after = (
        to_sorted_tuples(albums.predict_relisting(df, WEEK).drop("relisted"))
        for df in (documents_df, past_df)
    )
    assert before == after


def get_credits_by_market(data_dir: str, condition: str = "true") -> dict[str, set]:
    credits_by_market = defaultdict(set)
    sql = f"""SELECT DISTINCT market, artists FROM track_history
        WHERE market IS NOT NULL AND artists <> '' AND {condition}"""
    for market, credit in run_query(sql, data_dir):
        credits_by_market[market].add(credit)
    return credits_by_market


@parametrize_datasets
def test_segments_are_converged_k_means_clusters_of_full_profiles(spark, data_dir):
    credits_by_market = get_credits_by_market(data_dir)
    rows = markets.market_segments(spark, data_dir).collect()
    assert {row.market: row.credit_count for row in rows} == {
        market: len(credits) for market, credits in credits_by_market.items()
    }
    all_credits = sorted(set().union(*credits_by_market.values()))
    profiles = np.array(
        [
            [credit in credits_by_market[row.market] for credit in all_credits]
            for row in rows
        ],
        dtype=float,
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(6))
    centroid_distances = np.array(
        [
            np.linalg.norm(
                profiles - profiles[segments == segment_id].mean(axis=0), axis=1
            )
            for segment_id in range(6)
        ]
    )
    assigned_distances = np.array([row.distance for row in rows])
    assert assigned_distances == pytest.approx(
        centroid_distances[segments, np.arange(len(rows))], abs=1e-7
    )
    assert (assigned_distances <= centroid_distances.min(axis=0) + 1e-7).all()
    assert (assigned_distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_scales_to_many_markets(spark):
    market_slots_df = spark.range(2500 * 8).selectExpr(
        "id % 2500 AS number", "id div 2500 AS place"
    )
    credit_expr = "IF(place < 6, concat('taste', number % 6, '-', place), concat('own', number, '-', place)) AS artists"
    rows = markets.segment_markets(
        market_slots_df.selectExpr("string(number) AS market", credit_expr)
    ).collect()
    assert len(rows) == 2500 and {row.credit_count for row in rows} == {8}
    assert (
        len({(int(row.market) % 6, row.segment) for row in rows})
        == len({row.segment for row in rows})
        == 6
    )


def evaluate_suggestions(spark, data_dir: str) -> tuple[int, float]:
    """Validate each market's recommendations and return the total hits and the expected hits of a random baseline."""
    train_credits = get_credits_by_market(
        data_dir, f"load_date < DATE '{SUGGESTION_CUTOFF}'"
    )
    test_credits = get_credits_by_market(
        data_dir, f"load_date >= DATE '{SUGGESTION_CUTOFF}'"
    )
    recommendations = defaultdict(list)
    for row in (
        markets.recommend_artists_to_markets(spark, data_dir).sort("place").collect()
    ):
        recommendations[row.market].append(row)
    hits = baseline_hits = 0
    for market, seen_credits in train_credits.items():
        candidates, rows = (
            set().union(*train_credits.values()) - seen_credits,
            recommendations[market],
        )
        credits = {row.artists for row in rows}
        scores = [row.score for row in rows]
        assert credits <= candidates and len(credits) == min(10, len(candidates))
        assert [row.place for row in rows] == list(range(1, len(credits) + 1))
        assert scores == sorted(scores, reverse=True)
        hits += len(credits & test_credits[market])
        baseline_hits += (
            len(credits)
            * len(candidates & test_credits[market])
            / max(len(candidates), 1)
        )
    return hits, baseline_hits


@pytest.mark.parametrize("data_dir", ["small", "medium", "large"], indirect=True)
def test_recommendations_beat_random_baseline(spark, data_dir):
    hits, baseline_hits = evaluate_suggestions(spark, data_dir)
    assert hits >= 1.5 * baseline_hits > 0


def test_recommends_all_candidates_when_market_has_few(spark, odd_dir):
    hits, baseline_hits = evaluate_suggestions(spark, odd_dir)
    assert hits == baseline_hits > 0


def test_recommendations_come_from_similar_markets(spark, odd_rows, tmp_path):
    def make_history_row(cluster: str, market_index: int, credit_index: int) -> dict:
        is_held_out = credit_index % 4 == market_index
        load_date = SUGGESTION_CUTOFF - timedelta(0 if is_held_out else 7)
        return {
            "market": f"{cluster}{market_index}",
            "artists": f"{cluster}, no. {credit_index}",
            "load_date": load_date,
        }

    synthetic_rows = [
        make_history_row(cluster, market_index, credit_index)
        for cluster in "PQR"
        for market_index in range(4)
        for credit_index in range(40)
    ]
    hits, baseline_hits = evaluate_suggestions(
        spark,
        write_tables(
            tmp_path, track_history=synthetic_rows + odd_rows["track_history"]
        ),
    )
    assert hits >= 120 and hits >= 1.5 * baseline_hits


def test_recommendations_ignore_future_loads(spark, medium_dir):
    history_df = read_history(spark, medium_dir)
    past_df = history_df.filter(col("load_date") < SUGGESTION_CUTOFF).repartition(5)
    assert to_sorted_tuples(
        markets.recommend_credits(history_df, SUGGESTION_CUTOFF)
    ) == to_sorted_tuples(markets.recommend_credits(past_df, SUGGESTION_CUTOFF))


@parametrize_datasets
def test_forecasts_are_no_worse_than_mean_or_last_value_baseline(spark, data_dir):
    sql = """SELECT market, load_date, count(DISTINCT (track_name, artists, duration_ms)) FROM track_history
        WHERE market IS NOT NULL AND track_name IS NOT NULL GROUP BY ALL"""
    volumes = Counter(
        {(market, day): count for market, day, count in run_query(sql, data_dir)}
    )
    *train_dates, test_date_1, test_date_2, test_date_3, test_date_4 = sorted(
        {day for _, day in volumes}
    )
    train_markets = {market for market, day in volumes if day in train_dates}
    rows = markets.forecast_market_volume(spark, data_dir).collect()
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(
        (market, day, volumes[market, day])
        for market in train_markets
        for day in (test_date_1, test_date_2, test_date_3, test_date_4)
    )
    model_mae = fmean(abs(row.forecast_tracks - row.actual_tracks) for row in rows)
    mean_baseline_mae = fmean(
        abs(fmean(volumes[row.market, day] for day in train_dates) - row.actual_tracks)
        for row in rows
    )
    last_value_mae = fmean(
        abs(volumes[row.market, train_dates[-1]] - row.actual_tracks) for row in rows
    )
    assert (
        min(row.forecast_tracks for row in rows) >= 0
        and model_mae <= max(mean_baseline_mae, last_value_mae) + 1e-9
    )


def test_forecasts_have_no_target_leakage_and_require_five_loads(spark, medium_dir):
    history_df = read_history(spark, medium_dir)
    is_held_out = (
        col("load_date")
        >= sorted(
            row[0] for row in history_df.select("load_date").distinct().collect()
        )[-4]
    )
    modified_df = history_df.withColumn(
        "artists", when(is_held_out, "").otherwise(col("artists"))
    ).filter(~is_held_out | (col("duration_ms") > 200_000))
    before, after = (
        to_sorted_tuples(markets.forecast_volumes(df).drop("actual_tracks"))
        for df in (history_df, modified_df)
    )
    assert before == after != []
    assert markets.forecast_volumes(history_df.filter(is_held_out)).isEmpty()
