"""Tests for jobs that maintain tables across crashes and reruns. All test data is synthetic."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit, sequence, transform

from spinledger import workspace
from spinledger.plans.catalog.tracks import TrackCatalog
from spinledger.plans.history.star_schema import (
    DIMENSIONS,
    StarSchema,
    build_star_schema,
)
from spinledger.schemas import HISTORY_SCHEMA, HISTORY_COLUMNS, TABLE_SCHEMAS
from spinledger.sources.batch_tables import BatchLog
from spinledger.sources.tables import read_history
from spinledger.streaming.file_load import load_new_files
from tests.comparison import to_sorted_tuples


class SimulatedCrash(Exception):
    pass


def row(
    market: str | None,
    month: int,
    day: int,
    name: str | None = "One",
    duration_ms: int | None = 5,
) -> tuple:
    return market, None, name, duration_ms, "", date(2024, month, day)


@pytest.fixture
def frame(spark):
    return lambda rows: workspace.materialize(
        spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(2)
    )


@pytest.fixture
def database(spark, tmp_path) -> str:
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/a warehouse'")
    return name


@pytest.mark.parametrize("data_dir", ["odd", "dirty"], indirect=True)
def test_star_schema_round_trips_history(spark, data_dir):
    history = to_sorted_tuples(read_history(spark, data_dir))
    facts = build_star_schema(spark, data_dir).toArrow().to_pylist()
    records = [tuple(fact[name] for name in HISTORY_COLUMNS) for fact in facts]
    assert len(set(records)) == len(facts)
    assert {
        record: fact["row_count"] for record, fact in zip(records, facts)
    } == Counter(history)
    for name, natural_key_slice in {
        "market": slice(0, 1),
        "credit": slice(4, 5),
        "track": slice(1, 5),
    }.items():
        key_pairs = {
            (fact[f"{name}_key"], record[natural_key_slice])
            for record, fact in zip(records, facts)
        }
        assert (
            len(key_pairs)
            == len(dict(key_pairs).keys() - {None})
            == len(set(dict(key_pairs).values()))
        )
    first_load_dates = {
        record[1:5]: record[5]
        for record in sorted(history, key=lambda record: record[5], reverse=True)
    }
    assert all(
        fact["track_first_load"] == first_load_dates[record[1:5]]
        for record, fact in zip(records, facts)
    )


def test_batch_replay_is_idempotent_and_preserves_surrogate_keys(
    spark, frame, tmp_path, monkeypatch
):
    star_schema = StarSchema(str(tmp_path))
    original_write = BatchLog.write
    batches = [
        frame([row("DK", 1, 8), row(None, 1, 8, None)]),
        frame([row(None, 1, 15), row("NO", 1, 15, "Two")] * 2),
    ]

    def crash_before_fact_write(log: BatchLog, *args) -> None:
        if log == star_schema.facts:
            raise SimulatedCrash
        original_write(log, *args)

    star_schema.add(batches[0], 0)
    initial_facts = to_sorted_tuples(star_schema.read(spark))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchLog, "write", crash_before_fact_write)
        star_schema.add(batches[1], 1)
    for batch_id in (1, 0, 1):
        star_schema.add(batches[batch_id], batch_id)
    facts = to_sorted_tuples(star_schema.read(spark))
    assert set(initial_facts) < set(facts) and sorted(fact[-1] for fact in facts) == [
        1,
        1,
        2,
        2,
    ]
    assert [star_schema.dimension(name).read(spark).count() for name in DIMENSIONS] == [
        3,
        1,
        3,
    ]


def create_track_documents(spark, doc_id: int, first_track_id: int, n_tracks: int):
    document = doc_id, datetime(2024, 7, 1), "DK", [{"tracks": [{}]}]
    documents = spark.createDataFrame([document], TABLE_SCHEMAS["market_documents"])
    album = col("data")[0]
    track_ids = sequence(lit(first_track_id), lit(first_track_id + n_tracks - 1)).cast(
        "ARRAY<STRING>"
    )
    track = album["tracks"][0].withField("name", lit(f"From {doc_id}"))
    tracks = transform(track_ids, lambda track_id: track.withField("id", track_id))
    return documents.withColumn("data", array(album.withField("tracks", tracks)))


def test_merging_small_batch_does_not_scan_large_catalog(spark, tmp_path):
    catalog = TrackCatalog(str(tmp_path), least_compacted_bytes=0)
    catalog.merge(create_track_documents(spark, 0, 0, 50_000), 0)
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    # Intentionally corrupt the Parquet files so that any scan of the catalog fails.
    for path, content in original_files.items():
        path.write_bytes(bytes(len(content)))
    for _ in range(2):
        catalog.merge(create_track_documents(spark, 1, 49_500, 1000), 1)
    for path, content in original_files.items():
        path.write_bytes(content)
    counts = catalog.read(spark).groupBy("track_name", "sighting_count").count()
    assert to_sorted_tuples(counts) == [
        ("From 0", 1, 49_500),
        ("From 1", 1, 500),
        ("From 1", 2, 500),
    ]


def test_catalog_is_compacted_when_change_log_exceeds_snapshot_size(spark, tmp_path):
    catalog = TrackCatalog(str(tmp_path), least_compacted_bytes=0)
    batch_sizes = [2000, 10, 4000, 10]
    for batch_id in (0, 1, 2, 1, 3, 0):
        catalog.merge(
            create_track_documents(spark, batch_id, 0, batch_sizes[batch_id]), batch_id
        )
    assert (catalog.snapshots.batch_ids(spark), catalog.changes.batch_ids(spark)) == (
        [2],
        [3],
    )
    assert to_sorted_tuples(catalog.read(spark).groupBy("sighting_count").count()) == [
        (1, 2000),
        (2, 1990),
        (4, 10),
    ]
