"""Tests for landing market documents from the listing and track response streams. Hand-written responses are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from spinledger.schemas import TABLE_SCHEMAS
from spinledger.sources.landing import publish_documents
from spinledger.sources.tables import read_logs
from spinledger.streaming.market_landing import land_finished_markets
from tests.comparison import to_sorted_tuples
from tests.test_ingestion import expected_documents
from tests.test_streaming import at, attempt

RESPONSE_TABLES = ("listing_responses", "track_responses")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends to the logs, processes all available data and returns rows with parsed documents."""

    def append_and_process(*logs: list[dict]) -> list[tuple]:
        for name, rows in zip(RESPONSE_TABLES, logs):
            (tmp_path / name).mkdir(exist_ok=True)
            table = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
            )
            pq.write_table(table, tmp_path / name / f"{uuid.uuid4().hex}.parquet")
        listings_df = land_finished_markets(
            spark,
            *(str(tmp_path / name) for name in (*RESPONSE_TABLES, "landing", "state")),
        )
        return sorted(
            (*row[:-1], row.document and json.loads(row.document))
            for row in listings_df.collect()
        )

    return append_and_process


@pytest.mark.parametrize("data_dir", ["odd", "dirty"], indirect=True)
def test_out_of_order_rows_match_python_reference(spark, deliver, data_dir, tmp_path):
    listings, attempts = logs = [
        log.toArrow().to_pylist() for log in read_logs(spark, data_dir)
    ]
    for log in logs:
        random.Random(8).shuffle(log)
    for batch_index in range(2):
        rows = deliver(*(log[batch_index::2] for log in logs))

    documents = expected_documents(spark, data_dir)
    final_attempts = [
        row
        for row in attempts
        if row["attempt"] == 2 or (row["attempt"] == 1 and row["status"] != 429)
    ]
    completed_keys = {
        (row["run_id"], row["market"], row["album_pos"]) for row in final_attempts
    }
    pending_counts = {
        key: sum(
            (*key, album_pos) not in completed_keys
            for album_pos in range(len(documents[key]["data"]))
        )
        for key in documents
    }
    sorted_listings = sorted(
        listings, key=lambda row: (row["requested_at"], row["run_id"])
    )
    current_runs = {
        row["market"]: row["run_id"]
        for row in sorted_listings
        if pending_counts.get((row["run_id"], row["market"])) == 0
    }

    def build_expected_row(run_id: int, market: str) -> tuple:
        document = documents[run_id, market]
        is_current = current_runs.get(market) == run_id
        pending_count = pending_counts[run_id, market]
        track_count = sum(
            len(album["tracks"])
            for album in document["data"]
            if isinstance(album["tracks"], list)
        )
        return (
            run_id,
            market,
            pending_count,
            is_current,
            None if pending_count else track_count,
            document if is_current else None,
        )

    assert (
        rows == [build_expected_row(*key) for key in sorted(documents)]
        and current_runs
        and any(pending_counts.values())
    )
    file_names = {unquote(path.name) for path in (tmp_path / "landing").glob("[!_.]*")}
    assert file_names == {f"new_releases_{market}.json" for market in current_runs}


def test_empty_logs_produce_no_rows(deliver):
    assert deliver([], []) == []


def test_failed_task_preserves_existing_files(spark, tmp_path):
    markets_df = spark.range(0, 6, numPartitions=1).select(
        "id", col("id").cast("string").alias("market")
    )
    publish_documents(markets_df.withColumn("document", lit("old")), str(tmp_path))
    with pytest.raises(Exception, match="bytes-like object|NoneType"):
        publish_documents(
            markets_df.withColumn("document", when(col("id") < 5, "new")), str(tmp_path)
        )
    assert (
        to_sorted_tuples(
            [path.read_text()]
            for path in tmp_path.iterdir()
            if "REPLACED" not in path.name
        )
        == [("old",)] * 6
    )
