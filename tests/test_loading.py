from __future__ import annotations

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from spinledger.plans.history import upkeep
from spinledger.plans.loading.landing_area import LandingArea
from spinledger.sources.landing import publish_documents
from spinledger.sources.tables import read_table
from spinledger.streaming.file_load import load_new_files
from tests.comparison import to_sorted_tuples

MONDAY = date(2024, 1, 8)


def track(name, duration_ms, *artists):
    return {
        "name": name,
        "duration_ms": duration_ms,
        "artists": [{"name": artist} for artist in artists],
    }


DOCUMENTS = {
    "DK": [
        {
            "release_date": "2024-01-05",
            "extra": [1],
            "tracks": [track("Solo", 180, "Ada"), track("Duet", 200, "Søren", "Ada")],
        },
        {"release_date": "2024", "tracks": []},
        {
            "release_date": "2024-01",
            "tracks": [
                track("Empty", 1),
                {"name": "Bare"},
                track("Gap", 2, "Bo, Jr.", None, "Cy"),
                None,
            ],
        },
        {"release_date": "2024-01-06", "tracks": None},
    ],
    "NO": [{"release_date": "2023", "tracks": [track("Twin", 5, "Di")] * 2}],
    "SE": [],
}
EXPECTED_FACTS = [
    ("DK", "2024-01-05", "Solo", 180, "Ada"),
    ("DK", "2024-01-05", "Duet", 200, "Søren, Ada"),
    ("DK", "2024-01", "Empty", 1, ""),
    ("DK", "2024-01", "Bare", None, ""),
    ("DK", "2024-01", "Gap", 2, "Bo, Jr., Cy"),
    ("DK", "2024-01", None, None, ""),
    ("NO", "2023", "Twin", 5, "Di"),
    ("NO", "2023", "Twin", 5, "Di"),
]


def get_expected_facts(load_date: date) -> list[tuple]:
    return [(*fact, load_date) for fact in EXPECTED_FACTS]


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for market, albums in DOCUMENTS.items():
        (landing_dir / f"new_releases_{market}.json").write_text(
            json.dumps({"data": albums, "market": market}, indent=4)
        )
    return landing_dir


def test_replace_is_idempotent_but_append_is_not(spark, odd_dir, tmp_path):
    first_run, second_run = (
        to_sorted_tuples(
            upkeep.replace_load_dates(spark, odd_dir, str(tmp_path / "replaced"))
        )
        for _ in range(2)
    )
    assert first_run == second_run

    first_run, second_run = (
        upkeep.backfill_history_append(
            spark, odd_dir, str(tmp_path / "grown")
        ).collect()
        for _ in range(2)
    )
    assert any(row.rows_added for row in first_run)
    assert to_sorted_tuples(row[:4] for row in second_run) == to_sorted_tuples(
        (*row[:2], row.row_count + row.rows_added, row.rows_added) for row in first_run
    )


def test_landing_area_keeps_latest_document_per_market_regardless_of_batch_order(
    spark, odd_dir, odd_rows, tmp_path
):
    documents_df = read_table(spark, odd_dir, "market_documents")
    landing_area = LandingArea(str(tmp_path))
    for batch_id in (2, 0, 1, 2, 0):
        landing_area.deliver(
            documents_df.filter(documents_df.doc_id % 3 == batch_id), batch_id
        )

    expected = {}
    sorted_documents = sorted(
        documents_df.toArrow().to_pylist(),
        key=lambda row: (row["fetched_at"], row["doc_id"]),
    )
    for row in sorted_documents:
        if row["market"] is not None and row["data"] is not None:
            superseded_count = (
                expected[row["market"]][2] + 1 if row["market"] in expected else 0
            )
            expected[row["market"]] = (
                row["doc_id"],
                len(row["data"]),
                superseded_count,
                {"data": row["data"], "market": row["market"]},
            )
    contents = landing_area.contents(spark).collect()
    assert len(contents) == len(expected)
    assert {
        row.market: (*row[1:4], json.loads(row.document)) for row in contents
    } == expected


def test_incremental_load_rejects_files_overwritten_in_place(spark, tmp_path):
    documents_df = spark.createDataFrame(
        [("D/K%", "{}")], "market STRING, document STRING"
    )
    publish_documents(documents_df, str(tmp_path / "landing"))
    assert [path.name for path in (tmp_path / "landing").glob("*.json")] == [
        "new_releases_D%2FK%25.json"
    ]
    for input_dir in (tmp_path / "landing", tmp_path):
        with pytest.raises(ValueError, match="replaced in place"):
            load_new_files(
                spark,
                str(input_dir),
                str(tmp_path / "history"),
                str(tmp_path / "state"),
            )
