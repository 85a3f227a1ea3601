"""Tests for the streaming file loads. All input files are synthetic, and most are deliberately malformed."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import substring_index
from spinledger.streaming.file_load import (
    load_and_repair_new_files,
    load_new_files,
    get_quarantine_table,
)
from tests.comparison import to_sorted_tuples
from tests.test_streaming import delete_last_commit

DAY = date(2024, 9, 2)
VALID_JSON = (
    '{"market": "DK", "data": [{"tracks": [{"name": "Sound", "duration_ms": 5}]}]}'
)
TRUNCATED_JSON = (
    '{"data": [{"tracks": [{"name": "Whole"}]}, {"tracks": [{"name": "Lost"}]'
)
MISTYPED_JSON = '{"market": "SE", "data": [{"tracks": [{"name": "Odd", "duration_ms": "7", "artists": {"name": "Ada"}}]}]}'
MISSING_MARKET_JSON = '{"data": [{"tracks": [{"name": "Stray"}, null]}]}'


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes input files, processes all available data and returns the history rows."""

    def write_and_process(
        files: dict[str, str], job=load_and_repair_new_files
    ) -> list[tuple]:
        input_dir = tmp_path / "the inbox"
        input_dir.mkdir(exist_ok=True)
        for name, text in files.items():
            path = input_dir / f"written_on={DAY}" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
        return to_sorted_tuples(
            job(
                spark,
                str(input_dir),
                str(tmp_path / "history"),
                str(tmp_path / "state"),
            ).drop("release_date")
        )

    return write_and_process


@pytest.fixture
def quarantined(spark, tmp_path):
    columns = (
        substring_index("file", "/", -1),
        "doc_pos",
        "verdict",
        "outcome",
        "row_count",
        "text",
    )
    return lambda: to_sorted_tuples(
        get_quarantine_table(str(tmp_path / "state")).read(spark).select(*columns)
    )


def test_malformed_documents_are_repaired_and_quarantined_exactly_once(
    deliver, quarantined, tmp_path
):
    first_batch_rows = [
        (1, "DK", "Sound", 5, "", DAY),
        (2, "NO", "Whole", None, "", DAY),
    ]
    files = {
        "1-new_releases_DK.json": VALID_JSON,
        "2-new_releases_NO.json": TRUNCATED_JSON,
        "3-new_releases_FI.json": " ",
    }
    assert (
        deliver(files | {"4-new_releases_IS.json.tmp": TRUNCATED_JSON})
        == first_batch_rows
    )

    jsonl_text = "\n".join([MISTYPED_JSON, VALID_JSON, "<html>"])
    expected = first_batch_rows + [
        (5, "SE", "Odd", 7, "Ada", DAY),
        (5, "DK", "Sound", 5, "", DAY),
        (6, "DK", "Sound", 5, "", DAY),
    ]
    expected += [(6, None, name, None, "", DAY) for name in ("Stray", None)]
    assert deliver(
        {
            "5-export.jsonl": jsonl_text,
            "6-merged.json": f"{VALID_JSON}\n{MISSING_MARKET_JSON}\n{{",
        }
    ) == to_sorted_tuples(expected)
    delete_last_commit(tmp_path / "state")
    assert deliver({}) == to_sorted_tuples(expected)
    assert quarantined() == to_sorted_tuples(
        [
            ("2-new_releases_NO.json", 0, "corrupt", "salvaged", 1, TRUNCATED_JSON),
            ("5-export.jsonl", 0, "mistyped", "salvaged", 1, MISTYPED_JSON),
            ("5-export.jsonl", 0, "corrupt", "unreadable", 0, "<html>"),
            ("6-merged.json", 1, "no_market", "salvaged", 2, MISSING_MARKET_JSON),
            ("6-merged.json", 2, "corrupt", "no_tracks", 0, "{"),
        ]
    )


def test_valid_or_empty_input_leaves_quarantine_empty(deliver, quarantined):
    assert deliver({}) == []
    assert (
        deliver({"1-a.json": VALID_JSON}) == [(1, "DK", "Sound", 5, "", DAY)]
        and quarantined() == []
    )


def test_load_without_repair_skips_file_copies_and_warns_on_malformed_json(
    deliver, caplog
):
    files = {
        "1-a.json": VALID_JSON,
        "old/2-a.json": VALID_JSON,
        "41/documents/wave=0/3-a.jsonl": VALID_JSON,
        "4-cut.json": TRUNCATED_JSON,
    }
    assert deliver(files, load_new_files) == [
        (file_id, "DK", "Sound", 5, "", DAY) for file_id in (1, 3)
    ]
    assert "4-cut.json" in caplog.text
