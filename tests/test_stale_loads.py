"""Tests that stale load detection is exact while comparing only candidate snapshots. All rows are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from spinledger.plans.history import quality
from tests.comparison import to_sorted_tuples

ROWS_SCHEMA = "market STRING, load_date DATE, release_date STRING, track_name STRING, duration_ms INT, artists STRING"


def day(day_of_month: int | None) -> date | None:
    return day_of_month and date(2024, 1, day_of_month)


def loads(spark, *snapshots: tuple):
    """Create a history DataFrame from (market, day of month, track names) snapshots."""
    rows = [
        (market, day(day_of_month), None, name, None, "")
        for market, day_of_month, names in snapshots
        for name in names
    ]
    return spark.createDataFrame(rows, ROWS_SCHEMA)


def test_only_candidate_snapshots_are_compared_row_by_row(spark):
    history_df = loads(
        spark,
        *(
            ("DK", day_of_month, names)
            for day_of_month, names in enumerate(["ab", "cd", "dcc", "ef", "gh"], 1)
        ),
    )
    assert to_sorted_tuples(quality.find_stale_candidates(history_df)) == [
        (day(2), "DK", False),
        (day(3), "DK", True),
    ]
    stale_df = quality.find_stale_loads(history_df)
    assert "LeftSemi" in stale_df._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_tuples(stale_df) == [("DK", day(3), day(2), 1, 2)]


def test_pruned_snapshot_still_resets_stale_streak(spark):
    history_df = loads(
        spark,
        *(
            ("DK", day_of_month, names)
            for day_of_month, names in enumerate("aabaaa", 1)
        ),
    )
    stale_and_original_days = [(2, 1), (5, 4), (6, 4)]
    assert to_sorted_tuples(quality.find_stale_loads(history_df)) == [
        ("DK", day(n), day(m), n - m, 1) for n, m in stale_and_original_days
    ]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_detection_handles_nulls_duplicates_and_hash_collisions(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(quality.F, "xxhash64", lambda *columns: quality.F.lit(0))
    history_df = loads(
        spark,
        *((None, day_of_month, "a") for day_of_month in (1, 2)),
        *(("DK", day_of_month, [None, ""] * day_of_month) for day_of_month in (1, 8)),
        *(
            ("NO", day_of_month, names)
            for day_of_month, names in ((1, "ab"), (2, "ac"), (3, "a"))
        ),
        *(
            ("SE", day_of_month, names)
            for day_of_month, names in ((None, "aab"), (1, "c"))
        ),
    )
    assert to_sorted_tuples(quality.find_stale_loads(history_df)) == to_sorted_tuples(
        [("DK", day(8), day(1), 7, 2), ("SE", None, None, None, 2)]
    )
    assert quality.find_stale_loads(history_df.limit(0)).isEmpty()
