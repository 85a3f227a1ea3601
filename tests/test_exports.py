from __future__ import annotations

import json
from collections import defaultdict
from datetime import date
from itertools import groupby

import pytest

from spinledger.plans.history import exports
from spinledger.sources.tables import read_history, read_table


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_history_documents_match_brute_force(spark, data_dir):
    snapshots = defaultdict(list)
    for market, *record, load_date in read_history(spark, data_dir).collect():
        snapshots[load_date, market].append(record)
    expected = {}
    for (load_date, market), records in snapshots.items():
        records.sort(key=nulls_first)
        for start in range(0, len(records), 200):
            chunk = records[start : start + 200]
            data = [
                {
                    "release_date": release_date,
                    "tracks": [
                        {
                            "name": name,
                            "duration_ms": duration_ms,
                            "artists": [{"name": artists}],
                        }
                        for _, name, duration_ms, artists in tracks
                    ],
                }
                for release_date, tracks in groupby(chunk, key=lambda record: record[0])
            ]
            metrics = (len(data), len(chunk), sum(record[2] or 0 for record in chunk))
            expected[load_date, market, start // 200 + 1] = (
                *metrics,
                {"data": data, "market": market},
            )

    rows = exports.nest_history_documents(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: (*row[3:6], json.loads(row.document)) for row in rows} == expected
