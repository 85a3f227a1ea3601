from __future__ import annotations

import io
import json
import urllib.request
from datetime import date
from pathlib import Path

import pytest

from spinledger import cli
from spinledger.jobs import JOBS
from spinledger.plans.dashboard.overview import search_tracks
from tests.comparison import to_sorted_tuples

DOCUMENT = {
    "market": "DK",
    "data": [{"release_date": "2024", "tracks": [{"name": "One", "duration_ms": 7}]}],
}
EXPECTED_FACT = ("DK", "2024", "One", 7, "", date(2024, 1, 8))


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_is_listed_and_documented(run, capsys):
    run("list")
    stdout = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert all(f"  {name}: " in stdout and f"`{name}`" in readme for name in JOBS)
    assert all(f"`{name}`" in readme for name in cli.STREAMS)


def test_loads_bundle_into_catalog_and_archives_old_partition(
    spark, run, tmp_path, capsys
):
    # The last document is intentionally truncated.
    (tmp_path / "export.json").write_text(
        f"{json.dumps(DOCUMENT, indent=2)}\n{json.dumps(DOCUMENT)[:-1]}"
    )
    for load_date in ("2024-01-08", "2024-01-15"):
        run(
            "load",
            tmp_path,
            "exported",
            "--in-catalog",
            "--load-date",
            load_date,
            "--quarantine",
            tmp_path / "broken",
        )
    run("retire", "exported", "exported_cold", "--kept-days", 0)
    assert (
        to_sorted_tuples(spark.table("exported_cold")) == [EXPECTED_FACT]
        and spark.table("exported").count() == 1
    )
    assert spark.read.parquet(str(tmp_path / "broken")).count() == 2
    assert "exported/load_date=2024-01-08" in capsys.readouterr().out
