"""Tests for steps that share a SparkSession across threads."""

from __future__ import annotations

import time
from threading import Barrier

import pytest

from spinledger.session import default_settings, run_concurrently
from spinledger.workspace import move_files

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_steps_run_concurrently_in_callers_scheduler_pool(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(num_rows: int) -> tuple:
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty(
            "spark.scheduler.pool"
        )

    sc.setLocalProperty("spark.scheduler.pool", "weekly")
    try:
        assert run_concurrently(spark, lambda: run_step(3), lambda: run_step(5)) == [
            (3, "weekly"),
            (5, "weekly"),
        ]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_error_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))
        )
    assert completed


def test_setting_stays_active_until_last_context_exits(spark):
    first_context = default_settings(spark, {CONFIG_KEY: 7})
    second_context = default_settings(spark, {CONFIG_KEY: 9})
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_moves_many_files_and_raises_on_missing_source(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"file-{i}").write_text(str(i))
    move_files(
        spark, {f"{tmp_path}/file-{i}": f"{tmp_path}/{i % 7}/{i}" for i in range(100)}
    )
    assert all(
        (tmp_path / str(i % 7) / str(i)).read_text() == str(i) for i in range(100)
    )
    assert not list(tmp_path.glob("file-*"))
    with pytest.raises(Exception, match="file-0"):
        move_files(spark, {f"{tmp_path}/file-0": f"{tmp_path}/again"})
