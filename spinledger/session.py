"""SparkSession setup and configuration tuned for this project's jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

FILE_OPEN_COST = "256k"
MAX_OPEN_OUTPUT_FILES = 32

SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A row can hold a whole JSON document, so the default batch of 4,096 rows can use a gigabyte of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # The tables compress 20-40x, so even a small file or shuffle is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": FILE_OPEN_COST,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": FILE_OPEN_COST,
}

# Use RocksDB on a cluster: streaming state is retained for as long as late rows can arrive, and outgrows the heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Reference counts, across all threads, for each setting that `default_settings` has applied to a session.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SETTING_REF_COUNTS_LOCK = Lock()


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is given and otherwise on the submitted cluster."""
    builder = SparkSession.builder.appName("spinledger").config(map=SETTINGS)
    if local_cores is None:
        builder = builder.config(map=CLUSTER_SETTINGS)
    else:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=dict(overrides or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, wanted: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the `wanted` settings, without overriding any that are already set on the session."""
    with _SETTING_REF_COUNTS_LOCK:
        acquired_keys = [
            key
            for key in wanted
            if _SETTING_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _SETTING_REF_COUNTS[spark, key]:
                spark.conf.set(key, wanted[key])
            _SETTING_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _SETTING_REF_COUNTS_LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so short jobs can use idle cores, and return their results in order.

    Their Spark jobs inherit the caller's job group and scheduler pool. An exception is raised only after all steps
    have finished, so that none is still writing when the caller retries.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for directories with many small files.

    By default Spark launches one task per path to list a stream's new files and one task per 32 files to
    read them, and each read task writes its own output file.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": FILE_OPEN_COST,
    }
    return default_settings(spark, settings)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow each task to write to multiple partition directories concurrently.

    By default a task first sorts all its rows by partition, spilling to disk if needed. With this setting it sorts
    only the rows that remain once it has `MAX_OPEN_OUTPUT_FILES` files open.
    """
    return default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_OUTPUT_FILES}
    )


def use_high_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with zstd, which compresses JSON and other long strings much better."""
    return default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"})
