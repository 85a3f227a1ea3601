"""Helpers for reading a folder as a file stream and running a query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from spinledger.session import tune_for_small_files

# A backlog is processed in micro-batches of this size, which also limits how much one skewed key can send to a task.
MAX_BYTES_PER_BATCH = 16 * 2**30
# By default the file source silently skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader that picks up new files regardless of their age."""
    return spark.readStream.schema(schema).options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, state_dir: str
) -> StreamingQuery:
    """Process all available data and return the terminated query. Raises if the query fails."""
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{state_dir}/progress"
    ).trigger(availableNow=True)
    with tune_for_small_files(spark):
        query = checkpointed_writer.start()
        query.awaitTermination()
    return query


def apply_changes(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
) -> None:
    """Pass each micro-batch's new or updated rows to `process_batch`, which must be idempotent to allow replays."""
    run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        state_dir,
    )
