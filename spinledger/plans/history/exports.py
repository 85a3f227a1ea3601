"""History and archive exports for downstream systems: a change feed and size-bounded JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from spinledger.functions.arrays import split_into_chunks, integer_divide
from spinledger.functions.json_text import (
    collect_json_array,
    to_json_line,
    prepend_json_field,
)
from spinledger.operators.gathering import ROWS_PER_TASK
from spinledger.operators.joins import join_on
from spinledger.operators.ordered import with_position
from spinledger.plans.history.terms import (
    SNAPSHOT,
    TRACK,
    repartition_by_track,
    filter_listed_tracks,
    build_load_calendar,
    total_duration,
)
from spinledger.session import use_high_compression
from spinledger.sources.landing import write_document_lines
from spinledger.sources.tables import resolve_output_folder, read_history, read_table
from spinledger.workspace import materialize

TRACKS_PER_DOCUMENT = 200
ALBUMS_PER_DOCUMENT = 10
# Maximum snapshot size, in rows, to sort in a single task.
MOST_SNAPSHOT_ROWS = 1_000_000


def build_change_feed(history: DataFrame) -> DataFrame:
    """Return the tracks 'added' to or 'removed' from each market between consecutive loads."""
    calendar = build_load_calendar(history)
    # The collected set is bounded: at most one element per load.
    track_loads = (
        repartition_by_track(filter_listed_tracks(history), "market", "load_date")
        .join(calendar, "load_date")
        .groupBy("market", *TRACK)
        .agg(collect_set("load_no").alias("held"))
        .withColumn("held_before", transform("held", lambda load_no: load_no + 1))
    )
    changed_loads = concat(
        array_except("held", "held_before"), array_except("held_before", "held")
    )
    change_type = when(array_contains("held", col("load_no")), "added").otherwise(
        "removed"
    )
    return (
        track_loads.withColumn("load_no", explode(changed_loads))
        .join(calendar.filter(col("previous_load_date").isNotNull()), "load_no")
        .select(
            "load_date",
            "market",
            *TRACK,
            "previous_load_date",
            change_type.alias("change_type"),
        )
    )


def load_to_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for the full history."""
    return build_change_feed(read_history(spark, data_dir))


def nest_history(
    history: DataFrame, tracks_per_document: int = TRACKS_PER_DOCUMENT
) -> DataFrame:
    """Nest each snapshot into numbered, size-bounded JSON documents. Loading them reproduces the original rows.

    Rows are sorted by release date, name, duration and artists, then split into chunks. A snapshot that fits in
    one task is shuffled once and nested in that task. A larger one needs a distributed sort and another shuffle
    by chunk.
    """
    sort_columns = ["release_date", "track_name", "duration_ms", "artists"]
    row_count = col("count")
    is_small = row_count <= MOST_SNAPSHOT_ROWS
    # The unpartitioned window is safe: it has only one row per load and market.
    row_offset = (
        F.sum(when(is_small, row_count)).over(Window.orderBy(*SNAPSHOT)) - row_count
    )
    task_id = when(is_small, integer_divide(row_offset, ROWS_PER_TASK)).cast("int")
    snapshots = materialize(
        history.groupBy(*SNAPSHOT).count().withColumn("task", task_id)
    )
    max_task_id, large_row_count = snapshots.agg(
        F.max("task"), F.sum(when(~is_small, row_count))
    ).first()

    def get_snapshot_rows(condition: Column) -> DataFrame:
        return join_on(
            history, broadcast(snapshots.filter(condition).drop("count")), SNAPSHOT
        )

    parallelism = history.sparkSession.sparkContext.defaultParallelism
    small_df = get_snapshot_rows(is_small)
    small_df = (
        small_df.repartitionById(max_task_id + 1, "task")
        if (max_task_id or 0) >= parallelism
        else small_df
    )
    position = (
        row_number().over(Window.partitionBy("task", *SNAPSHOT).orderBy(*sort_columns))
        - 1
    )
    documents = _nest_chunks(
        _add_chunk_number(
            small_df.withColumn("position", position), tracks_per_document
        )
    )
    if not large_row_count:
        return documents
    large_df = _add_chunk_number(
        with_position(get_snapshot_rows(~is_small), SNAPSHOT, sort_columns, "position"),
        tracks_per_document,
    )
    num_partitions = max(parallelism, large_row_count // ROWS_PER_TASK)
    return documents.unionByName(
        _nest_chunks(large_df.repartition(num_partitions, *SNAPSHOT, "chunk_no"))
    )


def _add_chunk_number(placed: DataFrame, size: int) -> DataFrame:
    return placed.withColumn(
        "chunk_no", (integer_divide(col("position"), size) + 1).cast("int")
    )


def _nest_chunks(df: DataFrame) -> DataFrame:
    """Build one document per chunk. Including `task` in the grouping keys lets Spark reuse the existing partitioning."""
    chunk_keys = ["task", *SNAPSHOT, "chunk_no"]
    artists = array(struct(col("artists").alias("name")))
    track = struct(
        col("track_name").alias("name"), "duration_ms", artists.alias("artists")
    )
    releases = df.groupBy(*chunk_keys, "release_date").agg(
        collect_json_array("position", to_json_line(track)).alias("tracks"),
        count("*").alias("track_count"),
        F.sum("duration_ms").alias("duration_ms"),
    )
    release_json = prepend_json_field(
        to_json_line(struct("release_date")), "tracks", col("tracks")
    )
    documents = releases.groupBy(*chunk_keys).agg(
        count("*").cast("int").alias("release_count"),
        F.sum("track_count").cast("int").alias("track_count"),
        total_duration(),
        prepend_json_field(
            to_json_line(struct("market")),
            "data",
            collect_json_array("release_date", release_json),
        ).alias("document"),
    )
    return documents.drop("task")


def nest_history_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the history as JSON Lines partitioned by load date, and return the documents with their metrics."""
    with use_high_compression(spark):
        documents = materialize(nest_history(read_history(spark, data_dir)))
    write_document_lines(
        documents,
        resolve_output_folder(spark, output, "history-documents"),
        "load_date",
        documents.count(),
    )
    return documents


def split_documents(
    documents: DataFrame, albums_per_document: int = ALBUMS_PER_DOCUMENT
) -> DataFrame:
    """Split each archived document into JSON chunks of up to `albums_per_document` albums, preserving all fields and nulls.

    An empty document yields one empty chunk so that its market isn't lost. No shuffle is required.
    """
    chunks = when(array_size("data") == 0, array("data")).otherwise(
        split_into_chunks("data", albums_per_document)
    )
    return (
        documents.select("doc_id", "market", chunks.alias("pieces"))
        .withColumn("chunk_total", array_size("pieces"))
        .select(
            "doc_id", "market", "chunk_total", posexplode("pieces").alias("at", "data")
        )
        .select(
            "doc_id",
            (col("at") + 1).alias("chunk_no"),
            "chunk_total",
            "market",
            col("data.id").alias("album_ids"),
            to_json_line(struct("data", "market")).alias("document"),
        )
    )


def export_bounded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as size-bounded JSON Lines documents, and return them with their source metadata."""
    documents = materialize(
        split_documents(read_table(spark, data_dir, "market_documents"))
    )
    documents.select("document").write.text(
        resolve_output_folder(spark, output, "bounded-documents")
    )
    return documents
