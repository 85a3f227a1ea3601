"""Incremental load jobs that ingest each file of an append-only folder exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)

from spinledger.functions.dates import to_utc_date
from spinledger.plans.loading.facts import flatten_tracks, unread_texts, warn_of_unread
from spinledger.plans.loading.salvage import repair_documents, repair_metrics
from spinledger.sources.batch_tables import BatchLog
from spinledger.sources.history import HistoryTable
from spinledger.sources.landing import (
    TEXT_SCHEMA,
    is_in_folder,
    has_landing_area,
    parse_documents,
    parse_fragments,
    scan_both_layouts,
)
from spinledger.streaming.runner import create_stream_reader, run_available_now
from spinledger.workspace import drop_working_tables, materialize

_LINEAGE_COLUMNS = ["file_id", "load_date"]
_QUARANTINE_SCHEMA = (
    "file STRING, doc_pos INT, file_id BIGINT, load_date DATE, verdict STRING, outcome STRING, "
    "album_count INT, row_count BIGINT, text STRING"
)


def load_new_files(
    spark: SparkSession, inbox: str, target: str | HistoryTable, state_dir: str
) -> DataFrame:
    """Append the tracks from new document files to the history table `target`, and return the table.

    Files are tracked by path, so each version needs a unique name, such as `<file_id>-<name>.json`. A landing
    area is rejected because its files are overwritten in place. The load date comes from an enclosing
    `written_on=<day>` folder, falling back to the file's UTC modification date. Batch loads can append to the
    same table before and after this job. If `target` is a path, the table also stores each row's `file_id`.

    As in the batch load, only files that belong to `inbox` are read, and corrupt records are logged.
    """
    history = _as_history_table(target)
    documents_df = parse_documents(_read_text_stream(spark, inbox)).observe(
        "unread", *unread_texts()
    )

    def append_batch(facts_df: DataFrame, batch_id: int) -> None:
        history.append_once(facts_df, _batch_name(spark, batch_id))

    query = run_available_now(
        spark,
        flatten_tracks(documents_df, *_LINEAGE_COLUMNS).writeStream.foreachBatch(
            append_batch
        ),
        state_dir,
    )
    for progress in query.recentProgress:
        for metrics in progress.observedMetrics.values():
            warn_of_unread(**metrics.asDict())
    return history.read_if_any(spark)


def load_and_repair_new_files(
    spark: SparkSession, inbox: str, target: str | HistoryTable, state_dir: str
) -> DataFrame:
    """Load new files, repairing invalid documents and quarantining their raw text.

    Valid documents produce the same rows as `load_new_files`. Those marked 'corrupt', 'mistyped' or 'no_market'
    produce the rows that the repair recovers instead, so no later job has to find and replace badly loaded rows.
    Each file is read once, a bad file never fails the stream, and a restart adds no duplicates to either table.
    """
    history = _as_history_table(target)
    is_valid = col("verdict") == "ok"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(batch_df)
        invalid_df = validated_df.filter(~is_valid).withColumns(
            {"file_name": _original_file_name(), "file_text": col("text")}
        )
        repaired_df = materialize(
            repair_documents(
                invalid_df, "file", "doc_pos", *_LINEAGE_COLUMNS, "verdict", "text"
            )
        )
        get_quarantine_table(state_dir).write(
            repaired_df.select("*", *repair_metrics()), batch_id
        )

        valid_df = validated_df.filter(is_valid).select(*_LINEAGE_COLUMNS, "document.*")
        documents_df = valid_df.unionByName(repaired_df.select(*valid_df.columns))
        history.append_once(
            flatten_tracks(documents_df, *_LINEAGE_COLUMNS),
            _batch_name(spark, batch_id),
        )
        drop_working_tables(validated_df, repaired_df)

    run_available_now(
        spark,
        _validate_documents(_read_text_stream(spark, inbox)).writeStream.foreachBatch(
            process_batch
        ),
        state_dir,
    )
    return history.read_if_any(spark)


def get_quarantine_table(state_dir: str) -> BatchLog:
    """Return the documents quarantined by `load_and_repair_new_files`: source, reason, repair result and raw `text`."""
    return BatchLog(f"{state_dir}/quarantine", _QUARANTINE_SCHEMA)


def _read_text_stream(spark: SparkSession, inbox: str) -> DataFrame:
    if has_landing_area(spark, inbox):
        raise ValueError(
            f"The documents in {inbox} are replaced in place, so only the batch load can follow them."
        )
    partition_date = regexp_extract("file", r"/written_on=([0-9-]+)/", 1).try_cast(
        "date"
    )
    lineage_exprs = {
        "file_id": regexp_extract("file", r"/(-?[0-9]+)-[^/]*\z", 1).try_cast("long"),
        "load_date": coalesce(partition_date, to_utc_date("modified_at")),
    }
    files_df, lines_df = scan_both_layouts(
        lambda: create_stream_reader(spark, TEXT_SCHEMA), inbox
    )
    return (
        files_df.unionByName(lines_df)
        .filter(is_in_folder(spark, inbox, "file"))
        .withColumns(lineage_exprs)
    )


def _validate_documents(text_df: DataFrame) -> DataFrame:
    """Assign each fragment a `verdict`, keeping the parsed `document` if it is 'ok' and the raw `text` otherwise."""
    verdict = (
        when(col("document").isNull(), "corrupt")
        .when(col("mistyped"), "mistyped")
        .when(col("document.market").isNull(), "no_market")
        .otherwise("ok")
    )
    return parse_fragments(text_df).select(
        "file",
        "doc_pos",
        *_LINEAGE_COLUMNS,
        verdict.alias("verdict"),
        when(verdict == "ok", col("document")).alias("document"),
        when(verdict != "ok", col("piece")).alias("text"),
    )


def _original_file_name() -> Column:
    """Return the file name without its ID prefix, decoded twice: it is percent-encoded on landing and in the URI."""

    def percent_decode(name: Column) -> Column:
        return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)

    return percent_decode(
        percent_decode(regexp_extract("file", r"/(?:-?[0-9]+-)?([^/]*)\z", 1))
    )


def _as_history_table(target: str | HistoryTable) -> HistoryTable:
    return (
        HistoryTable(target, lineage="file_id BIGINT")
        if isinstance(target, str)
        else target
    )


def _batch_name(spark: SparkSession, batch_id: int) -> str:
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{batch_id}"
