"""Loads multi-document files of any size, such as bulk exports and merged landing files.

Whether documents are pretty-printed or one per line, each begins with a brace at the start of a line, so files are
split into records there. Spark's text source can do this from any offset, so many tasks can read one large file in
parallel, and a malformed document corrupts only its own record.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    octet_length,
    transform,
    when,
    xxhash64,
)

from spinledger.functions.arrays import array_sum
from spinledger.functions.json_text import JSON_WHITESPACE
from spinledger.operators.parsing import with_parsed_json
from spinledger.plans.loading.facts import flatten_tracks, stamped, track_count
from spinledger.schemas import LANDED_DOCUMENT_SCHEMA
from spinledger.session import tune_for_small_files
from spinledger.sources.history import HistoryTable
from spinledger.sources.landing import is_in_folder
from spinledger.workspace import drop_working_tables, materialize

BUNDLE_GLOB = "{*.json,*.jsonl,part-*.txt}{,.gz,.bz2}"
RECORD_SEPARATOR = "\n{"

# Identifies an input split, the part of a file that one task reads.
SPLIT_KEY = ["file", "split_start"]


def load_bundles(
    spark: SparkSession,
    folder: str,
    history: HistoryTable,
    quarantine_path: str,
    load_date: date | None = None,
) -> DataFrame:
    """Append the tracks of every document in the folder's files to the history table, and return one row per record.

    A record is identified by its `file` and zero-based `doc_pos`. If it is exactly one JSON object, its row has
    `market`, `row_count` and `duration_ms_total`. Otherwise it has `corrupt_text` and is appended to the Parquet table
    at `quarantine_path`. Whitespace before a file's first document is ignored. Documents are never shuffled.
    """
    with tune_for_small_files(spark):
        scan = spark.read.text(
            folder,
            lineSep=RECORD_SEPARATOR,
            pathGlobFilter=BUNDLE_GLOB,
            recursiveFileLookup=True,
        )
        records = scan.filter(is_in_folder(spark, folder)).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            "_metadata.file_size",
            xxhash64("value").alias("digest"),
            "value",
        )
        parsed = materialize(_parse_records(records))
        indexed = materialize(_add_document_positions(parsed.drop("data")))
        documents, is_corrupt = parsed, col("value").isNotNull()

        # These records parsed only because an opening brace was wrongly added or omitted, so re-read their raw text.
        misparsed = indexed.filter(~is_corrupt & (col("has_brace") != col("is_first")))
        if not misparsed.isEmpty():
            documents = parsed.join(misparsed, "record", "left_anti")
            texts = (
                records.join(misparsed, "digest", "left_semi")
                .groupBy("digest")
                .agg(first("value").alias("text"))
            )
            texts = misparsed.join(texts, "digest").select("record", "text")
            corrected = indexed.join(texts, "record", "left").withColumn(
                "value", coalesce("value", "text")
            )
            indexed = materialize(corrected)

        text = when(col("is_first"), col("value")).otherwise(concat(lit("{"), "value"))
        report = indexed.select(
            "file",
            "doc_pos",
            when(~is_corrupt, col("market")).alias("market"),
            *(
                when(is_corrupt, 0).otherwise(col(name)).alias(name)
                for name in ("row_count", "duration_ms_total")
            ),
            btrim(text, lit(JSON_WHITESPACE)).alias("corrupt_text"),
        )
        report.select("file", "doc_pos", "corrupt_text").dropna().write.mode(
            "append"
        ).parquet(quarantine_path)
        history.append(stamped(flatten_tracks(documents), load_date))
    drop_working_tables(parsed)
    return report


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each record as a document, keeping the raw `value` only if parsing fails.

    The separator consumes the opening brace of every record except a file's first, and a task can't tell which record
    that is. At most one form, with or without a prepended brace, can be a valid object, so that form is parsed.
    """
    value = col("value")
    has_brace = ltrim(value, lit(JSON_WHITESPACE)).startswith("{")
    numbered = records.withColumns(
        {"record": monotonically_increasing_id(), "has_brace": has_brace}
    )
    text = when(col("has_brace"), value).otherwise(concat(lit("{"), value))
    documents = with_parsed_json(
        numbered, text, LANDED_DOCUMENT_SCHEMA, "document"
    ).select(
        *numbered.drop("value").columns,
        (octet_length(value).cast("long") + len(RECORD_SEPARATOR)).alias("bytes"),
        when(col("document").isNull(), value).alias("value"),
        "document.*",
    )
    total_duration = array_sum(
        transform("data", lambda album: array_sum(album["tracks"]["duration_ms"]))
    )
    return documents.withColumns(
        {"row_count": track_count(), "duration_ms_total": total_duration}
    )


def _add_document_positions(records: DataFrame) -> DataFrame:
    """Add `doc_pos` and `is_first` (whether the record is first in its file), using one summary row per split."""
    is_blank = btrim("value", lit(JSON_WHITESPACE)).eqNullSafe("")
    file_window = Window.partitionBy("file").orderBy("split_start")
    running_count = F.sum("records").over(file_window)
    skipped = first("starts_blank").over(file_window).cast("int")
    splits = (
        records.groupBy(*SPLIT_KEY, "file_size")
        .agg(
            count("*").alias("records"),
            F.sum("bytes").alias("bytes"),
            F.min("record").alias("first_record"),
            min_by(is_blank, "record").alias("starts_blank"),
        )
        .select(
            *SPLIT_KEY,
            (running_count - col("records") - col("first_record")).alias("offset"),
            skipped.alias("skipped"),
            when(
                F.sum("bytes").over(file_window) == col("file_size"),
                running_count - skipped,
            ).alias("lone_brace"),
        )
    )
    index = col("record") + col("offset")
    indexed = records.join(splits, SPLIT_KEY).withColumns(
        {"is_first": index == 0, "doc_pos": index - col("skipped")}
    )
    # A file that ends with the separator has one more record, a lone brace, which the text source doesn't emit.
    end_splits = splits.filter(
        col("lone_brace").isNotNull() & ~col("file").rlike(r"\.(gz|bz2)\z")
    )
    trailing = end_splits.select("file", "lone_brace", lit(False), lit("")).toDF(
        "file", "doc_pos", "is_first", "value"
    )
    all_records = indexed.filter(col("doc_pos") >= 0).unionByName(
        trailing, allowMissingColumns=True
    )
    return all_records.withColumn("doc_pos", col("doc_pos").cast("int"))
