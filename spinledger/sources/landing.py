"""Read and write folders of JSON documents of the form `{"data": [album], "market": code}`.

The landing area holds one file per market, which is overwritten by each newer document. Collections that retain
every document use JSON Lines, since one file per document would create too many small files at scale. The file name
identifies the layout, so a single reader handles both.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    from_json,
    get_json_object,
    lit,
    ltrim,
    posexplode,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spinledger.functions.json_text import JSON_WHITESPACE, is_single_json_value
from spinledger.functions.text import landing_file_name, percent_encode
from spinledger.operators.parsing import with_column_no_pushdown, with_parsed_json
from spinledger.schemas import LANDED_DOCUMENT_SCHEMA
from spinledger.session import default_settings
from spinledger.sources.task_files import write_named_files
from spinledger.workspace import exists, create_marker_file, qualify_path

# Globs for files that are read whole and for JSON Lines files, which include Spark's own part files.
WHOLE_FILE_GLOB = "*.json"
JSON_LINES_GLOB = "{*.jsonl,part-*.txt,part-*.json,part-*.txt.gz}"
TEXT_SCHEMA = "value STRING"

# Collections with more documents than this (about 15 KB each) are gzip-compressed.
MAX_UNCOMPRESSED_DOCUMENTS = 10_000
DOCUMENTS_PER_TASK = 5_000

BYTE_ORDER_MARK = "\ufeff"

# Marks a landing area, so readers that track new file names can detect that they would miss overwritten documents.
LANDING_AREA_MARKER = "_REPLACED_IN_PLACE"


def scan_both_layouts(
    make_reader: Callable[[], DataFrameReader | DataStreamReader], folder: str
) -> list[DataFrame]:
    """Scan whole files and JSON Lines under `folder` as (`file`, `modified_at`, `value`), each with a new reader."""
    files_df, lines_df = (
        make_reader().text(
            folder,
            wholetext=glob == WHOLE_FILE_GLOB,
            pathGlobFilter=glob,
            recursiveFileLookup=True,
        )
        for glob in (WHOLE_FILE_GLOB, JSON_LINES_GLOB)
    )
    metadata_cols = col("_metadata.file_path").alias("file"), col(
        "_metadata.file_modification_time"
    ).alias("modified_at")
    files_df = files_df.filter(~col("_metadata.file_name").startswith("part-"))
    return [df.select(*metadata_cols, "value") for df in (files_df, lines_df)]


def is_in_folder(
    spark: SparkSession, folder: str, path_col: str = "_metadata.file_path"
) -> Column:
    """Check whether a file is directly in `folder`, or in its `key=value`, `documents` or `<run>/documents` folders."""
    base_path = regexp_replace(
        path_col, r"(/[^/=]+=[^/]*|(/-?[0-9]+)?/documents)*/[^/]+\z", ""
    )
    return regexp_count(base_path, lit("[^/]+")) <= len(
        re.findall("[^/]+", qualify_path(spark, folder))
    )


def parse_fragments(text_df: DataFrame) -> DataFrame:
    """Split each `value` into one row per fragment (`piece`), with `doc_pos`, `document` (if valid) and `mistyped`.

    Spark's JSON source ignores anything after the first document. Here a text can hold one document, an array of
    documents, or several documents that each start on a new line. Blank text produces no rows.
    """
    text = col("value")
    fragments = (
        when(text == "", array())
        .when(
            text.startswith("[") & is_single_json_value(text),
            array_compact(from_json(text, "ARRAY<STRING>")),
        )
        .when(
            text.contains("\n{") & ~is_single_json_value(text), split(text, r"\n(?=\{)")
        )
        .otherwise(array(text))
    )
    trimmed_df = with_column_no_pushdown(
        text_df, "value", ltrim(text, lit(BYTE_ORDER_MARK + JSON_WHITESPACE))
    )
    fragments_df = trimmed_df.select(
        *text_df.drop("value").columns, posexplode(fragments).alias("doc_pos", "piece")
    )
    return with_parsed_json(
        fragments_df, col("piece"), LANDED_DOCUMENT_SCHEMA, "document"
    )


def parse_documents(text_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse each `value` into one row per document, with `market` and `data` typed by the declared schema.

    A corrupt fragment becomes a row of nulls with its raw text in `corrupt_text`, and a mistyped value becomes null.
    With `strict`, both raise an error instead.
    """
    parsed_df = parse_fragments(text_df)
    fragment = col("piece")
    is_corrupt = col("document").isNull()
    if strict:
        error_message = concat(
            lit("MALFORMED_RECORD: a document is broken or mistyped in "), "file"
        )
        parsed_df = parsed_df.filter(
            when(is_corrupt | col("mistyped"), raise_error(error_message)).otherwise(
                True
            )
        )
    return parsed_df.select(
        *text_df.drop("value").columns,
        "document.*",
        when(is_corrupt, fragment).alias("corrupt_text"),
    )


def read_documents(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Read the files that belong to `folder` with `parse_documents`, ignoring copies in other subfolders."""
    files_df, lines_df = scan_both_layouts(lambda: spark.read, folder)
    text_df = files_df.unionByName(lines_df) if lines_df.inputFiles() else files_df
    return parse_documents(
        text_df.filter(is_in_folder(spark, folder, "file")), strict=strict
    )


def init_landing_area(spark: SparkSession, landing_dir: str) -> None:
    create_marker_file(spark, f"{landing_dir}/{LANDING_AREA_MARKER}")


def publish_documents(documents_df: DataFrame, landing_dir: str) -> None:
    """Overwrite `new_releases_<market>.json` for each market in `documents_df`, which must have one row per market."""
    init_landing_area(documents_df.sparkSession, landing_dir)
    file_name = percent_encode(landing_file_name(col("market")))
    write_named_files(
        documents_df.select(file_name.alias("name"), col("document").alias("content")),
        landing_dir,
    )


def has_landing_area(spark: SparkSession, folder: str) -> bool:
    """Check whether `publish_documents` has written to `folder` or to a job's landing area inside it."""
    return any(
        exists(spark, f"{folder}/{subdir}{LANDING_AREA_MARKER}")
        for subdir in ("", "landing/", "documents/")
    )


def read_document_texts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each file of a landing area as unparsed text in a `document` column."""
    return spark.read.text(
        landing_dir, wholetext=True, pathGlobFilter=WHOLE_FILE_GLOB
    ).toDF("document")


def write_document_lines(
    documents_df: DataFrame, folder: str, partition_col: str, row_count: int
) -> None:
    """Write the `document` column to a new folder as JSON Lines, partitioned by `partition_col`.

    Each task sorts its rows by partition, so the approximate `row_count` is used to read a stored table in splits
    with a bounded number of documents.
    """
    write_options = (
        {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
        if row_count > MAX_UNCOMPRESSED_DOCUMENTS
        else {}
    )
    spark = documents_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // DOCUMENTS_PER_TASK
    )
    with default_settings(spark, {"spark.sql.files.minPartitionNum": num_partitions}):
        documents_df.select(partition_col, "document").write.options(
            **write_options
        ).partitionBy(partition_col).text(folder)


def write_run_documents(documents_df: DataFrame, folder: str, row_count: int) -> None:
    """Write (`run_id`, `document`) rows with `write_document_lines`, one `run_id=<n>` partition per run."""
    write_document_lines(documents_df, folder, "run_id", row_count)


def read_run_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_run_documents` with the declared schema plus `run_id`."""
    return spark.read.schema(f"{LANDED_DOCUMENT_SCHEMA}, run_id BIGINT").json(folder)


def read_run_texts(spark: SparkSession, folder: str, run_ids: list[int]) -> DataFrame:
    """Read the raw output of `write_run_documents` for the given runs as (`run_id`, `market`, `document`)."""
    lines_df = spark.read.text([f"{folder}/run_id={run_id}" for run_id in set(run_ids)])
    run_id = regexp_extract("_metadata.file_path", r"=(-?[0-9]+)/[^/]+\z", 1).cast(
        "long"
    )
    return lines_df.select(run_id, get_json_object("value", "$.market"), "value").toDF(
        "run_id", "market", "document"
    )
