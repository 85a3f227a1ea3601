"""Line-level deduplication: removes boilerplate shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from spinledger.llm.tables import bind_once, read_corpus_table
from spinledger.llm.text import WHITESPACE
from spinledger.operators.joins import join_on
from spinledger.workspace import drop_working_tables, materialize

LINE_KEY_COLUMNS = ["key_high", "key_low"]
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove common lines from `text`, adding `n_lines` (the original line count) and `n_dropped`.

    Lines are compared by a normalised key: the line trimmed of whitespace, with A to Z lowercased. A line is
    removed from every document if its key has at least `min_length` characters and occurs in at least
    `min_documents` documents.

    Every input row is returned. A null text counts as one empty line and stays null. Rows with the same `doc_id`,
    including null, count as one document, but each row's text is cleaned separately. Other columns pass through,
    except that existing `n_lines` and `n_dropped` columns are overwritten. Texts may have any length, and empty
    input gives an empty result.

    Lines are shuffled as 128-bit hashes and pre-aggregated in each task, so very frequent lines do not cause skew.
    The texts are shuffled once, to join them with the positions of their common lines.
    """
    line_hashes = materialize(
        documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select(
            *DOCUMENT_KEY_COLUMNS,
            posexplode(transform(_split_lines(col("text")), _key)).alias(
                "position", "key"
            ),
        )
        .filter(length("key") >= min_length)
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "position",
            xxhash64("key").alias(LINE_KEY_COLUMNS[0]),
            xxhash64(lit(1), "key").alias(LINE_KEY_COLUMNS[1]),
        )
    )
    common_keys = materialize(
        line_hashes.select(*LINE_KEY_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*LINE_KEY_COLUMNS)
        .count()
        .filter(col("count") >= min_documents)
    )
    positions_to_drop = materialize(
        line_hashes.join(common_keys, LINE_KEY_COLUMNS, "left_semi")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set("position").alias("positions"))
    )
    drop_working_tables(line_hashes, common_keys)

    # Wrap each row in a struct so that its column names cannot collide with the join's columns.
    wrapped_rows = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    text = col("row")["text"]
    positions = col("positions")
    cleaned_text = bind_once(
        _split_lines(text), lambda lines: _drop_lines_at(lines, positions)
    )
    field_updates = {
        "text": when(positions.isNull(), text).otherwise(cleaned_text),
        "n_lines": array_size(_split_lines(text)).cast("long"),
        "n_dropped": coalesce(array_size(positions), lit(0)).cast("long"),
    }
    updated_row = reduce(
        lambda acc, update: acc.withField(*update), field_updates.items(), col("row")
    )
    return (
        join_on(wrapped_rows, positions_to_drop, DOCUMENT_KEY_COLUMNS, "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _key(line: Column) -> Column:
    stripped = btrim(line, lit(WHITESPACE))
    # `lower` is much faster, but also changes non-ASCII letters, so use it only for ASCII lines.
    return when(length(line) == octet_length(line), lower(stripped)).otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )


def _drop_lines_at(lines: Column, positions: Column) -> Column:
    kept_positions = array_except(sequence(lit(0), array_size(lines) - 1), positions)
    return array_join(transform(kept_positions, lambda position: lines[position]), "\n")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, how many of its lines occur in ten or more documents, and a SHA-256 of the rest."""
    cleaned = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


LINE_DEDUP_REPORT_SQL = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
