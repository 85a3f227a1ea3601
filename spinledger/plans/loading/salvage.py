"""Recovers track rows from files that validation quarantined."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    schema_of_variant,
    transform,
    try_subtract,
    when,
)

from spinledger.functions.arrays import array_size_or_zero
from spinledger.functions.cut_json import repair_truncated_json_column
from spinledger.functions.dates import to_utc_date
from spinledger.functions.text import join_artist_names
from spinledger.operators.parsing import with_parsed_json
from spinledger.plans.loading.facts import track_count
from spinledger.plans.loading.landed_files import judge_files
from spinledger.sources.tables import resolve_output_folder, read_table, write_table
from spinledger.workspace import drop_working_tables, materialize

# Repairing truncated JSON closes only the document and its album list. A partially written album is dropped.
ALBUM_LIST_DEPTH = 2

# The load schema, with repairable fields read as VARIANT to preserve their original types.
_LENIENT_TRACKS_SCHEMA = (
    "ARRAY<STRUCT<name: STRING, duration_ms: VARIANT, artists: VARIANT>>"
)
_LENIENT_DOCUMENT_SCHEMA = f"market STRING, data ARRAY<STRUCT<release_date: STRING, tracks: {_LENIENT_TRACKS_SCHEMA}>>"


class SalvageResult(NamedTuple):
    """DataFrames that read the tables written by `salvage_files`."""

    tracks: DataFrame
    report: DataFrame


def repair_documents(
    quarantine: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return each file's `passthrough_cols`, its repaired and typed document, and whether it was `readable`.

    A truncated file keeps its complete albums, and its market if that value is intact. A missing market falls back
    to the one in the file name. Durations and artists are repaired where their meaning is unambiguous.
    """
    text = col("file_text")
    is_corrupt = col("verdict") == "corrupt"
    repaired_text = repair_truncated_json_column(
        when(is_corrupt, text), ALBUM_LIST_DEPTH
    )
    repaired_files = quarantine.withColumn(
        "file_text", when(is_corrupt, repaired_text).otherwise(text)
    )
    file_name_market = nullif(
        regexp_extract("file_name", r"(?s)\Anew_releases_(.+)\.json\z", 1), lit("")
    )

    def repair_track(track: Column) -> Column:
        with_duration = track.withField(
            "duration_ms", _parse_duration_ms(track["duration_ms"])
        )
        return with_duration.withField("artists", _normalize_artists(track["artists"]))

    albums = transform(
        "document.data",
        lambda album: album.withField(
            "tracks", transform(album["tracks"], repair_track)
        ),
    )
    return with_parsed_json(
        repaired_files, text, _LENIENT_DOCUMENT_SCHEMA, "document"
    ).select(
        *passthrough_cols,
        col("document").isNotNull().alias("readable"),
        coalesce("document.market", file_name_market).alias("market"),
        albums.alias("data"),
    )


def _parse_duration_ms(duration: Column) -> Column:
    """Convert a number or digit string to an int, rounding down. Return null for other values or on 32-bit overflow."""
    variant_type = schema_of_variant(duration)
    truncated = duration.try_cast("bigint")
    rounded_down = try_subtract(
        truncated, (duration.try_cast("decimal(38, 27)") < truncated).cast("int")
    )
    parsed_digits = when(duration.try_cast("string").rlike(r"\A[0-9]+\z"), truncated)
    return (
        when(variant_type == "BIGINT", truncated)
        .when(variant_type == "STRING", parsed_digits)
        .when(variant_type == "DOUBLE", floor(duration.try_cast("double")))
        .when(variant_type.startswith("DECIMAL"), rounded_down)
        .try_cast("int")
    )


def _normalize_artists(artists: Column) -> Column:
    """Cast artists to an array of structs, wrapping a single object in a one-element array."""
    artist_schema = "STRUCT<name: STRING>"
    return coalesce(
        artists.try_cast(f"ARRAY<{artist_schema}>"),
        array(artists.try_cast(artist_schema)),
    )


def repair_metrics() -> list[Column]:
    """Return the `album_count`, `row_count` and `outcome` columns for the output of `repair_documents`."""
    outcome = (
        when(track_count() > 0, "salvaged")
        .when(col("readable"), "no_tracks")
        .when(col("verdict") == "empty", "empty")
        .otherwise("unreadable")
    )
    return [
        array_size_or_zero("data").alias("album_count"),
        track_count().alias("row_count"),
        outcome.alias("outcome"),
    ]


def salvage_files(quarantine: DataFrame, folder: str) -> SalvageResult:
    """Write the track rows of quarantined files to `<folder>/tracks`, each with its source file and position.

    `quarantine` has the schema of the quarantine output of `sort_out_files`. `<folder>/report` has one row per file,
    partitioned by outcome: 'salvaged', or 'empty', 'unreadable' or 'no_tracks' for a file that produced no rows.
    """
    file_cols = ["file_id", "file_name", "verdict"]
    documents = materialize(
        repair_documents(
            quarantine, *file_cols, to_utc_date("written_at").alias("load_date")
        )
    )
    albums = documents.select("*", posexplode("data").alias("album_pos", "album"))
    tracks = albums.select(
        "*", posexplode("album.tracks").alias("track_pos", "track")
    ).select(
        "file_id",
        "album_pos",
        "track_pos",
        "verdict",
        "market",
        "album.release_date",
        col("track.name").alias("track_name"),
        "track.duration_ms",
        join_artist_names(col("track.artists")).alias("artists"),
        "load_date",
    )
    report = documents.select(*file_cols, *repair_metrics())
    result = SalvageResult(
        write_table(tracks, f"{folder}/tracks"),
        write_table(report, f"{folder}/report", ["outcome"]),
    )
    drop_working_tables(documents)
    return result


def salvage_quarantined_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover track rows from all recorded files that are truncated, mistyped, misnamed or missing a market."""
    quarantine = judge_files(read_table(spark, data_dir, "landed_files")).filter(
        ~col("verdict").isin("ok", "ignored")
    )
    return salvage_files(
        quarantine, resolve_output_folder(spark, output, "salvage")
    ).tracks
