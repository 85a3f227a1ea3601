"""Explicit schemas for the stored tables and the landed JSON. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Sequence

# The fields that the load reads from a landed document; all other API fields are ignored.
LANDED_TRACKS_SCHEMA = "ARRAY<STRUCT<name: STRING, duration_ms: INT, artists: ARRAY<STRUCT<name: STRING>>>>"
LANDED_DOCUMENT_SCHEMA = f"market STRING, data ARRAY<STRUCT<release_date: STRING, tracks: {LANDED_TRACKS_SCHEMA}>>"

HISTORY_SCHEMA = "market STRING, release_date STRING, track_name STRING, duration_ms INT, artists STRING, load_date DATE"
HISTORY_COLUMNS = (
    "market",
    "release_date",
    "track_name",
    "duration_ms",
    "artists",
    "load_date",
)

LISTING_LOG_SCHEMA = "run_id BIGINT, market STRING, requested_at TIMESTAMP, logged_at TIMESTAMP, status INT, body STRING"
TRACK_LOG_SCHEMA = (
    "run_id BIGINT, market STRING, album_pos INT, attempt INT, album_id STRING, "
    "requested_at TIMESTAMP, logged_at TIMESTAMP, status INT, retry_after STRING, body STRING"
)

ALBUM_FIELDS = ("id", "name", "album_type", "release_date", "total_tracks", "artists")
TRACK_FIELDS = ("id", "name", "duration_ms", "explicit", "artists")
ARTIST_FIELDS = ("id", "name")


def build_archive_schema(
    album: Sequence[str] = ALBUM_FIELDS,
    track: Sequence[str] = TRACK_FIELDS,
    artist: Sequence[str] = ARTIST_FIELDS,
) -> str:
    """Build the document archive's DDL schema, pruned to the given album, track and artist fields.

    Spark's nested schema pruning can't push multiple fields through `explode`, so a job that needs only
    some of the archive's thirteen nested columns must declare just those to avoid reading the rest.
    """
    field_types = {"total_tracks": "INT", "duration_ms": "INT", "explicit": "BOOLEAN"}

    def build_struct_array(fields: Sequence[str]) -> str:
        fields_ddl = ", ".join(
            f"{name}: {field_types.get(name, 'STRING')}" for name in fields
        )
        return f"ARRAY<STRUCT<{fields_ddl}>>"

    field_types["artists"] = build_struct_array(artist)
    field_types["tracks"] = build_struct_array(track)
    albums_type = build_struct_array([*album, "tracks"] if track else album)
    return f"doc_id BIGINT, fetched_at TIMESTAMP, market STRING, data {albums_type}"


TABLE_SCHEMAS = {
    "markets": "market STRING, market_pos INT",
    "ingest_runs": "run_id BIGINT, started_at TIMESTAMP",
    "listing_responses": LISTING_LOG_SCHEMA,
    "track_responses": TRACK_LOG_SCHEMA,
    "landed_files": "file_id BIGINT, file_name STRING, written_at TIMESTAMP, file_text STRING",
    "market_documents": build_archive_schema(),
    "track_history": HISTORY_SCHEMA,
}
