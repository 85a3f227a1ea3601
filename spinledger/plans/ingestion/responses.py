"""Parse the listing and track response logs into albums per listing and tracks per album.

The logs can contain duplicate rows. Response bodies are parsed in the stage that reads them, so shuffles carry
only the fields a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    forall,
    from_json,
    get,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    replace,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from spinledger.functions import json_text
from spinledger.functions.text import percent_encode
from spinledger.operators.parsing import with_column_no_pushdown, with_parsed_json
from spinledger.sources.tables import read_table
from spinledger.sources.web_api import (
    DEFAULT_RETRY_SECONDS,
    HTTP_OK,
    RETRY_AFTER_PATTERN,
    WebApi,
)

ALBUMS_PER_LISTING = 50

LISTING_KEY = ["run_id", "market"]
ALBUM_KEY = ["run_id", "market", "album_id"]
ENTRY_KEY = ["run_id", "market", "album_pos"]
ATTEMPT_KEY = ["run_id", "market", "album_pos", "attempt"]

# VARIANT distinguishes JSON strings from numbers, whereas a STRING field would accept both.
_LISTING_SCHEMA = "albums STRUCT<items: ARRAY<STRUCT<id: VARIANT, name: STRING, release_date: STRING>>, next: VARIANT>"


def parse_listings(listing_log: DataFrame) -> DataFrame:
    """Classify each log row and, for usable listings, extract the fields of the first 50 albums.

    A listing is usable if it has status 200 and its body is a JSON object in which `albums.items` is
    missing or an array of objects with string IDs. `outcome` is then 'ok'; otherwise it is 'unusable' for
    status 200, 'no_answer' for a null status, and 'failed' for any other. Spark prunes unused columns.
    """
    status, body = col("status"), col("body")
    items = col("answer.albums.items")
    # Parsing with a schema can't distinguish a missing key from a null or a type mismatch, so reparse those few bodies.
    page = json_text.member(try_parse_json(body), "albums")
    is_items_missing = page.isNull() | (
        json_text.is_json_object(page) & json_text.member(page, "items").isNull()
    )
    albums = when(items.isNotNull(), items).when(
        col("answer").isNotNull() & is_items_missing, array()
    )
    parsed = with_parsed_json(
        listing_log, when(status == HTTP_OK, body), _LISTING_SCHEMA, "answer"
    )
    parsed = with_column_no_pushdown(
        parsed,
        "ids",
        transform(albums, lambda album: json_text.variant_string_or_null(album["id"])),
    )
    raw_albums = from_json(body, "albums STRUCT<items: ARRAY<STRING>>")["albums"][
        "items"
    ]
    album_arrays = {
        "album_id": col("ids"),
        "album_name": items["name"],
        "release_date": items["release_date"],
        "album_text": raw_albums,
    }
    return parsed.select(
        *listing_log.columns,
        when(forall("ids", lambda album_id: album_id.isNotNull()), "ok")
        .when(status == HTTP_OK, "unusable")
        .when(status.isNull(), "no_answer")
        .otherwise("failed")
        .alias("outcome"),
        array_size("ids").alias("albums_returned"),
        json_text.variant_string_or_null(col("answer.albums.next")).alias("next_page"),
        *(
            F.slice(values, 1, ALBUMS_PER_LISTING).alias(name)
            for name, values in album_arrays.items()
        ),
    )


def get_usable_listings(listing_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run and market with a usable listing, selecting `columns` from `parse_listings`."""
    usable_listings = parse_listings(listing_log).filter(col("outcome") == "ok")
    return usable_listings.select(*LISTING_KEY, *columns).distinct()


def explode_entries(
    listings: DataFrame, *extra_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode parsed listings into one row per album. With `keep_empty`, an empty listing yields a row of nulls."""
    explode_fn = posexplode_outer if keep_empty else posexplode
    entries = listings.select(
        "*", explode_fn("album_id").alias("album_pos", "listed_id")
    )
    return entries.select(
        *ENTRY_KEY,
        col("listed_id").alias("album_id"),
        *(get(name, "album_pos").alias(name) for name in extra_columns),
    )


def extract_listing_entries(listing_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per entry of each usable listing, with its position, album ID and `extra_columns`."""
    return explode_entries(
        get_usable_listings(listing_log, "album_id", *extra_columns), *extra_columns
    )


def parse_track_responses(track_log: DataFrame, schema: str) -> DataFrame:
    """Parse the body into an `answer` column using `schema`. It is null unless the attempt succeeded,
    meaning it has status 200 and its body is a JSON object."""
    return with_parsed_json(
        track_log, when(col("status") == HTTP_OK, col("body")), schema, "answer"
    )


def get_successful_attempts(track_log: DataFrame, schema: str) -> DataFrame:
    return parse_track_responses(
        track_log.filter(col("status") == HTTP_OK), schema
    ).filter(col("answer").isNotNull())


def items_json() -> Column:
    """Return `items` as JSON text, or null if it is missing. Requires an `answer` parsed with `items STRING`."""
    items, body = col("answer.items"), col("body")
    # Parsing as STRING preserves arrays and objects as JSON text, but a null is indistinguishable from a
    # missing key and a string loses its quotes, so reparse those rare responses.
    is_json_text = items.isNotNull() & ~body.rlike(r'"items"\s*:\s*"')
    return when(is_json_text, items).otherwise(
        to_json(json_text.member(try_parse_json(body), "items"))
    )


def attempt_order() -> Column:
    """Return the sort key for an album's attempts within a listing, where the album may appear more than once."""
    return struct("album_pos", "attempt")


def retry_after_seconds() -> Column:
    """Parse a throttled attempt's Retry-After header into seconds, using the same rules as the API client."""
    header = col("retry_after")
    return when(
        header.rlike(rf"\A{RETRY_AFTER_PATTERN}\z"), header.try_cast("int")
    ).otherwise(DEFAULT_RETRY_SECONDS)


def compute_album_outcomes(track_log: DataFrame) -> DataFrame:
    """Return `last_status` and `has_tracks` per run, market and album. `has_tracks` reflects the last
    successful attempt and is null if no attempt succeeded."""
    parsed = parse_track_responses(track_log, "items ARRAY<STRUCT<id: STRING>>")
    has_tracks = coalesce(array_size("answer.items") > 0, lit(False))
    return parsed.groupBy(*ALBUM_KEY).agg(
        max_by("status", attempt_order()).alias("last_status"),
        max_by(has_tracks, when(col("answer").isNotNull(), attempt_order())).alias(
            "has_tracks"
        ),
    )


def format_url(template: str, **values: Column) -> Column:
    """Build a URL column by replacing each `{name}` placeholder in `template` with its value."""
    url = lit(template)
    for name, value in values.items():
        url = replace(url, lit(f"{{{name}}}"), value)
    return url


def tracks_url(api: WebApi) -> Column:
    return format_url(api.tracks_url, album_id=percent_encode(col("album_id")))


def describe_entries(listing_log: DataFrame, api: WebApi = WebApi()) -> DataFrame:
    """Return one row per listed album, with its name, release date and tracks URL."""
    return extract_listing_entries(
        listing_log, "album_name", "release_date"
    ).withColumn("tracks_url", tracks_url(api))


def listed_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums from all usable listings."""
    return describe_entries(read_table(spark, data_dir, "listing_responses"))


def count_listed_albums(listing_log: DataFrame) -> DataFrame:
    """Count the albums in each usable listing and flag whether the API had more albums than were kept."""
    return (
        parse_listings(listing_log)
        .filter(col("outcome") == "ok")
        .select(
            *LISTING_KEY,
            "albums_returned",
            array_size("album_id").alias("albums_kept"),
            array_size(array_distinct("album_id")).alias("distinct_albums"),
            (
                (col("albums_returned") > ALBUMS_PER_LISTING)
                | col("next_page").isNotNull()
            ).alias("has_more"),
        )
        .distinct()
    )


def albums_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album counts for all usable listings."""
    return count_listed_albums(read_table(spark, data_dir, "listing_responses"))


def merge_track_responses(track_log: DataFrame) -> DataFrame:
    """Return the track names from each album's last successful attempt, ignoring any later failures.

    `track_names` is [] if the response has no `items` key, and null if `items` is not an array.
    """
    is_items_missing = col("answer.items").isNull() & ~json_text.has_json_key(
        col("body"), "items"
    )
    track_names = when(is_items_missing, array().cast("array<string>")).otherwise(
        col("answer.items.name")
    )
    return (
        get_successful_attempts(track_log, "items ARRAY<STRUCT<name: STRING>>")
        .select(*ALBUM_KEY, "album_pos", "attempt", track_names.alias("track_names"))
        .distinct()
        .groupBy(*ALBUM_KEY)
        .agg(
            max_by(
                struct("album_pos", "attempt", "track_names"), attempt_order()
            ).alias("last"),
            count("*").alias("success_count"),
        )
        .select(*ALBUM_KEY, "last.*", "success_count")
    )


def last_successful_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track names from the last successful response for each run, market and album."""
    return merge_track_responses(read_table(spark, data_dir, "track_responses"))
