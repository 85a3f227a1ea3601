"""Paginate track lists so that long albums are fetched in full.

A page's URL is only known once the previous page has been fetched. The same worker follows each link immediately,
so lists of any length are fetched in a single Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any
from urllib.parse import urljoin, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    inline,
    length,
    lit,
    max_by,
    min_by,
    nullif,
    sequence,
    struct,
    substr,
    when,
)

from spinledger.functions import json_text
from spinledger.operators.gathering import (
    ANSWERS_PER_TASK,
    COPIES,
    MEMBERS,
    packed,
    estimate_partition_count,
)
from spinledger.operators.shipping import register_pickle_by_value
from spinledger.plans.ingestion import responses
from spinledger.plans.ingestion.fetching import track_requests
from spinledger.plans.ingestion.responses import ENTRY_KEY
from spinledger.session import use_high_compression
from spinledger.sources.tables import write_table
from spinledger.sources.web_api import Response, WebApi

register_pickle_by_value(__name__)


def follow_links(row: Mapping[str, Any], get: Callable[[str], Response]) -> None:
    """Request a row's first page, then follow the `next` link of each valid page.

    Stop at a cycle, or at a link to another host, since following it would leak the credentials.
    """
    url, visited_urls = row["url"], set()
    while url is not None and url not in visited_urls:
        visited_urls.add(url)
        page = get(url).page()
        url = _resolve_same_host_url(url, page.get("next")) if page else None


def _resolve_same_host_url(url: str, link: Any) -> str | None:
    try:
        resolved_url = urljoin(url, link) if isinstance(link, str) else None
        return (
            resolved_url
            if resolved_url and urlsplit(resolved_url)[:2] == urlsplit(url)[:2]
            else None
        )
    except ValueError:
        return None


def merge_pages(attempts: DataFrame) -> DataFrame:
    """Merge each entry's valid pages into a single response row, using the track log schema.

    A page is valid if it has status 200 and an `items` array. `outcome` is 'failed' if no page is valid (the first
    response is kept unchanged), 'partial' if the last valid page still has a `next` link, and 'complete' otherwise.
    """
    items, page = col("items"), col("page")
    is_valid = items.startswith("[").eqNullSafe(True)
    album_key = ["run_id", "album_id"]
    # A run receives the same album page in many markets, so group identical pages to parse and shuffle each once.
    attempt_columns = [
        "market",
        "album_pos",
        "page",
        "attempt",
        "requested_at",
        "logged_at",
        "retry_after",
    ]
    grouped_pages = packed(
        attempts.filter("is_final").select(
            *album_key, "status", "body", *attempt_columns
        ),
        [*album_key, "status", "body"],
    )
    pages = (
        responses.parse_track_responses(grouped_pages, "items STRING, next VARIANT")
        .withColumn("items", when(col("answer").isNotNull(), responses.items_json()))
        .withColumns(
            {
                "next": json_text.variant_string_or_null(col("answer.next")),
                "body": when(~is_valid, col("body")),
            }
        )
        .repartition(estimate_partition_count(attempts, ANSWERS_PER_TASK), *album_key)
        .select(*album_key, "status", "body", "items", "next", inline(MEMBERS))
        .withColumn("_copy", explode(sequence(lit(1), COPIES)))
    )
    array_contents = substr(items, lit(2), length(items) - 2)
    elements = nullif(btrim(array_contents, lit(json_text.JSON_WHITESPACE)), lit(""))
    response_struct = struct("attempt", "requested_at", "status", "retry_after", "body")
    track_lists = pages.groupBy(*album_key, "market", "album_pos").agg(
        min_by(response_struct, page).alias("first"),
        F.max("logged_at").alias("logged_at"),
        count_if(is_valid).cast("int").alias("page_count"),
        json_text.collect_json_array("page", when(is_valid, elements)).alias("items"),
        max_by("next", when(is_valid, page)).alias("next"),
    )
    is_failed = col("page_count") == 0
    merged_body = json_text.prepend_json_field(
        json_text.to_json_line(struct("next")), "items", items
    )
    outcome = (
        when(is_failed, "failed")
        .when(col("next").isNotNull(), "partial")
        .otherwise("complete")
    )
    return (
        track_lists.select(
            *ENTRY_KEY,
            "album_id",
            "logged_at",
            "page_count",
            "items",
            "next",
            "first.*",
        )
        .withColumns(
            {
                "body": when(is_failed, col("body")).otherwise(merged_body),
                "outcome": outcome,
            }
        )
        .drop("items", "next")
    )


def fetch_track_lists(
    entries: DataFrame, api: WebApi, log_path: str, pages_path: str
) -> DataFrame:
    """Fetch all track pages for each entry, write every attempt to `pages_path` and the `merge_pages` result to
    `log_path`, and return the merged rows. Throttled page requests are retried once."""
    with use_high_compression(entries.sparkSession):
        attempts = write_table(
            api.get_tracks(track_requests(entries, api), errand=follow_links),
            pages_path,
        )
        return write_table(merge_pages(attempts), log_path)


def summarize_track_lists(track_lists: DataFrame) -> DataFrame:
    """Return the page count, outcome and ordered track IDs of each merged track list."""
    parsed_ids = from_json("body", "items ARRAY<STRUCT<id: STRING>>")["items"]["id"]
    track_ids = coalesce(when(col("page_count") > 0, parsed_ids), array()).alias(
        "track_ids"
    )
    return track_lists.select(
        *ENTRY_KEY, "album_id", "page_count", "outcome", track_ids
    )
