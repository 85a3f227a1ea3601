"""String expressions for names, titles and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    floor,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    replace,
    url_encode,
)


def join_artist_names(artists: Column) -> Column:
    """Join the non-null artist names in order with ', ', returning an empty string if there are none."""
    return concat_ws(", ", artists["name"])


def percent_encode(text: Column) -> Column:
    """Percent-encode a URL path segment, escaping every byte except ASCII letters, digits, '-', '_' and '.'."""
    form_encoded = url_encode(text)
    return replace(replace(form_encoded, lit("+"), lit("%20")), lit("*"), lit("%2A"))


def landing_file_name(market: Column) -> Column:
    return concat(lit("new_releases_"), market, lit(".json"))


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase words, where a word is a sequence of Unicode letters, marks and numbers."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def format_duration(duration_ms: Column) -> Column:
    """Format a positive duration in milliseconds as m:ss, for example 3:07."""
    seconds = floor(duration_ms / 1000)
    return format_string("%d:%02d", floor(seconds / 60), seconds % 60)
