"""Column expressions for strict JSON parsing and serialization that preserve nulls and unknown fields."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    from_json,
    get,
    json_object_keys,
    lit,
    map_filter,
    schema_of_variant,
    sort_array,
    struct,
    substr,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

JSON_WHITESPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Randomized so that input data cannot guess the key and use it to close or reopen the envelope.
_SENTINEL_KEY = f"s{uuid.uuid4().hex[:12]}"


def parse_with_envelope(text: Column, fields_ddl: str) -> Column:
    """Parse JSON with the schema `fields_ddl` into an envelope struct for `unwrap_envelope`.

    `from_json` ignores trailing content after the first object. To detect it, the input is parsed as the first
    element of a two-element array and must be followed immediately by a sentinel element. The envelope's
    `rejected` field is set on a type mismatch or syntax error.
    """
    return from_json(
        _wrap_in_envelope(text),
        f"{_SENTINEL_KEY} ARRAY<STRUCT<{fields_ddl}, {_SENTINEL_KEY}: BOOLEAN>>, rejected STRING",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_envelope(envelope: Column) -> Column:
    return get(envelope[_SENTINEL_KEY], 0).dropFields(_SENTINEL_KEY)


def is_complete_json(text: Column, envelope: Column) -> Column:
    """Check whether `text` is exactly one JSON value, given its `parse_with_envelope` result.

    `from_json` continues after an error and can get out of sync, for example on input truncated at `fals`.
    The few records it rejects are therefore also validated with the strict parser.
    """
    return get(envelope[_SENTINEL_KEY], 1)[_SENTINEL_KEY] & (
        envelope["rejected"].isNull() | is_single_json_value(text)
    )


def is_single_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value according to the strict parser."""
    return try_variant_get(
        try_parse_json(_wrap_in_envelope(text)),
        f"$.{_SENTINEL_KEY}[1].{_SENTINEL_KEY}",
        "boolean",
    ).isNotNull()


def _wrap_in_envelope(text: Column) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or contains only JSON whitespace."""
    return ~text.rlike(r"[^ \t\r\n]")


def has_json_key(object_json: Column, key: str) -> Column:
    return array_contains(json_object_keys(object_json), key)


def member(variant: Column, key: str) -> Column:
    """Extract a field from a VARIANT object. Returns SQL null if it is missing, or VARIANT null for a JSON null."""
    return try_variant_get(variant, f"$.{key}", "variant")


def variant_string_or_null(variant: Column) -> Column:
    """Return the value of a VARIANT if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def is_json_object(variant: Column) -> Column:
    return variant.try_cast("map<string, variant>").isNotNull()


def to_json_line(value: Column) -> Column:
    """Serialize a value as single-line JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def drop_json_key(object_json: Column, key: str) -> Column:
    """Remove a key from a JSON object string. The string is parsed only if it contains the quoted key."""
    fields = try_parse_json(object_json).cast("map<string, variant>")
    filtered_json = to_json(map_filter(fields, lambda name, _: name != key))
    return coalesce(when(object_json.contains(f'"{key}"'), filtered_json), object_json)


def prepend_json_field(object_json: Column, key: str, value_json: Column) -> Column:
    """Prepend a field with a JSON-encoded value to a non-empty JSON object string, without parsing either."""
    return concat(lit(f'{{"{key}":'), value_json, lit(","), substr(object_json, lit(2)))


def collect_json_array(order_col: str, element_json: Column) -> Column:
    """Aggregate a group's JSON strings into one JSON array, ordered by `order_col` and skipping nulls.

    The group size must be bounded.
    """
    sorted_elements = sort_array(
        collect_list(struct(order_col, element_json.alias("text")))
    )
    return concat(lit("["), concat_ws(",", sorted_elements["text"]), lit("]"))
