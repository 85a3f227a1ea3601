"""Repair truncated JSON objects by recovering their valid prefix.

No built-in function reports the offset at which a string stops being valid JSON. The scanner delegates complete
values to the standard library parser and descends only into truncated ones, so its own work scales with the
nesting depth at the truncation point.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from spinledger.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches the nesting limit of Spark's JSON parser.
MAX_NESTING_DEPTH = 1000

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_OPEN_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*'
_TRUNCATED_STRING_PATTERN = rf"{_OPEN_STRING_PATTERN}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?"
_TRUNCATED_NUMBER_PATTERN = (
    r"-?(?:(?:0|[1-9][0-9]*)(?:\.|(?:\.[0-9]+)?(?:[eE][+-]?[0-9]*)?))?"
)

_WHITESPACE_RE = re.compile(_WHITESPACE_PATTERN)
_COMMA_RE = re.compile(rf"{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}|\Z)")
_KEY_RE = re.compile(
    rf'{_OPEN_STRING_PATTERN}"{_WHITESPACE_PATTERN}(?::{_WHITESPACE_PATTERN}|\Z)|(?:{_TRUNCATED_STRING_PATTERN})?\Z'
)
# A number at the end of the input may be missing digits, so it counts as truncated. So does an empty remainder.
_TRUNCATED_SCALAR_RE = re.compile(
    f"{_TRUNCATED_STRING_PATTERN}|{_TRUNCATED_NUMBER_PATTERN}|t|tru?|f|fa|fals?|n|nul?"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def repair_truncated_json_column(text: Column, max_depth: int) -> Column:
    """Apply `repair_truncated_json` to a column. Scans bytes because truncation may split a multi-byte character."""

    def repair_batch(batch: pa.Array) -> pa.Array:
        repaired = (
            raw and repair_truncated_json(raw.decode("latin-1"), max_depth)
            for raw in batch.to_pylist()
        )
        return pa.array(
            [value.encode("latin-1") if value else None for value in repaired],
            pa.binary(),
        )

    return arrow_udf(repair_batch, "BINARY")(text.cast("binary")).cast("string")


def repair_truncated_json(text: str, max_depth: int) -> str | None:
    """Repair a truncated JSON object, or return None if `text` is not a valid prefix of one.

    Unclosed objects and arrays are closed down to `max_depth`, where the root has depth 1. Deeper ones are
    dropped, as is any incomplete key or value. Returns None if `text` is already complete.
    """
    # Python accepts NaN and Infinity, which are not valid JSON. Passing them to `int` rejects them.
    skip_value = json.JSONDecoder(parse_int=len, parse_constant=int).raw_decode
    pos = _WHITESPACE_RE.match(text).end()
    bracket_stack = ""
    if not text.startswith("{", pos):
        return None
    while not _TRUNCATED_SCALAR_RE.fullmatch(text, pos):
        try:
            pos, separator_re = skip_value(text, pos)[1], _COMMA_RE
        except RecursionError:
            return None
        except ValueError:
            if text[pos] not in _CLOSING_BRACKETS:
                return None
            pos, separator_re, bracket_stack = (
                pos + 1,
                _WHITESPACE_RE,
                _CLOSING_BRACKETS[text[pos]] + bracket_stack,
            )
        if len(bracket_stack) <= max_depth:
            prefix_end, suffix = pos, bracket_stack
        next_match = separator_re.match(text, pos)
        if next_match and bracket_stack.startswith("}"):
            next_match = _KEY_RE.match(text, next_match.end())
        if not next_match or not 0 < len(bracket_stack) <= MAX_NESTING_DEPTH:
            return None
        pos = next_match.end()
    return text[:prefix_end] + suffix
