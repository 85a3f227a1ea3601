"""Verify that truncated JSON never parses as valid by truncating a synthetic document at every position."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from spinledger.operators.parsing import with_parsed_json
from spinledger.schemas import LANDED_DOCUMENT_SCHEMA

TRACKS = [
    {
        "artists": [{"name": 'é"\\'}, None],
        "duration_ms": -12,
        "explicit": False,
        "name": "One",
        "url": None,
    },
    {"artists": {"solo": True}, "duration_ms": 1.5e30, "name": "Two"},
]
DOCUMENT = {
    "fresh": True,
    "data": [{"local": False, "tracks": TRACKS, "release_date": None}],
    "market": "DK",
    "x": None,
}


def get_prefixes(text: str) -> list[str]:
    return [text[:length] for length in range(len(text))]


@pytest.mark.parametrize(
    "fields",
    [
        LANDED_DOCUMENT_SCHEMA,
        "data STRING",
        "data VARIANT",
        "data ARRAY<STRUCT<id: STRING>>",
    ],
)
def test_parses_only_complete_well_formed_json(spark, fields):
    valid_texts = [
        json.dumps(DOCUMENT, separators=(",", ":")),
        json.dumps(DOCUMENT, indent=1),
    ]
    malformed_texts = [
        text
        for valid_text in valid_texts
        for text in [
            *get_prefixes(valid_text),
            valid_text + "}",
            valid_text + " x",
            valid_text.replace("false", "no"),
        ]
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in valid_texts + malformed_texts], "text STRING"
    )
    parsed_df = with_parsed_json(texts_df, col("text"), fields, "parsed").filter(
        col("parsed").isNotNull()
    )
    assert sorted(row.text for row in parsed_df.select("text").collect()) == sorted(
        valid_texts
    )
