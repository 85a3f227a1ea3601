"""Tests for salvaging quarantined files. All input files are synthetic and deliberately malformed."""

from __future__ import annotations

import json
import math
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinledger.functions.cut_json import repair_truncated_json
from spinledger.plans.loading.salvage import salvage_quarantined_files
from spinledger.plans.loading.sql import VALIDATE_LANDED_FILES
from tests.comparison import to_sorted_tuples, run_duckdb_query

WRITTEN_AT = datetime(2024, 9, 2, 23, 59, tzinfo=timezone.utc)
DAY = date(2024, 9, 2)

JSON_VALUES = st.recursive(
    st.sampled_from([None, True, False, 1.5, -2e-30])
    | st.integers(-20, 20)
    | st.text('a"\\é}],\n', max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('k"{', max_size=2), children, max_size=3),
    max_leaves=8,
)


def is_json_object_prefix(text: str) -> bool:
    """Return whether the text can be completed to a valid JSON object, by brute-forcing every kind of suffix."""
    for token_suffix in (
        "",
        '"',
        'n"',
        '0000"',
        "0",
        "rue",
        "ue",
        "e",
        "alse",
        "lse",
        "se",
        "ull",
        "ll",
        "l",
    ):
        brackets = re.sub(r'(?s)"(?:[^"\\]|\\.)*"|[^][{}"]+', "", text + token_suffix)
        while (reduced := brackets.replace("[]", "").replace("{}", "")) != brackets:
            brackets = reduced
        closing_brackets = brackets[::-1].translate(str.maketrans("[{", "]}"))
        for member_suffix in ("", ":0", '"":0') if brackets.startswith("{") else ():
            try:
                json.loads(
                    text + token_suffix + member_suffix + closing_brackets,
                    parse_constant=int,
                )
            except ValueError:
                continue
            return True
    return False


def parse_longest_valid_prefix(text: str) -> dict:
    """Parse the longest prefix that becomes valid JSON by closing the document, or its album array and the document."""
    for end in reversed([match.end() for match in re.finditer(r'["\][{}]|null', text)]):
        for suffix in ("}", "]}"):
            try:
                return json.loads(text[:end] + suffix, parse_float=Decimal)
            except ValueError:
                continue
    return {}


def build_reference_rows(
    file_name: str, text: str, validation_status: str
) -> list[tuple]:
    def get_list(parent, key: str) -> list:
        return (
            parent[key]
            if isinstance(parent, dict) and isinstance(parent.get(key), list)
            else []
        )

    def parse_duration(value) -> int | None:
        if type(value) in (int, Decimal) or (
            isinstance(value, str) and re.fullmatch("[0-9]+", value)
        ):
            return (
                duration_ms
                if -(2**31) <= (duration_ms := math.floor(Decimal(value))) < 2**31
                else None
            )
        return None

    def extract_track_fields(track: dict) -> tuple:
        artists = (
            [track["artists"]]
            if isinstance(track.get("artists"), dict)
            else get_list(track, "artists")
        )
        names = [
            artist["name"]
            for artist in artists
            if artist and artist.get("name") is not None
        ]
        return (
            track.get("name"),
            parse_duration(track.get("duration_ms")),
            ", ".join(names),
        )

    if validation_status in ("ok", "ignored", "empty") or (
        validation_status == "corrupt" and not is_json_object_prefix(text)
    ):
        return []
    document = (
        parse_longest_valid_prefix(text)
        if validation_status == "corrupt"
        else json.loads(text, parse_float=Decimal)
    )
    market, file_name_match = document.get("market"), re.fullmatch(
        r"(?s)new_releases_(.+)\.json", file_name
    )
    market = file_name_match[1] if market is None and file_name_match else market
    return [
        (
            album_pos,
            track_pos,
            validation_status,
            market,
            None if release_date is None else str(release_date),
            *extract_track_fields(track or {}),
        )
        for album_pos, album in enumerate(get_list(document, "data"))
        for track_pos, track in enumerate(get_list(album, "tracks"))
        for release_date in [album.get("release_date")]
    ]


@settings(max_examples=1500, deadline=None)
@given(st.dictionaries(st.text("ab", max_size=1), JSON_VALUES), st.data())
def test_repairs_only_valid_json_object_prefixes(document, data):
    text = json.dumps(document)
    text = text[: data.draw(st.integers(0, len(text)))]
    insert_pos = data.draw(st.integers(0, len(text)))
    text = (
        text[:insert_pos]
        + data.draw(st.sampled_from(["", *',:"\\[]{}0e. \n']))
        + text[insert_pos:]
    )
    repaired = repair_truncated_json(text, data.draw(st.integers(1, 3)))
    assert (repaired is not None) == is_json_object_prefix(text)
    assert repaired is None or isinstance(json.loads(repaired), dict)


@pytest.mark.parametrize("data_dir", ["small", "odd", "dirty"], indirect=True)
def test_salvaged_rows_match_python_reference(spark, data_dir):
    validated_files_sql = f"SELECT * FROM ({VALIDATE_LANDED_FILES}) JOIN landed_files USING (file_id, file_name)"
    expected = [
        (file["file_id"], *row, file["written_at"].astimezone(timezone.utc).date())
        for file in run_duckdb_query(validated_files_sql, data_dir).to_pylist()
        for row in build_reference_rows(
            file["file_name"], file["file_text"], file["verdict"]
        )
    ]
    assert (
        to_sorted_tuples(salvage_quarantined_files(spark, data_dir))
        == to_sorted_tuples(expected)
        != []
    )
