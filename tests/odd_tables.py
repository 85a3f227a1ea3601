"""Small synthetic test tables with ties, nulls, duplicates and malformed JSON.

Values are sampled from short lists so that key collisions and boundary cases occur often.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger.schemas import TABLE_SCHEMAS

MARKETS = ["DK", "NO", "SE", "dk", "É/"]
MARKETS_WITH_INVALID = [*MARKETS, "DK", "DK", "ZZ", ""]
NAMES = [
    "Ada",
    "ada",
    "A da",
    "Bo, Jr.",
    "Søren",
    "é",
    "é",
    "😀 Remix",
    "￮",
    'q"\\\t\n',
    "ReMIX 2",
    " ",
    "",
    None,
]
IDS = [
    "a",
    "A",
    "b",
    "c d",
    "e*~+/%",
    "é",
    "😀",
    "￮",
    "",
    *(f"id{index}" for index in range(9)),
]
RELEASE_DATES = [
    *(
        "2024-01-05",
        "2024-01-08",
        "2024-01-15",
        "2024-02-29",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
    *(
        "2024",
        "2024-02",
        "9999",
        "0000",
        "0000-01-01",
        "2024-13",
        "2024-02-30",
        "2024-1-5",
        "2024-01-05 ",
    ),
    *("2024-01-05\n", "２０２４", "05/01/2024", "", None),
]
DURATIONS = [
    1,
    29_999,
    30_000,
    180_000,
    182_000,
    184_001,
    186_001,
    600_000,
    2**31 - 1,
    -(2**31),
    -5,
    0,
    None,
]
MISTYPED_DURATIONS = ["201500", "", 1873.5, 2000.0, 2**31, True]
START = datetime(2024, 7, 28, 23, 59, 30, tzinfo=timezone.utc)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables are written empty and missing columns are null."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        runs = [
            {
                "run_id": run_id,
                "started_at": START + timedelta(days=self.pick([0, 0, 1, 7])),
            }
            for run_id in (9, 3, 5, 7, 1)
        ]
        listing_responses, track_responses = self.logs(
            [*runs[:-1], {"run_id": 99, "started_at": START}]
        )
        return {
            "markets": [
                {"market": code, "market_pos": self.pick([0, 1, 4])}
                for code in [*MARKETS, "XX"]
            ],
            "ingest_runs": runs,
            "listing_responses": listing_responses,
            "track_responses": track_responses,
            "landed_files": [self.landed_file(index) for index in range(70)],
            "market_documents": [self.document(index) for index in range(90)],
            "track_history": self.history(),
        }

    def rarely(self, probability: float = 0.1) -> bool:
        return self.random.random() < probability

    def some(self, factory, max_length: int):
        """Generate a random list that may be null, be empty or contain nulls."""
        if self.rarely():
            return None
        return [
            None if self.rarely(0.07) else factory()
            for _ in range(self.random.randint(0, max_length))
        ]

    def optional_id(self):
        return None if self.rarely() else self.pick(IDS)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + [row for row in rows if self.rarely(0.2)]
        self.random.shuffle(rows)
        return rows

    def thinned(self, fields: dict) -> dict:
        return {key: value for key, value in fields.items() if not self.rarely(0.06)}

    def json_track(self) -> dict:
        artists = self.some(
            lambda: self.thinned({"id": self.pick(IDS), "name": self.pick(NAMES)}), 3
        )
        return self.thinned(
            {
                "Name" if self.rarely(0.04) else "name": self.pick(NAMES),
                "duration_ms": self.pick(
                    MISTYPED_DURATIONS if self.rarely(0.07) else DURATIONS
                ),
                "artists": {"name": "Ada"} if self.rarely(0.03) else artists,
                "un.known": (
                    {"deep": [[1.5, None], {"items": "text"}, True]}
                    if self.rarely()
                    else None
                ),
            }
        )

    def json_album(self) -> dict:
        album = self.thinned(
            {
                "name": self.pick(NAMES),
                "release_date": self.pick([*RELEASE_DATES, 2024]),
                "gap": None,
            }
        )
        return {
            **album,
            "id": self.pick(IDS),
            **({"tracks": {"href": "old"}} if self.rarely() else {}),
        }

    def text(self, value, indent: int | None = None) -> str:
        """Serialise to JSON, occasionally returning truncated text, trailing content or a non-object."""
        text = json.dumps(value, indent=indent, ensure_ascii=self.rarely(0.5))
        if not self.rarely(0.15):
            return text
        truncated = text[: self.random.randrange(len(text))]
        return self.pick(
            [
                truncated,
                truncated,
                text[:-1],
                text + text,
                f"[{text}]",
                "",
                " \n",
                "null",
                "<html>Down</html>",
            ]
        )

    def logs(self, runs: list[dict]) -> tuple[list[dict], list[dict]]:
        listing_responses, track_responses = [], []
        for run in runs:
            for market in [*MARKETS, "ZZ"]:
                albums = [
                    self.json_album()
                    for _ in range(self.pick([0, 1, 3, 5, 11, 20, 52]))
                ]
                page = {"items": albums, "next": self.pick([None, "more", 5])}
                malformed_pages = [
                    None,
                    7,
                    {},
                    {"items": None},
                    {"items": {}},
                    {"items": [None]},
                    {"items": [*albums, {"id": 1}]},
                ]
                body = (
                    {}
                    if self.rarely(0.05)
                    else {
                        "albums": (
                            self.pick(malformed_pages) if self.rarely(0.2) else page
                        )
                    }
                )
                if not self.rarely():
                    listing_responses.append(
                        self.response(run, market, body, [200] * 9 + [429, 500, None])
                    )
                for position, album in enumerate(albums):
                    track_responses.extend(
                        self.attempts(run, market, position, album["id"])
                    )
        return self.with_repeats(listing_responses), self.with_repeats(track_responses)

    def attempts(
        self, run: dict, market: str, position: int, album_id: str
    ) -> list[dict]:
        rows = []
        for attempt in self.pick([[1], [1], [1], [1, 2], [1, 2], [2], []]):
            items = (
                self.pick([{"name": "x"}, "[oops", 3])
                if self.rarely(0.06)
                else self.some(self.json_track, 3)
            )
            body = {
                "items": items,
                "total": self.pick([0, 2, 30, "30", 2.5, None]),
                "next": self.pick([None] * 5 + ["u", 5]),
            }
            row = self.response(
                run, market, self.thinned(body), [200] * 5 + [429, 429, 404, None]
            )
            retry_after = self.pick(
                [
                    None,
                    "0",
                    "007",
                    "3",
                    "999999999",
                    "1000000000",
                    "1.5",
                    "3\n",
                    "٣",
                    "soon",
                ]
            )
            rows.append(
                {
                    **row,
                    "album_pos": position,
                    "attempt": attempt,
                    "album_id": album_id,
                    "retry_after": retry_after,
                }
            )
        return rows

    def response(self, run: dict, market: str, body: dict, statuses: list) -> dict:
        requested_at = run["started_at"] + timedelta(
            seconds=self.random.randrange(0, 400, 5), microseconds=self.pick([0, 0, 1])
        )
        status = self.pick(statuses)
        return {
            "run_id": run["run_id"],
            "market": market,
            "requested_at": requested_at,
            "logged_at": requested_at + timedelta(days=self.pick([0, 0, 0, 2, 40])),
            "status": status,
            "body": None if status is None or self.rarely(0.02) else self.text(body),
        }

    def landed_file(self, index: int) -> dict:
        def make_album() -> dict:
            tracks = (
                {"total": 2} if self.rarely(0.05) else self.some(self.json_track, 3)
            )
            return self.thinned({**self.json_album(), "tracks": tracks})

        market = self.pick(MARKETS_WITH_INVALID)
        payload_market = self.pick([None, "NO"]) if self.rarely(0.15) else market
        document = self.thinned(
            {
                "data": {} if self.rarely(0.03) else self.some(make_album, 3),
                "market": payload_market,
            }
        )
        text = json.dumps(document, indent=2, ensure_ascii=self.rarely(0.5))
        if self.rarely(0.15):
            text = self.pick(
                [text[: self.random.randrange(len(text))], text[:-1], "", " \n\t"]
            )
        return {
            "file_id": index * 7 % 71 - 3,
            "file_name": f"new_releases_{market}"
            + self.pick([".json"] * 8 + [".JSON", ".json.tmp"]),
            "written_at": START
            + timedelta(seconds=self.pick([0, 30, 31]), days=self.pick([0, 0, 20])),
            "file_text": text,
        }

    def document(self, index: int) -> dict:
        week = self.pick([0, 0, 1, 2, 3, 3, 4, 4])

        def make_artist() -> dict:
            return {
                "id": (
                    self.optional_id()
                    if self.rarely(0.2)
                    else f"x{self.random.randrange(400)}"
                ),
                "name": self.pick(NAMES),
            }

        def make_track() -> dict:
            return {
                "id": (
                    self.optional_id()
                    if self.rarely(0.3)
                    else f"t{self.random.randrange(150)}"
                ),
                "name": self.pick(NAMES[:7] if self.rarely(0.8) else NAMES),
                "duration_ms": self.pick(DURATIONS),
                "explicit": self.pick([True, False, None]),
                "artists": (
                    [{"id": "a"}] if self.rarely(0.4) else self.some(make_artist, 3)
                ),
            }

        def make_album() -> dict:
            return {
                "id": (
                    self.optional_id()
                    if self.rarely(0.6)
                    else f"w{week}-{self.random.randrange(9)}"
                ),
                "name": self.pick(["One"] * 6 + ["one", None]),
                "album_type": self.pick(["single"] * 8 + ["album", None]),
                "release_date": (
                    self.pick(RELEASE_DATES) if self.rarely(0.2) else "2024-07-26"
                ),
                "total_tracks": self.pick([2] * 9 + [None, -1]),
                "artists": self.some(make_artist, 2),
                "tracks": self.some(make_track, 4),
            }

        return {
            "doc_id": index * 37 % 97,
            "fetched_at": START + timedelta(weeks=week, seconds=self.pick([0, 30, 30])),
            "market": self.pick([*MARKETS_WITH_INVALID, None]),
            "data": self.some(make_album, 23 if self.rarely() else 4),
        }

    def history(self) -> list[dict]:
        tracks = [
            {
                "track_name": self.pick(NAMES),
                "duration_ms": self.pick(DURATIONS),
                "artists": self.pick(NAMES[:-1]),
            }
            for _ in range(70)
        ]
        snapshots, rows = {}, []
        for day_offset, n_copies in [
            (0, 1),
            (7, 2),
            (9, 1),
            (21, 6),
            (28, 1),
            (148, 1),
            (203, 1),
            (210, 3),
        ]:
            load_rows = []
            for market in [*dict.fromkeys(MARKETS_WITH_INVALID), None]:
                if market not in snapshots or self.rarely(0.6):
                    retained_rows = [
                        row for row in snapshots.get(market, []) if self.rarely(0.6)
                    ]
                    new_rows = [
                        {**self.pick(tracks), "release_date": self.pick(RELEASE_DATES)}
                        for _ in range(self.pick([0, 2, 12]))
                    ]
                    snapshots[market] = retained_rows + new_rows
                if not self.rarely(0.15):
                    load_rows += [
                        {
                            **row,
                            "market": market,
                            "load_date": date(2024, 1, 8) + timedelta(day_offset),
                        }
                        for row in snapshots[market]
                    ]
            rows += self.with_repeats(load_rows) * n_copies
        rows += [{**tracks[0], "market": "DK", "load_date": date(2024, 6, 4)}] * 450
        archived_row = {
            "market": "DK",
            "release_date": "2024-07-26",
            "artists": "",
            "load_date": date(2024, 7, 29),
        }
        return rows + [
            {**archived_row, "track_name": name, "duration_ms": duration}
            for name in NAMES[:4]
            for duration in DURATIONS
        ]
