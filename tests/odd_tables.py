"""Generate small test tables by sampling from pools of edge-case values.

All data is synthetic, including the forum text and malformed JSON. IDs have low cardinality
so that ties, duplicates and orphaned foreign keys are common.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, time, timedelta
from random import Random

from chartroom.functions.audio import FEATURES
from tests.support import Record

ARTISTS = ["a", "A", "b", "c", "d", "e", "f", "g", "é", "😀", "～", '"b"', ""]
TRACKS = [*(f"t{number}" for number in range(30)), "T1", " t1", ""]
ALBUMS = [f"l{number}" for number in range(8)]
POSTS = ["p1", "p1", "p1", "P1", "p2", "p3", "p4", "p5", "p,6", 'p"7', "type", ""]
COUNTRIES = ["US", "US", "US", "KR", "kr", "FR", "NA", ""]
NAMES = [
    "Mina",
    "MINA",
    "Mina Sol",
    "J.Lee",
    "Sol",
    "Sol Sol",
    "별빛",
    "!!!",
    "",
    "NA",
    None,
]
CREDITS = [
    "Mina",
    "Mina, Sol",
    "Sol, Sol",
    ", Mina, ",
    "Mina,Sol",
    " Sol",
    "'Lee'",
    "",
    None,
]
TITLES = [
    "Up",
    "up",
    "NA",
    "null",
    "''a \"b\" c''",
    "\"'x'\"",
    " a,\r\nb\\",
    "😀",
    "～",
    "",
    None,
]
GENRES = ["k-pop", "k-pop", "k-rap", "korean r&b", "K-Pop", "k-pop ", "jazz", "", None]
WORDS = [
    *[
        "mina",
        "Mina-Sol",
        "SOL",
        "j lee",
        "minasol",
        "별빛",
        "don't",
        "tour",
        "Tour!",
        "x²",
        "_",
    ],
    *[
        "https://a.example/b~c#d",
        "Https://a.example",
        "(http://mina)",
        "http://",
        "e\u0301",
    ],
    *[
        "É",
        '"q"',
        "a,b",
        "\\",
        "❤\ufe0f",
        "a\u200bb",
        "\x00",
        "\ufeff",
        "NA",
        "null",
        "#1",
    ],
]
WHITESPACE = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "\u2028",
]
THURSDAYS = [
    *(date(2022, 6, 23) + timedelta(weeks=week) for week in (0, 1, 2, 5, 6)),
    *(date(2023, 4, 20) + timedelta(weeks=week) for week in (0, 1, 2, 3, 4, 6, 7, 10)),
]
CHART_DATES = [*THURSDAYS, date(2022, 6, 29), date(2023, 5, 17), date(2023, 7, 1), None]
FORUM_RUN_DATES = [date(2023, 6, day) for day in (24, 25, 27)]
CATALOG_RUN_DATES = [date(2023, 7, 1), date(2023, 7, 8), date(2023, 7, 8)]

# 02:30 on the date of New York's DST gap, when that hour is skipped, in both UTC and Seoul time.
DST_GAP_TIMESTAMP = 1_678_588_200
BASE_TIMESTAMPS = [
    DST_GAP_TIMESTAMP,
    DST_GAP_TIMESTAMP - 9 * 3600,
    DST_GAP_TIMESTAMP + 7 * 86_400,
    1_680_306_300,
]
GAP_SECONDS = [0, 0, 1, -1, 1_800, 1_801, 3_600, 3_601, 86_399, 86_400]


class EdgeCaseTableGenerator:
    """Generate all twelve tables deterministically from a seed."""

    def __init__(self, seed: int):
        self.chance = Random(seed)
        self.pick = self.chance.choice

    def tables(self) -> dict[str, list[Record]]:
        """Return generated rows keyed by table name."""
        return {
            "chart_downloads": self.repeat(self.download, 400),
            "api_responses": [
                self.response(row_id) for row_id in self.shuffled(range(200))
            ],
            "forum_posts": [self.post(row_id) for row_id in self.shuffled(range(90))],
            "forum_comments": self.repeat(self.comment, 300),
            "country_weekly_chart": self.repeat(self.entry, 900) + self.lone_entries(),
            "global_weekly_chart": self.repeat(self.entry, 80),
            "global_yearly_chart": self.repeat(self.daily_entry, 60),
            "artist_data": self.repeat(self.artist, 16),
            "album_data": [self.album(album_id) for album_id in ALBUMS[1:]],
            "track_data": [self.track(track_id) for track_id in TRACKS[3:]],
            "audio_data": [self.audio(track_id, odd=True) for track_id in TRACKS[:-5]],
            "global_famous_audio_data": self.repeat(self.famous_audio, 20),
        }

    def shuffled(self, values) -> list:
        return self.chance.sample(list(values), len(values))

    def repeat(self, row_factory, num_rows: int) -> list[Record]:
        rows = [row_factory() for _ in range(num_rows)]
        return self.shuffled(rows + rows[: num_rows // 8])

    def some(self, item_factory, max_length: int = 3) -> list | None:
        length = self.pick([None, *range(max_length + 1), *range(1, max_length + 1)])
        return None if length is None else [item_factory() for _ in range(length)]

    def text(self) -> str | None:
        parts = self.some(lambda: self.pick(WORDS) + self.pick(WHITESPACE), 6)
        return parts if parts is None else "".join(parts)

    def credit(self) -> Record | None:
        credit = {
            "id": self.pick([*ARTISTS, "unknown", None]),
            "name": self.pick(NAMES),
        }
        return self.pick([credit] * 9 + [None])

    def entry(self) -> Record:
        return {
            "rank": self.pick([1, 2, 3, 10, 11, None]),
            "track_id": self.pick([*TRACKS, *["t5"] * 15, "outside", None]),
            "artist_names": self.pick(CREDITS),
            "track_name": self.pick(TITLES),
            "peak_rank": self.pick([1, 2, None]),
            "previous_rank": self.pick([-1, 1, 2, None]),
            "weeks_on_chart": self.pick([1, None]),
            "streams": self.pick([0, -5, 5, 5, 700, 3_000_000_000, None]),
            "country_code": self.pick(COUNTRIES),
            "chart_date": self.pick(CHART_DATES),
        }

    def lone_entries(self) -> list[Record]:
        return [
            {"country_code": "XA", "track_id": "t4", "streams": 1},
            {"country_code": "XB", "track_id": "own", "chart_date": date(2023, 1, 5)},
        ]

    def daily_entry(self) -> Record:
        chart_date = self.pick(
            [*CHART_DATES[-4:], date(2017, 6, 29), date(2017, 6, 30)]
        )
        time_of_day = self.pick([time(), time(), time(23, 30)])
        return self.entry() | {
            "chart_date": chart_date and datetime.combine(chart_date, time_of_day)
        }

    def download(self) -> Record:
        editions = [
            "us-weekly",
            "US-weekly",
            "na-weekly",
            "global-weekly",
            "global-daily",
        ]
        chart_date = self.pick(["2023-06-29", "2023-07-01", "2023-07-06", "2023-06-31"])
        file_name = f"regional-{self.pick(editions)}-{chart_date}.csv"
        invalid_names = [
            f"{file_name}\n",
            file_name.upper(),
            f"x{file_name}",
            file_name.replace(".", " (1)."),
            "",
        ]

        def make_numeric_string() -> str | None:
            invalid_values = [
                "1,234",
                " 7",
                "7\n",
                "+7",
                "",
                "n/a",
                "٣",
                "1.0",
                "1234567890",
                "9" * 19,
            ]
            return self.pick(["1", "2", "-1", "007", None] * 25 + invalid_values)

        numeric_fields = (
            "rank",
            "peak_rank",
            "previous_rank",
            "weeks_on_chart",
            "days_on_chart",
        )
        return {
            "file_name": self.pick([file_name] * 40 + invalid_names),
            "downloaded_at": datetime(2023, 3, 12, 2, 30, 0, self.pick([1, 2, 2, 2])),
            "uri": self.pick(
                [f"music:track:{self.pick(TRACKS)}"] * 6 + ["t5", "a:", "", None]
            ),
            "artist_names": self.pick(CREDITS),
            "track_name": self.pick(TITLES),
            "source": self.pick(TITLES),
            **{field: make_numeric_string() for field in (*numeric_fields, "streams")},
        }

    def artist(self) -> Record:
        return {
            "id": self.pick(ARTISTS),
            "name": self.pick(NAMES),
            "genres": self.some(lambda: self.pick(GENRES)),
            "popularity": self.pick([0, 50, None]),
            "followers_total": self.pick([5, 5_000_000_000, None]),
            "images": self.some(
                lambda: self.pick([{"height": 1, "url": "u", "width": 2}, None])
            ),
        }

    def album(self, album_id: str) -> Record:
        return {
            "id": album_id,
            "name": self.pick(TITLES),
            "album_type": self.pick(["single", None]),
            "artists": self.some(self.credit),
            "release_date": self.pick(CHART_DATES),
            "release_date_precision": self.pick(["day", "day", "Day", "year", None]),
        }

    def track(self, track_id: str) -> Record:
        return {
            "id": track_id,
            "name": self.pick(["Up", "Up", "up", None]),
            "album_id": self.pick(ALBUMS[:-1]),
            "artists": self.some(self.credit),
            "available_markets": self.pick(
                [["KR", "US"], ["US", "KR"], [None], [], None]
            ),
            "duration_ms": self.pick([1000, 1000, None]),
            "explicit": self.pick([True, True, False, None]),
        }

    def audio(self, track_id: str, odd: bool = False) -> Record:
        row = {
            name: self.pick([0.0, 0.5, self.chance.random(), None]) for name in FEATURES
        }
        if odd:
            row["energy"] = self.pick([row["energy"]] * 9 + [math.nan, math.inf])
            row |= {"liveness": 0.1, "valence": None}
        return {"id": track_id, "key": self.pick([-1, None]), **row}

    def famous_audio(self) -> Record:
        return self.audio(self.pick(TRACKS), odd=True) | {
            "recorded_at": self.pick(CATALOG_RUN_DATES)
        }

    def api_object(self, endpoint: str) -> Record | None:
        if endpoint == "artist_search":
            record = self.artist() | {
                "followers": self.pick([{"total": 7, "href": "h"}, None])
            }
        elif endpoint == "artist_albums":
            dates = [
                "1999",
                "1999-05",
                "1999-05-03",
                "0001",
                "0000",
                "1999-02-30",
                "1999-5",
                "?",
            ]
            record = self.album(self.pick(ALBUMS)) | {"release_date": self.pick(dates)}
        elif endpoint == "album_tracks":
            record = self.track(self.pick(TRACKS[:20]))
        else:
            record = self.audio(self.pick(TRACKS))
        record |= {
            "external_urls": self.pick([{"web": "w"}, {}]),
            "extra": [1, {"é\n": 2.5}],
        }
        partial_record = {
            name: value for name, value in record.items() if self.chance.random() < 0.93
        }
        return self.pick([partial_record] * 12 + [partial_record | {"id": None}, None])

    def response(self, response_id: int) -> Record:
        endpoints = ["artist_search", "artist_albums", "audio_features", "famous_audio"]
        endpoint = self.pick([*endpoints, *endpoints, *["album_tracks"] * 4, "other"])

        def make_items() -> list | None:
            return self.some(lambda: self.api_object(endpoint), 4)

        def make_album() -> Record | None:
            return self.pick(
                [{"id": "other", "tracks": {"items": make_items()}}] * 5 + [{}, None]
            )

        body = {
            "artist_search": {"artists": {"items": make_items()}},
            "artist_albums": {"items": make_items()},
            "album_tracks": {"albums": self.some(make_album)},
        }.get(endpoint, {"audio_features": make_items()})
        text = json.dumps(
            body, indent=self.pick([None, 2]), ensure_ascii=self.pick([True, False])
        )
        malformed_bodies = [
            text[:-1],
            f"{text} x",
            f"{text}}}",
            text * 2,
            text.replace('"', "'"),
            "<p>",
            "",
        ]
        return {
            "response_id": response_id,
            "run_date": self.pick(CATALOG_RUN_DATES),
            "fetched_at": datetime(2023, 7, 8),
            "endpoint": endpoint,
            "requested_ids": self.pick(
                ["l1,l2,l3", "l4", f"l5,,x{response_id % 9}, l1", "", None]
            ),
            "status_code": self.pick([200] * 20 + [203, 429, None]),
            "body": self.pick(
                [text] * 50 + malformed_bodies + [f"[{text}]", "null", "7", "{}", None]
            ),
        }

    def moment(self) -> int | None:
        return self.pick(
            [self.pick(BASE_TIMESTAMPS) + self.pick(GAP_SECONDS)] * 9 + [None]
        )

    def post(self, fetch_id: int) -> Record:
        return {
            "fetch_id": fetch_id,
            "run_date": self.pick(FORUM_RUN_DATES),
            "type": self.pick(["hot", "new", "top"] * 4 + ["Hot", "top ", ""]),
            "id": self.pick([*POSTS, f"quiet{fetch_id}"]),
            "forum": self.pick(["one", "two"]),
            "title": self.text(),
            "body": self.text(),
            "url": self.text(),
            "score": self.pick([-3, 2_000_000_000, None]),
            "num_comments": self.pick([0, 9, None]),
            "created": self.moment(),
        }

    def comment(self) -> Record:
        deletion_markers = ["[removed]", "[deleted]", "[removed] ", "[Deleted]"]
        return {
            "post_id": self.pick([*POSTS, "unknown"]),
            "run_date": self.pick(FORUM_RUN_DATES),
            "body": self.pick([self.text()] * 14 + deletion_markers),
            "created": self.moment(),
        }
