"""Small edge-case tables with skewed keys: one id, title and actor each account for about a third of the rows.

All data is synthetic, including the intentionally malformed dates and JSON lines.
"""

import datetime
import json
import math
import random

from reelmill.schemas import JSON_KEYS

NAMES = [
    "Ann Lee",
    "ann  lee",
    " ANN LEE ",
    "Zoë",
    "Zoë",
    "",
    " ",
    None,
    'Bo "B" Ray',
    "王 芳",
    "\U0001f3ac",
]
NAMES += ["Ａ", *(f"Person {i}" for i in range(22))]
TITLES = [
    "Hit",
    "hit ",
    "",
    None,
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "slash\\",
    " padded ",
    "Ann Lee",
    "#1",
]
TITLES += [f"Title {i}" for i in range(14)]
IDS = [7, None, -1, 0, 2**53 + 1, 2**63 - 1, *range(10, 45)]
DATE_STRINGS = [
    "2024-03-01",
    "2024-03-09",
    "1999-12-31",
    "0001-01-01",
    "1582-10-10",
    None,
    "",
    "2024-02-30",
    "2024-1-5",
]
DATE_STRINGS += ["0000-01-01", " 2024-03-01", "2024-03-01\n", "２０２４-03-01"]
TIMESTAMP_STRINGS = [
    "2024-03-10T02:30:00Z",
    "1969-12-31T23:59:59.999Z",
    "1709251200000",
    "-86400000",
    "0",
    None,
    "",
    "+5",
]
TIMESTAMP_STRINGS += [
    "2024-03-01",
    "2024-03-01T24:00:00Z",
    "2023-02-29T00:00:00Z",
    "253402300800000",
    "9" * 25,
]
TIMESTAMPS = [
    datetime.datetime(*parts)
    for parts in [(2023, 6, 1), (2023, 6, 4, 23, 59, 59, 999_999), (2024, 3, 10, 2, 30)]
]
RELEASE_DATES = [
    *TIMESTAMPS,
    datetime.datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime.datetime(1923, 1, 1),
    None,
]
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    '[{"id": 7}]',
    '{"id": 7',
    '{"id": 7} x',
    '{"id": 7}{"id": 8}',
]
MALFORMED_LINES += ["{'id': 7}", '{"id": 7}, 5', '{"id": 7}]']
EDGE_CASE_LINES = [
    "{}",
    ' {"id": 1, "id": 11, "Title": "other key", "": 0} ',
    '{"id": "12", "title": 12, "vote_count": 1.5, "cast": {"a": 1}, "created_at": 5}',
    '{"id": 12.0, "title": ["x"], "vote_count": true, "cast": [1, null, "x", {}], "release_date": {"$date": null}}',
    '{"id": 9223372036854775808, "title": "\\u00e9\\ud83c\\udfac", "cast": "[]", "created_at": {"$date": 1.5}}',
]

# Synthetic API response bodies, most of them intentionally malformed or unusual.
RAW_PAGES = [
    '{"results": [null, 3, {"id": "501"}, {"id": 1e3}, {"id": 9223372036854775808}, {"id": 502, "a": 1, "a": null}]}',
    '{"results": [{"id": 503, "Title": "\\u00e9\\n", "a.b": {"c": [9007199254740993, 0.1]}, "cast": 1, "": true}]}',
    '{"results": [{"id": 502, "later": 1}, {"id": 504, "vote_count": "n/a", "title": 7}], "success": "false"}',
    '{"success": false, "results": [{"id": 505}]}',
    '{"results": [{"id": 506}]} trailing',
    '{"results": {"id": 507}}',
    "<html>",
    None,
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    generator = _RowGenerator(1)
    edges = [(generator.skewed(NAMES), generator.skewed(TITLES)) for _ in range(110)]
    edges += [
        (f"Chain {i + offset}", f"Link {i}") for i in range(3) for offset in (0, 1)
    ]
    edges += [(name, title) for name in NAMES[-3:] for title in ("Twin", "Twin II")]
    lines = (
        [generator.export_line() for _ in range(40)] + MALFORMED_LINES + EDGE_CASE_LINES
    )
    return {
        "feed_pages": generator.with_copies(
            [generator.page(fetch_id) for fetch_id in range(70)]
        ),
        "credit_responses": generator.with_copies(
            [generator.response(fetch_id) for fetch_id in range(100, 190)]
        ),
        "stored_movies": [generator.document(doc_id) for doc_id in range(-3, 37)],
        "export_lines": [
            {"line_id": line_id, "body": body} for line_id, body in enumerate(lines)
        ],
        "lake_movies": generator.with_copies(
            [generator.movie(TIMESTAMP_STRINGS, TIMESTAMP_STRINGS) for _ in range(40)]
        ),
        "warehouse_movies": generator.with_copies(
            [generator.movie([*TIMESTAMPS, None], RELEASE_DATES) for _ in range(70)]
        ),
        "cast_rows": generator.with_copies(
            [generator.delivered_row() for _ in range(120)]
        ),
        "movie_nodes": [
            {"title": title}
            for title in generator.choices([*TITLES, "Alone"], k=30)
            if title is not None
        ],
        "actor_nodes": [
            {"name": name}
            for name in generator.choices([*NAMES, "Alone"], k=40)
            if name is not None
        ],
        "acted_in": [
            {"actor": actor, "title": title}
            for actor, title in edges
            if None not in (actor, title)
        ],
        "service_pages": [
            {
                "answer_id": response_id,
                "run_date": datetime.date(2024, 3, 15),
                "page": 1,
                "http_status": 200,
                "body": body,
            }
            for response_id, body in enumerate(RAW_PAGES)
        ],
    }


class _RowGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=8) + rows[-1:] * 12
        self.shuffle(rows)
        return rows

    def some(self, element_factory) -> list | None:
        size = self.choice([None, 0, 1, 3, 4, 6])
        return (
            None
            if size is None
            else [
                None if self.random() < 0.1 else element_factory() for _ in range(size)
            ]
        )

    def fields(self) -> dict:
        return {
            "id": self.skewed(IDS),
            "title": self.skewed(TITLES),
            "original_title": self.skewed(TITLES),
            "original_language": self.skewed(["en", "EN", "ja", "", None]),
            "media_type": self.skewed(["movie", "tv", "", None, "a/b=c"]),
            "overview": self.choice(
                [
                    "A ghost haunts a ship.",
                    "Two cooks fall in love. " * 40,
                    "\t",
                    "",
                    None,
                ]
            ),
            "genre_ids": self.some(lambda: self.choice([12, 18, 35, 2**53 + 1])),
            "popularity": self.choice(
                [
                    self.uniform(0, 90),
                    self.uniform(0, 9),
                    0.0,
                    -0.0,
                    math.nan,
                    math.inf,
                    None,
                ]
            ),
            "vote_average": self.choice(
                [0.0, 6.5, 7.25, 10.0, 10.5, -1.0, math.nan, None]
            ),
            "vote_count": self.choice([0, 9, 50, 800, 2**40, -3, None]),
            "video": self.choice([True, False, None]),
        }

    def person(self) -> dict:
        return {
            "person_id": self.choice([None, *range(25)]),
            "name": self.choice(NAMES),
            "original_name": self.skewed(NAMES),
            "known_for_department": self.choice(["Acting", "", None]),
            "job": self.skewed(["Director", "director", "", None]),
            "billing": self.choice([None, 0, 1, 2]),
        }

    def credits(self) -> dict:
        return {
            "cast_list": self.some(self.person),
            "crew_list": self.some(self.person),
        }

    def movie(self, created_at_values: list, release_date_values: list) -> dict:
        dates = {
            "created_at": self.choice(created_at_values),
            "release_date": self.choice(release_date_values),
        }
        return self.fields() | self.credits() | dates

    def document(self, doc_id: int) -> dict:
        raw_dates = {
            "created_at_text": self.skewed(DATE_STRINGS),
            "release_date_text": self.choice(DATE_STRINGS),
        }
        movie = self.movie([*TIMESTAMPS, None, None], [*RELEASE_DATES, None])
        return movie | raw_dates | {"doc_id": doc_id, "id": self.skewed(IDS[::-1])}

    def fetch(self, fetch_id: int) -> dict:
        fetched_at = datetime.datetime(2024, 3, 10, 1, 45) + datetime.timedelta(
            minutes=2.5 * self.randrange(20)
        )
        landed_at = fetched_at + datetime.timedelta(
            seconds=self.choice([1, 3_600, 3_600.000_001, 250_000])
        )
        return {
            "fetch_id": fetch_id,
            "fetched_at": fetched_at,
            "landed_at": landed_at,
            "feed_id": self.choice([1, 2]),
        }

    def page(self, fetch_id: int) -> dict:
        return self.fetch(fetch_id) | {
            "run_date": datetime.date(2024, 3, self.choice([1, 9, 10, 11])),
            "page": self.choice([0, 1, 1, 2, 2, 3, 4, 5, 24, 25, 26]),
            "success": self.choice([None] * 7 + [True, False]),
            "results": self.some(
                lambda: self.fields() | {"release_date": self.skewed(DATE_STRINGS)}
            ),
        }

    def response(self, fetch_id: int) -> dict:
        movie_id = self.skewed(
            [candidate_id for candidate_id in IDS if candidate_id is not None]
        )
        payload_id = self.choice([movie_id] * 6 + [99, None])
        return (
            self.fetch(fetch_id)
            | self.credits()
            | {"movie_id": movie_id, "id": payload_id}
        )

    def export_line(self) -> str:
        extended_json_dates = [
            {"$date": value}
            for value in (
                *TIMESTAMP_STRINGS,
                1709251200000,
                -1,
                {"$numberLong": "-86400000"},
            )
        ]
        movie = self.movie(extended_json_dates + DATE_STRINGS, extended_json_dates)
        movie |= {"popularity": 1.5, "vote_average": 7}
        return json.dumps({JSON_KEYS[name]: value for name, value in movie.items()})

    def delivered_row(self) -> dict:
        edge = {
            "actor": self.skewed([*NAMES, "New Face"]),
            "title": self.skewed([*TITLES, "New Title"]),
        }
        return edge | {
            "delivery_id": self.randrange(5),
            "exported_at": self.choice(TIMESTAMPS),
            "id": "1.23E8",
        }
