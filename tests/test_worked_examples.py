"""Test reports against hand-calculated results for a small catalogue."""

import datetime

import pytest

from reelmill.registry import QUERIES
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    cast,
    start_of_day,
    page,
    response,
    write_table,
)
from tests.compare import collect_sorted_rows

RELEASE_DATE = datetime.date(2000, 1, 1)
CAST_UPDATED_AT = start_of_day(DAY_1) + datetime.timedelta(seconds=12)
DIRECTOR_DEE_CREW = [{"job": "Director", "original_name": "Dee"}]

# PageRank of a title whose two actors have no other roles: 20 iterations of s = 0.15 + 0.85 * (3 - s), from s = 1.
DUO_PAGERANK_SCORE = 2.7 / 1.85 + (1 - 2.7 / 1.85) * 0.85**20


def movie(
    movie_id: int,
    title: str,
    original_title: str,
    votes: int,
    rating: float,
    genre_id: int,
    *actors: str,
) -> dict:
    return {
        "id": movie_id,
        "title": title,
        "original_title": original_title,
        "original_language": "en",
        "vote_count": votes,
        "vote_average": rating,
        "genre_ids": [genre_id],
        "cast_list": cast(*actors),
        "crew_list": DIRECTOR_DEE_CREW,
    }


def tables() -> dict[str, list[dict]]:
    pages = [page(1, 1, [1, 2, 2]), page(2, 2, None), page(3, 3, [3])]
    pages += [page(4, 1, [9], DAY_2), page(5, 1, [2, 1], DAY_2), page(6, 2, [3], DAY_3)]
    pages[0]["results"][0]["popularity"], pages[4]["results"][1]["popularity"] = (
        10.0,
        25.0,
    )
    responses = [
        response(11, 1, "Ann", "Bo"),
        response(12, 1, "Ann", "Cy") | {"crew_list": DIRECTOR_DEE_CREW},
    ]
    responses += [response(13, 2) | {"id": None}, response(14, 3, "Ann")]
    (
        responses[0]["cast_list"][0]["person_id"],
        responses[3]["cast_list"][0]["person_id"],
    ) = (1, 2)

    hit = movie(1, "Hit", "Hit", 100, 8.0, 18, "Ann", "Bo")
    flop = movie(3, "Flop", "der hit", 10, 9.0, 35, "Bo")
    dates = {
        "created_at": start_of_day(DAY_1),
        "release_date": start_of_day(RELEASE_DATE),
    }
    roles = [
        "Ann Hit",
        "Ann Hit",
        "Bo Hit",
        "Ann Flop",
        "Bo Flop",
        "Bo Late",
        "Cy Late",
        "Eve Duo",
        "Flo Duo",
    ]
    # The third line is intentionally truncated.
    lines = ['{"id": 1, "extra": []}', '{"id": "7"}', '{"id": 1']
    return {
        "feed_pages": pages,
        "credit_responses": responses,
        "stored_movies": [
            {"doc_id": 1, "id": 1, "release_date_text": "2024-02-30"},
            {
                "doc_id": 2,
                "id": 7,
                "created_at_text": "",
                "release_date_text": "2024-1-5",
            },
        ],
        "export_lines": [
            {"line_id": line_id, "body": body} for line_id, body in enumerate(lines, 1)
        ],
        "lake_movies": [hit | {"title": "Hit!"}, flop, {"id": 5}],
        "warehouse_movies": [
            hit | dates,
            movie(2, "Hit", " hit", 300, 4.0, 18, "Ann") | dates,
            {"id": 2, "title": "Hit", "original_title": "Der Hit"} | dates,
            flop | dates | {"created_at": start_of_day(DAY_3)},
            {
                "id": 4,
                "title": "Late",
                "cast_list": cast("Cy", "Ann"),
                "release_date": datetime.datetime(2007, 5, 5),
            },
        ],
        "movie_nodes": [
            {"title": title}
            for title in ("Hit", "Hit", "Flop", "Late", "Duo", "Unseen")
        ],
        "actor_nodes": [{"name": name} for name in ("Ann", "Bo", "Cy", "Flo")],
        "acted_in": [dict(zip(("actor", "title"), role.split())) for role in roles],
    }


def test_detects_hot_keys_when_cardinality_far_exceeds_counter_capacity(
    spark, tmp_path
):
    for part in range(4):
        names = (
            [f"Extra {part}-{i}" for i in range(24_713)]
            + ["Star"] * 250
            + ["Known"] * 25
            + ["Rare"] * 12
        )
        write_table(
            tmp_path,
            "cast_rows",
            [{"actor": name} for name in (names if part % 2 else names[::-1])],
        )
    hot_keys = collect_sorted_rows(
        QUERIES["approx_hot_graph_keys"](spark, str(tmp_path))
    )
    assert hot_keys == [
        ("Actor", "Known", pytest.approx(100, abs=50)),
        ("Actor", "Star", pytest.approx(1_000, abs=50)),
    ]
