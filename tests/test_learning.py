"""Tests that the models outperform their baselines on held-out data and have no target leakage."""

import datetime
import math
import random
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode, inline, lit, pmod, xxhash64

from reelmill.learning import queries
from reelmill.learning.identities import resolve_casts
from reelmill.operators.credits import get_latest_responses
from reelmill.schemas import CREDIT_RESPONSE, MOVIE
from reelmill.sources.tables import read_table
from tests import brute_force
from tests.builders import cast, create_df, response, write_table
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.odd_tables import make_edge_case_tables

CUTOFF = datetime.datetime(2023, 11, 1)

MOVIES_SQL = """
SELECT id, list_distinct(flatten(list(genre_ids))) AS genres, coalesce(min(created_at) < '2023-11-01', false) AS old,
       max(vote_average) FILTER (vote_count >= 10 AND vote_average BETWEEN 0 AND 10) AS rating,
       coalesce(bool_or(overview <> ''), false) AS described
FROM warehouse_movies WHERE id IS NOT NULL GROUP BY id
"""


def load_costars(table: str, data_dir: str) -> dict[str, set[str]]:
    edges_sql = f"SELECT actor, title FROM {table} WHERE actor IS NOT NULL AND title IS NOT NULL"
    return brute_force.find_costars(fetch_sql_rows(edges_sql, data_dir))


def test_genre_model_outperforms_most_frequent_baseline(spark, larger_dir):
    baseline_sql = f"SELECT mode(genre) FROM (SELECT unnest(genres) AS genre FROM ({MOVIES_SQL}) WHERE old AND described)"
    [(baseline_genre,)] = fetch_sql_rows(baseline_sql, larger_dir)
    holdout_sql = f"SELECT id, genres FROM ({MOVIES_SQL}) WHERE described AND NOT (old AND len(genres) > 0)"
    genres = dict(fetch_sql_rows(holdout_sql, larger_dir))
    predictions = collect_sorted_rows(queries.predict_movie_genres(spark, larger_dir))
    assert sorted(movie_id for movie_id, *_ in predictions) == sorted(genres)
    assert all(
        correct == (genre in genres[movie_id] if genres[movie_id] else None)
        for movie_id, genre, correct in predictions
    )
    accuracy = statistics.mean(
        correct for *_, correct in predictions if correct is not None
    )
    assert (
        accuracy
        >= statistics.mean(
            baseline_genre in labels for labels in genres.values() if labels
        )
        + 0.2
    )


def test_rating_model_outperforms_mean_baseline(spark, larger_dir):
    [(mean_rating,)] = fetch_sql_rows(
        f"SELECT avg(rating) FROM ({MOVIES_SQL}) WHERE old", larger_dir
    )
    holdout_rows = fetch_sql_rows(
        f"SELECT id, rating FROM ({MOVIES_SQL}) WHERE NOT old OR rating IS NULL",
        larger_dir,
    )
    predictions_df = queries.predict_movie_rating(spark, larger_dir)
    assert_same_rows(predictions_df.drop("predicted_rating"), holdout_rows)
    _, actual, predicted = zip(*collect_sorted_rows(predictions_df.dropna()))
    assert math.dist(actual, predicted) <= 0.93 * math.dist(
        actual, [mean_rating] * len(actual)
    )


@pytest.mark.parametrize(
    ("query", "prediction", "secrets"),
    [
        (queries.predict_movie_genres, "genre_id", {"genre_ids": [99]}),
        (
            queries.predict_movie_rating,
            "predicted_rating",
            {"vote_average": 1.0, "vote_count": 99, "popularity": 9.0},
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, tmp_path, at_scale, query, prediction, secrets
):
    movies = make_edge_case_tables()["warehouse_movies"]
    pre_cutoff_ids = {
        movie["id"] for movie in movies if (movie["created_at"] or CUTOFF) < CUTOFF
    }
    write_table(tmp_path / "given", "warehouse_movies", movies)
    perturbed_movies = [
        movie if movie["id"] in pre_cutoff_ids else movie | secrets for movie in movies
    ]
    write_table(tmp_path / "changed", "warehouse_movies", perturbed_movies)
    expected = collect_sorted_rows(
        query(spark, str(tmp_path / "given")).select("id", prediction)
    )
    assert expected and all(value is not None for _, value in expected)
    assert_same_rows(
        query(spark, str(tmp_path / "changed")).select("id", prediction), expected
    )


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_plot_recommendations_are_close_to_exact_top_k(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    overviews_sql = "SELECT id, min(overview) FROM warehouse_movies WHERE id IS NOT NULL AND overview <> '' GROUP BY id"
    ids, plots = zip(*fetch_sql_rows(overviews_sql, data_dir))
    term_freqs = [
        Counter(re.findall(r"[^\W_]+", unicodedata.normalize("NFC", plot).lower()))
        for plot in plots
    ]
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    vectors = np.array(
        [[counts[term] for term in doc_freqs] for counts in term_freqs]
    ) * np.log(len(ids) / np.array(list(doc_freqs.values())))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    similarities = vectors @ vectors.T * (1 - np.eye(len(ids)))

    scores_by_movie = defaultdict(list)
    for movie_id, rank, neighbor_id, similarity in collect_sorted_rows(
        queries.recommend_movies_by_plot(spark, data_dir)
    ):
        assert (
            0
            < similarity
            == pytest.approx(similarities[ids.index(movie_id), ids.index(neighbor_id)])
        )
        assert rank == len(scores_by_movie[movie_id]) + 1 and all(
            similarity <= score for score in scores_by_movie[movie_id]
        )
        scores_by_movie[movie_id].append(similarity)
    top_scores = np.sort(similarities)[:, -5:]
    assert sum(map(sum, scores_by_movie.values())) >= 0.95 * top_scores.sum()
    assert (
        np.mean(
            [len(scores_by_movie[movie_id]) for movie_id in ids]
            == (top_scores > 0).sum(axis=1)
        )
        >= 0.99
    )


def test_resolve_casts_disambiguates_shared_names_and_merges_spelling_variants(
    spark, at_scale
):
    def make_credit_response(movie_id: int, names_by_id: dict[int, str]) -> dict:
        members = [
            {"person_id": person_id, "original_name": name}
            for person_id, name in names_by_id.items()
        ]
        return response(movie_id, movie_id) | {"cast_list": members}

    responses = [
        make_credit_response(1, {1: "Ann", 3: "Bo"}),
        make_credit_response(2, {2: "Ann", 4: "Cy"}),
        make_credit_response(3, {1: "Ann"}),
    ]
    casts = {2: ["Ann"], 8: [" ANN", "Cy"], 9: ["Ann", "Di", "di", None]}
    movies_df = create_df(
        spark,
        MOVIE,
        [
            {"id": movie_id, "cast_list": cast(*names)}
            for movie_id, names in casts.items()
        ],
    )
    resolved_df = resolve_casts(movies_df, create_df(spark, CREDIT_RESPONSE, responses))
    expected = [
        (2, "Ann", "id:2", "same_movie"),
        (8, " ANN", "id:2", "colleagues"),
        (8, "Cy", "id:4", "only_bearer"),
        (9, "Ann", "id:1", "busiest_bearer"),
        (9, "Di", "name:di", "unknown"),
        (9, "di", "name:di", "unknown"),
    ]
    assert_same_rows(resolved_df.select("id", "actor", "person", "method"), expected)


def test_resolve_casts_is_accurate_on_held_out_credits(spark, larger_dir):
    responses_df = read_table(spark, larger_dir, "credit_responses")
    is_holdout = pmod(xxhash64("movie_id"), lit(4)) == 0
    movies_df = get_latest_responses(
        responses_df.filter(is_holdout), "cast_list"
    ).selectExpr("movie_id AS id", "'' AS title", "*")
    known_ids = {
        person_id
        for (person_id,) in collect_sorted_rows(
            responses_df.filter(~is_holdout).select(explode("cast_list.person_id"))
        )
    }
    resolved_df = resolve_casts(movies_df, responses_df.filter(~is_holdout)).select(
        "id", "actor", "person_id"
    )
    resolved_ids = {
        (movie_id, actor): person_id
        for movie_id, actor, person_id in collect_sorted_rows(resolved_df)
    }
    ground_truth = collect_sorted_rows(
        movies_df.select("id", inline("cast_list"))
        .select("id", "original_name", "person_id")
        .dropna()
    )
    matches = [
        resolved_ids[movie_id, name] == person_id
        for movie_id, name, person_id in ground_truth
        if name and person_id in known_ids
    ]
    assert statistics.mean(matches) > 0.97


def test_each_named_role_resolves_to_exactly_one_person(spark, odd_dir):
    roles_sql = """SELECT DISTINCT id, title, credit.original_name FROM warehouse_movies, unnest(cast_list) AS t(credit)
               WHERE trim(credit.original_name) <> ''"""
    resolved_df = queries.resolve_actor_identities(spark, odd_dir)
    assert_same_rows(
        resolved_df.select("id", "title", "actor"), fetch_sql_rows(roles_sql, odd_dir)
    )
    assert (
        resolved_df.select("person").distinct().count()
        == resolved_df.select("person", "person_name").distinct().count()
    )
