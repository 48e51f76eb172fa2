"""Tests that plot recommendations return the exact top k, regardless of term frequency or overview length."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelmill.learning import nearest
from reelmill.learning.plots import similar_plots
from reelmill.schemas import MOVIE
from tests.builders import create_df
from tests.compare import assert_same_rows

# All overviews in this module are synthetic test data.


def copies() -> list[str]:
    """Return overviews ending in two duplicates whose terms each have a higher weight in 60 other overviews."""
    return ["storm"] * 60 + ["harbour"] * 60 + ["storm harbour"] * 2


def light_words() -> list[str]:
    """Return two long overviews, two unrelated ones, and one sharing only the long pair's lowest-weight term."""
    long_text = " ".join(f"word{index}" for index in range(30))
    return [f"{long_text} sea", f"{long_text} sea", "alone", "...", "sea voyage"]


def small_vocabulary(movies: int = 600, words: int = 40) -> list[str]:
    rng = random.Random(0)
    vocabulary = [f"word{index}" for index in range(words)]
    weights = [1 / (rank + 1) for rank in range(words)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 20)))
        for _ in range(movies)
    ]


def large_vocabulary() -> list[str]:
    return small_vocabulary(movies=1500, words=3000)


def assert_exact_top_k(spark, plots: list[str], places: int = 5) -> None:
    term_freqs = [
        Counter(term for term in plot.split() if term.isalnum()) for plot in plots
    ]
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    idf = np.log(len(plots) / np.array(list(doc_freqs.values())))
    vectors = (
        np.array([[counts[term] for term in doc_freqs] for counts in term_freqs]) * idf
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    similarities = vectors @ vectors.T * (1 - np.eye(len(plots)))
    expected = [
        (movie_id, rank, int(neighbor_id), float(scores[neighbor_id]))
        for movie_id, scores in enumerate(similarities)
        for rank, neighbor_id in enumerate(
            np.argsort(-scores.round(12), kind="stable")[:places], 1
        )
        if scores[neighbor_id] > 0
    ]
    movies_df = create_df(
        spark,
        MOVIE,
        [{"id": movie_id, "overview": plot} for movie_id, plot in enumerate(plots)],
    )
    assert_same_rows(similar_plots(movies_df, places), expected)


@pytest.mark.parametrize(
    "plots", [copies, light_words, small_vocabulary, large_vocabulary]
)
def test_recommendations_match_brute_force(spark, plots):
    assert_exact_top_k(spark, plots())


def test_recommendations_match_brute_force_with_tiling(spark, at_scale):
    assert_exact_top_k(spark, small_vocabulary(movies=80) + copies(), places=3)


def test_single_low_threshold_does_not_disable_candidate_pruning_in_tile(monkeypatch):
    num_vectors = 2000
    original_products = nearest._products
    pair_counts = []
    norms = np.linspace(0.3, 0.7, num_vectors).round(3)
    thresholds = np.append(0.0, np.full(num_vectors - 1, 0.4001))
    suffixes = {
        "vector": np.arange(num_vectors),
        "words": [[7]] * num_vectors,
        "weights": list(norms[:, None]),
        "reach": norms,
    }
    tile = pa.table(
        suffixes
        | {
            "floor": thresholds,
            "seeks": [True] * num_vectors,
            "offered": [True] * num_vectors,
        }
    )

    def spy_products(queries, candidates, *args):
        pair_counts.append(len(queries) * len(candidates))
        return original_products(queries, candidates, *args)

    monkeypatch.setattr(nearest, "_products", spy_products)
    actual = nearest._top_k_in_tile(tile, 5).to_pydict()
    top_indices = np.argsort(-norms, kind="stable")[:5]
    expected = [
        (i, j)
        for i in range(num_vectors)
        for j in top_indices
        if norms[i] * norms[j] > thresholds[i]
    ]
    assert sorted(zip(actual["vector"], actual["other"])) == sorted(expected)
    assert sum(pair_counts) < num_vectors**2 / 5
