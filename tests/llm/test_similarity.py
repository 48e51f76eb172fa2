import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelmill.llm import queries
from reelmill.llm.similarity.forest import LshForest
from reelmill.llm.similarity.join import MAX_BROADCAST_CANDIDATES, SimilarityJoin
from reelmill.llm.similarity.tiles import TEXTS_PER_BLOCK
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    documents,
    generate_text,
    split_on_whitespace,
    read_table_rows,
    count_row_occurrences,
)


def compute_expected_similar_pairs(rows: list[dict]) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each row pair that scores at least 0.8, keyed by row indices."""
    tokenized_texts = [split_on_whitespace((row["text"] or "").lower()) for row in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    intersection_sizes = Counter(
        pair
        for row_indices in inverted_index.values()
        for pair in combinations(row_indices, 2)
    )
    similarities = {
        (a, b): count / (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
        for (a, b), count in intersection_sizes.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def compute_expected_clusters(rows: list[dict]) -> list[tuple]:
    """Cluster rows by connected components and return (doc_id, class_id, n_links, class_size) for each row."""
    edges = compute_expected_similar_pairs(rows)
    clusters = [{i} for i in range(len(rows))]
    for left, right in edges:
        if clusters[left] is not clusters[right]:
            for i in (merged_cluster := clusters[left] | clusters[right]):
                clusters[i] = merged_cluster
    degrees = Counter(i for pair in edges for i in pair)
    class_ids = [
        min({rows[i]["doc_id"] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row["doc_id"], class_ids[i], degrees[i], len(clusters[i]))
        for i, row in enumerate(rows)
    ]


def make_near_duplicate_documents() -> list[dict]:
    """Build a dense cluster, a transitive chain, pairs at and just below the threshold, and texts sharing boilerplate."""
    rng = random.Random(0)
    base_text = generate_text(30, 120)
    chain_words = generate_text(31, 200).split()
    pair_words = generate_text(32, 55).split()
    texts = [base_text] * 20 + [
        base_text.upper().replace(" ", "\n"),
        "two words",
        "Two  words",
        "two words more",
    ]
    for i in range(70):
        words = base_text.split()
        for pos in rng.sample(range(120), rng.randint(1, 3)):
            words[pos] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        " ".join(pair_words[:44]),
        " ".join(pair_words[:54]),
        " ".join(["other", *pair_words[:44], *generate_text(33, 10).split()]),
    ]
    texts += [
        f"{generate_text(34, 60)} {generate_text(100 + i, 20)}" for i in range(40)
    ]
    return [make_document(i, text) for i, text in enumerate(texts)]


def test_near_duplicate_classes_matches_brute_force(spark, larger_dir):
    actual = count_row_occurrences(
        queries.near_duplicate_classes(spark, larger_dir),
        "doc_id",
        "class_id",
        "n_links",
    )
    assert actual == Counter(
        row[:3] for row in compute_expected_clusters(read_table_rows(larger_dir))
    )


def test_handles_dense_clusters_chains_and_edge_case_rows_at_scale(
    spark, at_scale, configure
):
    configure(TEXTS_PER_BLOCK.key, 16)
    configure(MAX_BROADCAST_CANDIDATES.key, 0)
    rows = make_near_duplicate_documents() + make_edge_case_documents()
    docs_df = documents(spark, rows)
    join = SimilarityJoin(docs_df)
    expected = compute_expected_clusters(rows)
    assert count_row_occurrences(
        join.classes(), "doc_id", "class_id", "n_links", "class_size"
    ) == Counter(expected)

    deduplicated_df = join.first_of_each_class()
    assert deduplicated_df.columns == docs_df.columns
    member_counts = Counter((class_id, size) for _, class_id, _, size in expected)
    representative_ids = [
        (class_id,)
        for (class_id, size), count in member_counts.items()
        for _ in range(count // size)
    ]
    assert count_row_occurrences(deduplicated_df, "doc_id") == Counter(
        representative_ids
    )

    canonical_ids = dict(join.copies().filter("doc_id < 9000").collect())
    expected_pairs = {
        (canonical_ids[a], canonical_ids[b], similarity)
        for (a, b), similarity in compute_expected_similar_pairs(
            make_near_duplicate_documents()
        ).items()
    }
    actual_pairs = count_row_occurrences(
        join.links().filter("doc_id < 9000"), "doc_id", "other_id", "similarity"
    )
    assert actual_pairs == Counter(
        pair for pair in expected_pairs if pair[0] != pair[1]
    )


def test_dense_cluster_is_counted_and_deduplicated_with_linear_work(
    spark, configure, monkeypatch
):
    def verify_spy(join, plan, *args):
        verification_counts.append(plan.count)
        return original_verify(join, plan, *args)

    verification_counts = []
    original_verify = SimilarityJoin._verify
    monkeypatch.setattr(SimilarityJoin, "_verify", verify_spy)
    configure(TEXTS_PER_BLOCK.key, 16)
    near_duplicates = [
        make_document(i, f"{generate_text(40, 100)} {i}") for i in range(2_000)
    ]
    near_duplicates += [
        near_duplicates[7],
        make_document(2_000, generate_text(40, 118)),
    ]
    join = SimilarityJoin(
        documents(
            spark, near_duplicates + [make_document(2_001, generate_text(40, 135))]
        )
    )
    assert count_row_occurrences(join.classes(), "class_id", "n_links") == {
        (0, 2_001): 2_001,
        (0, 2_002): 1,
        (0, 1): 1,
    }
    assert count_row_occurrences(join.first_of_each_class(), "doc_id") == {(0,): 1}
    assert sum(verification_counts) < 8 * len(near_duplicates)


def test_lsh_forest_meets_target_recall_at_threshold_without_false_positives(spark):
    texts = [
        (2 * i + is_truncated, generate_text(i, 54 - 10 * is_truncated))
        for i in range(1_500)
        for is_truncated in (0, 1)
    ]
    forest = LshForest(recall=0.95, trees=8)
    buckets_df = forest.visits(
        forest.sign(spark.createDataFrame(texts, "text_id long, text string"))
    )
    candidates_df = buckets_df.join(buckets_df.toDF("other", "node"), "node").filter(
        "text_id < other"
    )
    pairs = candidates_df.select("text_id", "other").distinct().collect()
    assert all(left // 2 == right // 2 for left, right in pairs)
    assert 0.94 * 1_500 < len(pairs) < 1_500


def test_prefix_length_decreases_as_target_recall_increases():
    assert [
        LshForest(recall=recall).stop()[0] for recall in (0.9, 0.99999, 0.999999)
    ] == [7, 6, 5]
    assert LshForest().miss_probability(*LshForest().stop()) <= 1e-6
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2)


def test_handles_empty_input(spark):
    join = SimilarityJoin(documents(spark, []))
    assert join.classes().isEmpty() and join.first_of_each_class().isEmpty()
