import random
from collections import Counter

import pytest

from reelmill.llm import queries
from reelmill.llm.mixing import (
    MixConfig,
    weights_by_name,
    mix,
    plan_mix,
    cyclic_weights,
)
from reelmill.llm.production import MIX
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    documents,
    split_on_whitespace,
    read_table_rows,
    count_row_occurrences,
)


def compute_source_targets(rows: list[dict]) -> dict:
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_on_whitespace(row["text"]))
    sorted_sources = sorted(
        word_counts, key=lambda source: (source is None, source or "")
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * word_counts.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source
                for source in targets
                if targets[source] > 2 * word_counts[source]
            ]
        ):
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * word_counts[source]
            del weights[source]


def assert_matches_mixture_targets(plan: list[dict], rows: list[dict]) -> None:
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (row["doc_id"], len(split_on_whitespace(row["text"]))) for row in rows
    )
    for source, target in compute_source_targets(rows).items():
        source_rows = [row for row in plan if row["source"] == source]
        source_size = sum(row["size"] for row in source_rows)
        assert all(
            (row["source_size"], row["target"]) == (source_size, pytest.approx(target))
            for row in source_rows
        )
        assert all(
            abs(row["copies"] - target / max(source_size, 1)) < 1 for row in source_rows
        )
        assert abs(
            sum(row["copies"] * row["size"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)


def make_skewed_documents() -> list[dict]:
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "é", "￿", "😀", "", None], [9, 1, 1, 2, 1, 1, 3], k=900
    )
    rows = [
        make_document(i, "word " * int(rng.paretovariate(1.5) * 99), source)
        for i, source in enumerate(sources)
    ]
    return (
        rows
        + make_edge_case_documents()
        + [make_document(1000, "", "wordless")]
        + [make_document(1001, "the same row", "hot")] * 300
    )


def test_source_mix_matches_mixture_targets(spark, larger_dir):
    rows = read_table_rows(larger_dir)
    source_by_id = {row["doc_id"]: row["source"] for row in rows}
    plan = [
        row.asDict() | {"source": source_by_id[row.doc_id]}
        for row in queries.source_mix(spark, larger_dir).collect()
    ]
    assert_matches_mixture_targets(plan, rows)
    assert all(row["taken"] == row["copies"] * row["size"] for row in plan)


def test_mix_is_independent_of_partitioning_for_skewed_and_edge_case_rows(
    spark, at_scale
):
    rows = make_skewed_documents()
    plan = [row.asDict() for row in plan_mix(documents(spark, rows), MIX).collect()]
    assert_matches_mixture_targets(plan, rows)

    docs_df = documents(spark, rows[::-1]).repartition(5)
    mixed_df = mix(docs_df, MIX)
    assert mixed_df.columns == docs_df.columns
    assert count_row_occurrences(mixed_df, "doc_id") == Counter(
        (row["doc_id"],) for row in plan for _ in range(row["copies"])
    )


def test_mix_applies_named_weights_and_varies_by_seed(spark):
    docs_df = documents(
        spark, [make_document(i, "ten words " * 5, "abc"[i % 3]) for i in range(300)]
    )
    configs = (
        MixConfig(weights_by_name({"a": 4, "b": 1}), volume=0.5, seed=seed)
        for seed in (0, 1)
    )
    first_sample, second_sample = (
        count_row_occurrences(mix(docs_df, config), "source", "doc_id")
        for config in configs
    )
    assert Counter(source for source, _ in first_sample.elements()) == {
        "a": 120,
        "b": 30,
    }
    assert first_sample != second_sample


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert mix(documents(spark, []), MIX).isEmpty()
    with pytest.raises(ValueError):
        MixConfig(cyclic_weights(1), max_epochs=0)
