from collections import Counter

import pytest

from reelmill.llm import queries, sql
from reelmill.llm.decontamination import (
    WINDOWS_PER_PASS,
    mask_overlaps,
    drop_contaminated,
    build_overlap_report,
)
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    make_edge_case_documents,
    make_document,
    documents,
    split_normalized_words,
    generate_text,
    count_row_occurrences,
)

PASSAGE_WORDS = generate_text(20, 25).split()
BENCHMARK_ITEMS = [
    (1, " ".join(PASSAGE_WORDS)),
    (1, " ".join(PASSAGE_WORDS)),
    (2, " ".join(PASSAGE_WORDS[5:15]).upper()),
    (3, "Three short words"),
    (4, "Äb"),
    (5, "again " * 10),
    (6, None),
    (7, " ... "),
    (None, "nameless item"),
]
CONTAMINATED_DOCUMENT = make_document(
    1, f"Before, {', '.join(PASSAGE_WORDS).title()}! After."
)
ROWS = make_edge_case_documents() + [
    CONTAMINATED_DOCUMENT,
    CONTAMINATED_DOCUMENT,
    make_document(1, "the same id, but clean"),
    make_document(2, " ".join(PASSAGE_WORDS[:9])),
    make_document(3, " ".join(PASSAGE_WORDS[:10] + ["gap"] + PASSAGE_WORDS[14:])),
    make_document(None, "it ends with three-short-WORDS"),
    make_document(4, "three short"),
    make_document(5, "äb"),
    make_document(6, "again " * 60_000),
    make_document(7, "a nameless item"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS words", "0 AS window"
    )


def compute_expected_overlap(text: str | None) -> tuple:
    words = split_normalized_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_normalized_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), str(sorted(matched_item_ids - {None}))


def test_benchmark_overlaps_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.benchmark_overlaps(spark, sample_dir),
        sql.BENCHMARK_OVERLAPS,
        sample_dir,
    )


@pytest.mark.parametrize("windows_per_pass", [1_000, 8])
def test_overlap_report_matches_brute_force_in_single_and_multiple_passes(
    spark, configure, at_scale, windows_per_pass
):
    configure(WINDOWS_PER_PASS.key, windows_per_pass)
    report_df = build_overlap_report(
        documents(spark, ROWS), benchmark(spark)
    ).selectExpr("*", "string(item_ids) AS items")
    expected = Counter(
        (row["doc_id"], *compute_expected_overlap(row["text"])) for row in ROWS
    )
    assert (
        count_row_occurrences(report_df, "doc_id", "n_words", "n_hit", "items")
        == expected
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    expected = Counter(
        (row["doc_id"], row["text"])
        for row in ROWS
        if not compute_expected_overlap(row["text"])[1]
    )
    assert count_row_occurrences(clean_df, "doc_id", "text") == expected


def test_mask_overlaps_preserves_surrounding_text(spark):
    rows = [
        CONTAMINATED_DOCUMENT,
        make_document(2, "three three short words short words"),
        make_document(3, None),
        make_document(4, " Clean! "),
    ]
    masked_df = mask_overlaps(documents(spark, rows), benchmark(spark))
    expected = {
        1: "Before, […] After.",
        2: "three […] short words",
        3: None,
        4: " Clean! ",
    }
    assert dict(masked_df.select("doc_id", "text").collect()) == expected


def test_handles_ngram_shared_by_all_benchmark_items(spark, at_scale):
    instruction = generate_text(21, 10)
    benchmark_df = benchmark(spark, [(i, f"{instruction} {i}") for i in range(500)])
    docs_df = documents(
        spark,
        [make_document(i, f"{instruction} then") for i in range(30)]
        + [make_document(30, "clean")],
    )
    assert count_row_occurrences(
        drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == {(30,): 1}
    report_df = build_overlap_report(docs_df, benchmark_df).selectExpr(
        "n_hit", "size(item_ids) AS items"
    )
    assert count_row_occurrences(report_df, "n_hit", "items") == {
        (10, 500): 30,
        (0, 0): 1,
    }


def test_handles_empty_input(spark):
    assert build_overlap_report(documents(spark, []), benchmark(spark)).isEmpty()
    assert (
        drop_contaminated(documents(spark, ROWS[-3:]), benchmark(spark, [])).count()
        == 3
    )
