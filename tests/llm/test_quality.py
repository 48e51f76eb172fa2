import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from reelmill.llm import queries, sql
from reelmill.llm.quality import BetaPrior, assess_quality, extract_domain, keep_good
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    make_edge_case_documents,
    make_document,
    documents,
    generate_text,
    split_on_whitespace,
    count_row_occurrences,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_quality_verdicts_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.quality_verdicts(spark, sample_dir), sql.QUALITY_VERDICTS, sample_dir
    )


def test_metrics_match_reference_on_edge_case_rows(spark, at_scale):
    repeated_text = generate_text(10, 15)
    rows = make_edge_case_documents() + [
        make_document(1, "a " * 8),
        make_document(2, "a " * 9),
        make_document(3, f"{repeated_text} {generate_text(11, 70)} {repeated_text}"),
        make_document(4, f"{repeated_text} {generate_text(11, 69)} {repeated_text}"),
        make_document(5, "one\n \n \none\none\r\n<two> & #3"),
        make_document(6, "again and again\n" * 30_000),
        make_document(7, generate_text(12, 19)),
        make_document(8, generate_text(12, 20)),
    ]
    expected = Counter(
        (row["doc_id"], *compute_expected_metrics(row["text"])) for row in rows
    )
    assert (
        count_row_occurrences(
            assess_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_drops_entire_low_quality_host_unless_sample_is_small(spark):
    host_stats = {f"fine{i}": (20, i % 4) for i in range(12)}
    host_stats |= {"bad": (40, 36), "small": (3, 2), None: (9, 8)}
    rows = [
        make_document(i, "short" if i < failures else generate_text(i, 30), host)
        for host, (count, failures) in host_stats.items()
        for i in range(count)
    ]
    docs_df = documents(spark, rows)
    filtered_df = keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert count_row_occurrences(filtered_df, "source") == {
        (host,): count - failures
        for host, (count, failures) in host_stats.items()
        if host != "bad"
    }


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = random.Random(0)
    sizes = rng.choices([2, 10, 200], k=5_000)
    host_stats = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in sizes
    ]
    prior = BetaPrior.fitted_to(
        spark.createDataFrame(host_stats, "documents long, failures long")
    )
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(20, rel=0.25),
    )


def test_supports_custom_rules_and_hosts_extracted_from_urls(spark):
    rows = [
        make_document(1, generate_text(1, 30), "https://WWW.Example.org/a?b"),
        make_document(2, generate_text(2, 90), "not an address"),
    ]
    quality_df = assess_quality(
        documents(spark, rows),
        extract_domain(col("source")),
        {"too_long": "n_words > 50"},
    )
    assert count_row_occurrences(quality_df, "host", "kept") == {
        ("example.org", True): 1,
        (None, False): 1,
    }


def test_handles_empty_input(spark):
    assert keep_good(documents(spark, [])).isEmpty()
