import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import queries
from reelmill.llm.language.chains import ChainDistribution
from reelmill.llm.language.identify import fit_language_model, identify_languages
from reelmill.llm.language.model import LanguageModel
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    documents,
    read_table_rows,
    count_row_occurrences,
)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    labelled_rows = [
        make_document(row["doc_id"], row["text"], lang=row["lang"])
        for row in read_table_rows(sample_dir)
    ]
    return fit_language_model(
        documents(spark, labelled_rows + make_edge_case_documents()[:7])
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        paths = [list(path) for path in product(range(3), repeat=end - start) if path]
        path_scores = [
            scores[range(start, end), path].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[range(start, end), path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    distribution = ChainDistribution(scores, lengths, transitions)
    assert distribution.marginals() == pytest.approx(marginals, abs=1e-5)
    assert distribution.expected_transitions() == pytest.approx(
        transition_counts, abs=1e-5
    )


def test_document_languages_is_accurate_on_held_out_documents(spark, larger_dir):
    true_langs = {row["doc_id"]: row["lang"] for row in read_table_rows(larger_dir)}
    result = queries.document_languages(spark, larger_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_labels_words_in_code_switched_text(spark, larger_dir, model):
    unseen_rows = read_table_rows(larger_dir)[300:]
    excerpts = [
        (row["lang"], [word for word in row["text"].split() if word.isalpha()][40:52])
        for row in unseen_rows
    ]
    excerpts = [(lang, words) for lang, words in excerpts if len(words) == 12]
    text = " ".join(word for _, words in excerpts for word in words)
    segments = (
        identify_languages(documents(spark, [make_document(1, text)]), model)
        .first()
        .segments
    )
    labels = [
        segment.lang for segment in segments for _ in range(segment.start, segment.end)
    ]
    assert (
        np.mean(np.array(labels) == np.repeat([lang for lang, _ in excerpts], 12))
        > 0.95
    )
    assert (model.transitions.argmax(axis=1) == range(4)).all()


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    texts = pa.array(["the und", "la"])
    assert LanguageModel.load(spark, str(tmp_path)).predict(texts) == model.predict(
        texts
    )


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_documents() + [
        make_document(1, "12 + 3.4 — ½ ́"),
        make_document(2, "語"),
    ]
    result_df = identify_languages(documents(spark, rows), model).filter(
        "score BETWEEN 0 AND 1"
    )
    expected = Counter(
        (row["doc_id"], not any(map(str.isalpha, row["text"] or ""))) for row in rows
    )
    assert (
        count_row_occurrences(
            result_df.selectExpr("doc_id", "lang_pred = 'und' AS unknown"),
            "doc_id",
            "unknown",
        )
        == expected
    )
    assert count_row_occurrences(
        identify_languages(documents(spark, rows[:2]), model), "lang_pred", "score"
    ) == {("und", 0): 2}


def test_handles_single_language_and_empty_input(spark, model):
    docs_df = documents(
        spark,
        [make_document(1, "some words", lang="xx"), make_document(2, "123", lang="yy")],
    )
    assert count_row_occurrences(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred"
    ) == {("xx",): 1, ("und",): 1}
    empty_df = documents(spark, [])
    assert count_row_occurrences(
        identify_languages(docs_df, fit_language_model(empty_df)), "lang_pred"
    ) == {("und",): 2}
    assert identify_languages(empty_df, model).isEmpty()
