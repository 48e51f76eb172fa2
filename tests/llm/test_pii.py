"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from reelmill.llm import queries
from reelmill.llm.pii.detect import find_personal_data, redact
from reelmill.llm.pii.examples import generate_synthetic_examples
from reelmill.llm.pii.model import SpanModel, fit_span_model
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    documents,
    read_table_rows,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": ("@", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        ".",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("", r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in BASE_DETECTORS.items()
        if text and required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_personal_data_preserves_base_spans_and_adds_only_secrets(spark, larger_dir):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, larger_dir).collect()
    }
    for row in read_table_rows(larger_dir):
        spans, actual = find_base_pii_spans(row["text"]), results_by_id.pop(
            row["doc_id"]
        )
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        counts = [sum(kind == name for kind, _, _ in spans) for name in BASE_DETECTORS]
        assert actual[1:6] == (
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        secret_spans = [
            "secret:{}:{}".format(*match.span(1))
            for match in re.finditer(r'(?i)token = "(\w{40})"', row["text"])
        ]
        assert actual.spans == ",".join(formatted_spans + secret_spans)
    assert not results_by_id


def test_base_spans_match_reference_regexes_on_edge_case_and_random_text(spark, model):
    rng = random.Random(0)
    fragments = (
        "a B 1 25 007 300 . . @ + - _ ( ) 😀 é \n 4111111111111111 10.0.0.1 a@b.c +49".split(
            " "
        )
        + [" "] * 2
    )
    rows = make_edge_case_documents() + [
        make_document(i, "".join(rng.choices(fragments, k=40))) for i in range(400)
    ]
    rows += [
        make_document(-1, "7" * 200_000),
        make_document(-2, "a@b" + ".c" * 50_000),
        make_document(-3, "1.2.3.4, " * 10_000),
    ]
    rows += [
        make_document(
            -4,
            "a@b.c_d@e.f 1.2.3.4.5.6.7.8 1.2.3.0000000000004 1.2.3.99999999999 4111-1111 1111-1111",
        )
    ]
    detections = find_personal_data(documents(spark, rows), model).collect()
    assert Counter(
        (row.doc_id, *(span[:3] for span in row.spans if span.is_base))
        for row in detections
    ) == Counter((row["doc_id"], *find_base_pii_spans(row["text"])) for row in rows)


def test_detects_pii_in_unseen_examples_with_calibrated_probabilities(spark, model):
    examples = generate_synthetic_examples(spark, 2_000, seed=1).collect()
    docs_df = documents(
        spark, [make_document(doc_id, row.text) for doc_id, row in enumerate(examples)]
    )
    detections = find_personal_data(docs_df, model).collect()
    true_spans = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row.spans
    }
    assert len(
        true_spans
        & {(row.doc_id, *span[:3]) for row in detections for span in row.spans}
    ) > 0.93 * len(true_spans)
    model_predictions = [
        (span.probability, (row.doc_id, *span[:3]) in true_spans)
        for row in detections
        for span in row.spans
        if not span.is_base
    ]
    mean_probability, precision = (
        sum(column) / len(model_predictions) for column in zip(*model_predictions)
    )
    assert precision > 0.95 and abs(mean_probability - precision) < 0.04


def test_reloaded_model_redacts_based_on_context(spark, model, tmp_path):
    hex_token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    expected_redactions = {
        "😀 Please call 212-555-0147 today.": "😀 Please call # today.",
        "jane@example.com or jane [at] example [dot] com": "# or #",
        f'api_key = "{hex_token}"': 'api_key = "#"',
        "Dial +1 (212) 555-0147": "Dial #",
    }
    non_pii_texts = [
        "Your order 212-555-0147 left on 2024-03-01.",
        f"Fixed in commit {hex_token}.",
        "",
        None,
    ]
    model.save(spark, str(tmp_path / "model.json"))
    docs_df = documents(
        spark,
        [
            make_document(i, text)
            for i, text in enumerate([*expected_redactions, *non_pii_texts])
        ],
    )
    redacted_df = redact(
        docs_df, SpanModel.load(spark, str(tmp_path / "model.json")), mask="#"
    )
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_handles_empty_input_and_rejects_insufficient_training_data(spark, model):
    assert find_personal_data(documents(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 1))
