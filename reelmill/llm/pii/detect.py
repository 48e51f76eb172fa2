"""Detect and redact PII spans in each document without shuffling rows.

Base spans are always kept. Any other candidate is added if the model selects it and no selected span already covers
it. Among identical spans, the one with the highest probability takes precedence.

Null or empty text has no spans and is unchanged by redaction. Every input row produces one output row, including
duplicates and null ids. Empty input gives an empty result. Other columns are ignored, or passed through by `redact`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reelmill.llm.arrays import replace_spans, let, merged, prefix_scan
from reelmill.llm.pii.candidates import KINDS, find_candidates
from reelmill.llm.pii.features import features_of
from reelmill.llm.pii.model import SpanModel
from reelmill.llm.rows import select_with_barrier, row_struct
from reelmill.llm.words import text_or_empty
from reelmill.operators.sizing import ensure_parallelism


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each doc_id and its spans (kind, start, end, is_base, probability), sorted by KINDS order, then start."""
    return _with_spans(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "spans"
    )


def redact(docs: DataFrame, model: SpanModel, mask: str = "[REDACTED]") -> DataFrame:
    """Return all rows, replacing each merged PII span in the text with `mask`."""
    text = col("row.text")
    characters = split(text, "")
    masked = when(size("spans") == 0, text).otherwise(
        replace_spans(characters, merged(col("spans")), mask)
    )
    return (
        _with_spans(docs, model)
        .select(col("row").withField("text", masked).alias("row"))
        .select("row.*")
    )


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    def to_scored_span(candidate: Column, probability: Column) -> Column:
        return candidate.dropFields("value", "before", "after").withField(
            "probability", probability
        )

    texts_df = ensure_parallelism(docs).select(
        row_struct(docs), text_or_empty().alias("text")
    )
    candidates_df = select_with_barrier(
        texts_df, "row", find_candidates(col("text")).alias("candidates")
    )
    features_df = candidates_df.withColumn(
        "described", transform("candidates", features_of)
    )
    scored = zip_with("candidates", model.probabilities("described"), to_scored_span)
    selected = F.filter(
        scored,
        lambda span: span["is_base"] | model.selects(span["kind"], span["probability"]),
    )
    return select_with_barrier(
        features_df, "row", _sort_by_kind(_drop_covered_spans(selected)).alias("spans")
    )


def _drop_covered_spans(spans: Column) -> Column:
    def keep_outermost(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span["is_base"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return let(
        _sort_spans(
            spans,
            lambda span: [
                span["start"],
                -span["end"],
                ~span["is_base"],
                -span["probability"],
            ],
        ),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: keep_outermost(ordered, max_ends),
        ),
    )


def _sort_by_kind(spans: Column) -> Column:
    return _sort_spans(
        spans,
        lambda span: [array_position(lit(list(KINDS)), span["kind"]), span["start"]],
    )


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    return sort_array(
        transform(spans, lambda span: struct(*sort_keys(span), span.alias("span")))
    )["span"]
