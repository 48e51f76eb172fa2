"""Licence scanning with a positional inverted index of rare words.

The first pass computes the document frequency of each template word. A template's rarest words are its anchors, which
are indexed with their offsets. The second pass looks up every document word in the index. Each posting gives a
candidate start position for its template, which matches if enough anchors appear at their expected offsets and all
key phrases occur nearby. Only matches are shuffled.

Null or empty text has no words, no labels and a score of 0. Every input row gets its own result, including duplicates
and null ids. Ties between equally rare words are broken by position in the template. Empty input gives an empty
result. Other columns are ignored.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode,
    forall,
    get,
    greatest,
    lit,
    map_filter,
    map_values,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from reelmill.llm.licences.templates import TEMPLATES, Template
from reelmill.llm.rows import select_with_barrier, document_key
from reelmill.llm.words import normalized_words, text_or_empty
from reelmill.operators.joins import salted_join
from reelmill.operators.sizing import ensure_parallelism
from reelmill.sources.scratch import MaterializedStep, materialize

# At least half of a notice's anchors must align. Its other words may fall up to SLACK_WORDS outside the expected span.
MAX_ANCHORS = 6
SLACK_WORDS = 8

_POSTING_SCHEMA = (
    "word string, offset int, template int, label string, is_base boolean, length int, needed int, "
    "anchors array<struct<word:string,offset:int>>, key_phrases array<string>, shares map<string,double>"
)


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.5
) -> DataFrame:
    """Return doc_id, n_words, the sorted distinct labels, the best score and the sorted matches for each document.

    Each match has a start (zero-based index into the normalized words), label, is_base and score. The score is the
    fraction of the template's words that were found, weighted by inverse document frequency (IDF).
    """
    spark = docs.sparkSession
    tokenized_docs = select_with_barrier(
        ensure_parallelism(docs.select("doc_id", "text")),
        document_key(),
        "doc_id",
        normalized_words(text_or_empty()).alias("words"),
    )
    template_rows = _tokenize_templates(spark, templates)
    vocabulary = sorted({word for template in template_rows for word in template.words})
    vocab_words = array_intersect("words", lit(vocabulary).cast("array<string>")).alias(
        "known"
    )
    doc_stats = MaterializedStep(
        tokenized_docs.select(
            "document",
            "doc_id",
            size("words").cast("long").alias("n_words"),
            vocab_words,
        )
    )
    doc_freq = dict(
        doc_stats.rows.select(explode("known").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    idf = {
        word: 1 + math.log((1 + doc_stats.count) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }

    postings = [
        posting
        for i, template in enumerate(template_rows)
        for posting in _build_postings(i, template, idf)
    ]
    matches = _find_matches(
        tokenized_docs, spark.createDataFrame(postings, _POSTING_SCHEMA)
    ).filter(col("score") >= min_score)
    sorted_matches = sort_array(
        collect_set(struct("start", "template", "label", "is_base", "score"))
    )
    matches_by_doc = materialize(
        matches.groupBy("document").agg(sorted_matches.alias("matches"))
    )
    matches_or_empty = coalesce("matches", array())
    return salted_join(
        doc_stats.rows.drop("known"), matches_by_doc, ["document"], "left"
    ).select(
        "doc_id",
        "n_words",
        distinct_labels(matches_or_empty).alias("labels"),
        coalesce(array_max(matches_or_empty["score"]), lit(0.0)).alias("score"),
        matches_or_empty.alias("matches"),
    )


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[Row]:
    """Tokenize the templates in Spark so that they are split exactly like the documents."""
    df = spark.createDataFrame(
        list(map(astuple, templates)),
        "label string, text string, key_phrases array<string>",
    )
    phrases = transform(
        "key_phrases", lambda phrase: _join_with_padding(normalized_words(phrase))
    ).alias("key_phrases")
    return df.select(
        "label", normalized_words(col("text")).alias("words"), phrases
    ).collect()


def _build_postings(
    template_id: int, template: Row, idf: Mapping[str, float]
) -> Iterator[tuple]:
    words = template.words
    is_base = not template.key_phrases
    ranked_by_idf = sorted(
        ((word, offset) for offset, word in enumerate(words)),
        key=lambda anchor: -idf[anchor[0]],
    )
    anchors = ranked_by_idf if is_base else ranked_by_idf[:MAX_ANCHORS]
    min_anchors = len(anchors) if is_base else math.ceil(len(anchors) / 2)
    total_idf = math.fsum(idf[word] for word in set(words))
    weights = {word: idf[word] / total_idf for word in words}
    # Prefix filtering: a match misses at most k = len(anchors) - min_anchors anchors, so index only the rarest k + 1.
    for word, offset in anchors[: len(anchors) - min_anchors + 1]:
        yield word, offset, template_id, template.label, is_base, len(
            words
        ), min_anchors, anchors, template.key_phrases, weights


def _find_matches(tokenized_docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return every position where enough of a template's anchors align and all its key phrases occur nearby.

    The index is safe to broadcast because its size is bounded by the templates.
    """
    start = col("place") - col("offset")
    context_start = greatest(start - SLACK_WORDS, lit(0))
    context = F.slice(
        "words", context_start + 1, start + col("length") + SLACK_WORDS - context_start
    )
    tokens = tokenized_docs.select(
        "document", "words", posexplode("words").alias("place", "word")
    )
    context_cols = (
        start.alias("start"),
        (start - context_start).alias("lead"),
        context.alias("nearby"),
    )
    candidates = select_with_barrier(
        tokens.join(broadcast(index), "word"), "document", *index.columns, *context_cols
    )

    aligned = F.filter(
        "anchors",
        lambda anchor: get("nearby", col("lead") + anchor["offset"]) == anchor["word"],
    )
    has_phrases = forall(
        "key_phrases",
        lambda phrase: contains(_join_with_padding(col("nearby")), phrase),
    )
    unmatched_weights = map_values(
        map_filter("shares", lambda word, _: ~array_contains("nearby", word))
    )
    score = aggregate(unmatched_weights, lit(1.0), lambda acc, weight: acc - weight)
    verified = candidates.filter((size(aligned) >= col("needed")) & has_phrases)
    return verified.select(
        "document",
        greatest("start", lit(0)).alias("start"),
        "template",
        "label",
        "is_base",
        score.alias("score"),
    )


def _join_with_padding(words: Column) -> Column:
    """Join the words with spaces and pad both ends, so that substring checks match only whole words."""
    return concat(lit(" "), array_join(words, " "), lit(" "))
