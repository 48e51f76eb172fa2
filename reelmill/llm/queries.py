"""Queries that run each corpus operator on a full table and summarize the result in flat, easily compared columns."""

import datetime
import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    from_json,
    get,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from reelmill.llm import production
from reelmill.llm.batches import lengths_to_offsets
from reelmill.llm.decontamination import build_overlap_report
from reelmill.llm.language.identify import fit_language_model, identify_languages
from reelmill.llm.licences.scan import distinct_labels, scan_licences
from reelmill.llm.mixing import plan_mix
from reelmill.llm.pii.detect import find_personal_data
from reelmill.llm.pii.examples import generate_synthetic_examples
from reelmill.llm.pii.model import fit_span_model
from reelmill.llm.production import read_corpus_table
from reelmill.llm.quality import assess_quality
from reelmill.llm.sharding import assign_shards
from reelmill.llm.similarity.join import SimilarityJoin
from reelmill.llm.token_store import TokenStore
from reelmill.llm.tokenizing import Encoder
from reelmill.llm.warc.captures import assemble_captures, resolve_revisits
from reelmill.llm.warc.reader import read_records
from reelmill.llm.warc.writer import write_archives
from reelmill.llm.words import text_or_empty
from reelmill.sources.scratch import materialize, scratch_path

# Bytes that each document occupies in a shard in addition to its text.
_RECORD_OVERHEAD_BYTES = 16


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards whose row counts differ by at most one."""
    sizes_df = read_corpus_table(spark, sf_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + _RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(materialize(sizes_df), production.SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "cast(null AS int) AS grown_shard",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based (base) spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    pii_df = find_personal_data(
        read_corpus_table(spark, sf_dir),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    return pii_df.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's capture."""

    def extract_page_id(metadata_col: str) -> Column:
        return from_json(
            get(metadata_col, 0)["payload"].cast("string"), "page_id long"
        )["page_id"]

    archive_dir = scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, sf_dir, "pages"),
        archive_dir,
        datetime.datetime.now(datetime.UTC),
    )
    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, archive_dir, with_content=False))
    )
    stored_response = coalesce("original.response", "response")
    return captures_df.select(
        extract_page_id("metadata").alias("page_id"),
        stored_response["payload_bytes"].alias("payload_bytes"),
        stored_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    docs = read_corpus_table(spark, sf_dir).select("doc_id", "text")
    return (
        SimilarityJoin(docs, production.NEAR_DUPLICATES)
        .classes()
        .select("doc_id", "class_id", "n_links")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    plan_df = plan_mix(read_corpus_table(spark, sf_dir), production.MIX)
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    result_cols = (
        "base_failed",
        "kept",
        failed_rules,
        "host_failure_rate",
        "host_rejected",
    )
    return assess_quality(read_corpus_table(spark, sf_dir)).select(
        "doc_id", *metric_cols, *result_cols
    )


def licence_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of its base phrase matches."""
    base_matches = F.filter("matches", lambda match: match["is_base"])
    return scan_licences(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def stored_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's offset and checksum in a token store. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], production.TOKENIZER_FILE
    )
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.write(
        read_corpus_table(spark, sf_dir),
        Encoder(tokenizer_file, production.END_OF_DOCUMENT_ID, by_word=True),
    )
    checksum_udf = arrow_udf(_compute_checksums, "long")
    return store.read().select(
        "doc_id", "start", "n_tokens", checksum_udf("tokens").alias("ids_crc32")
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    report_df = build_overlap_report(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, sf_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _compute_checksums(tokens: pa.Array) -> pa.Array:
    token_ids = tokens.flatten().to_numpy().astype("<i4", copy=False)
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )
