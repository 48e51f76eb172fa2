"""Detect benchmark contamination in training documents, and mask the passages or drop the documents.

A window is an n-gram of `window_words` normalized words from a benchmark item; a shorter item is a single window.
Window hashes are broadcast and probed at every document position, so only hits are shuffled. Hits are then verified
against the actual words to rule out hash collisions. Only the overlap report collects the item ids of each window, so
an instruction prefix shared by most items costs the filters no more than any other window.

Null or empty text has no words: such a document is clean, and such an item has no windows. Benchmark rows that share
an item_id count as one item. An item with a null id still contaminates documents but is not listed. Every document
row gets its own result, including duplicates and null ids. If the benchmark is empty, all documents are clean. Other
columns are ignored.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmill.llm.arrays import (
    SPANS_TYPE,
    count_covered_positions,
    indexes,
    replace_spans,
    merged,
    span,
)
from reelmill.llm.rows import select_with_barrier, document_key, row_struct
from reelmill.llm.words import (
    normalized_word_count,
    normalized_words,
    text_or_empty,
    split_with_separators,
)
from reelmill.operators.joins import salted_join
from reelmill.operators.sizing import ensure_parallelism
from reelmill.settings import Setting
from reelmill.sources.scratch import MaterializedStep, materialize

WINDOW_WORDS = 10

# Approximate number of hashes per broadcast. Larger benchmarks take multiple passes over the documents.
WINDOWS_PER_PASS = Setting("spark.reelmill.windowsPerPass", 8_000_000)


def build_overlap_report(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return doc_id, n_words, n_hit (matched word count), the matched spans and the sorted item_ids per document."""
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
        "item_ids"
    )
    overlaps = _merge_hit_spans(
        _find_window_hits(docs, build_benchmark_windows(benchmark, window_words)),
        item_ids,
    )
    word_counts = docs.select(
        document_key(),
        "doc_id",
        normalized_word_count(text_or_empty()).alias("n_words"),
    )
    empty_item_ids = array().cast(
        f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return word_counts.join(overlaps, "document", "left").select(
        "doc_id",
        "n_words",
        count_covered_positions(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", empty_item_ids).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the other rows unchanged."""
    hits = _find_window_hits(
        docs, build_benchmark_windows(benchmark, window_words).select("window")
    )
    contaminated = materialize(hits.select("document").distinct())
    return (
        docs.select(document_key(), row_struct(docs))
        .join(contaminated, "document", "left_anti")
        .select("row.*")
    )


def mask_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    replacement: str = "[…] ",
) -> DataFrame:
    """Return all rows, substituting `replacement` for each passage that overlaps the benchmark.

    The default replacement counts as a word, so the text on either side of it cannot form a new matching window.
    """
    overlaps = _merge_hit_spans(
        _find_window_hits(
            docs, build_benchmark_windows(benchmark, window_words).select("window")
        )
    )
    text = col("row.text")
    masked = when(isnull("spans"), text).otherwise(
        replace_spans(split_with_separators(text), col("spans"), replacement)
    )
    docs_with_spans = docs.select(document_key(), row_struct(docs)).join(
        overlaps, "document", "left"
    )
    return docs_with_spans.select(
        col("row").withField("text", masked).alias("row")
    ).select("row.*")


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window as an array of words, with the item_ids that contain it."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = select_with_barrier(
        benchmark, "item_id", normalized_words(text_or_empty()).alias("words")
    ).filter("size(words) > 0")
    starts = indexes(greatest(size("words") - (window_words - 1), lit(1)))
    return (
        items.select("item_id", "words", explode(starts).alias("start"))
        .groupBy(F.slice("words", col("start") + 1, window_words).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _find_window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each (document, start) occurrence of the distinct `windows`, with the matching window's columns."""
    materialized = MaterializedStep(windows)
    lengths = [
        length
        for (length,) in materialized.rows.select(size("window")).distinct().collect()
    ]
    probes = _hash_windows(docs, lengths or [1])
    hashes = materialized.rows.select(xxhash64("window").alias("hash"))
    num_passes = max(
        1, math.ceil(materialized.count / WINDOWS_PER_PASS.of(docs.sparkSession))
    )
    shards = [
        hashes.filter(pmod("hash", lit(num_passes)) == shard_id)
        for shard_id in range(num_passes)
    ]
    return salted_join(
        reduce(DataFrame.union, (_filter_by_hashes(probes, shard) for shard in shards)),
        materialized.rows,
        ["window"],
    )


def _merge_hit_spans(hits: DataFrame, *aggregations: Column) -> DataFrame:
    """Group hits by `document`, merging their word spans and computing any extra `aggregations`."""
    hit_span = span(col("start"), col("start") + size("window"))
    grouped = hits.groupBy("document").agg(
        collect_set(hit_span).alias("spans"), *aggregations
    )
    return materialize(grouped.withColumn("spans", merged(col("spans"))))


def _hash_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per document, start position and window length, with the hash of that window."""

    def build_probe(length: int) -> Column:
        # Hashing the elements in order gives the same hash as the array, without building one at every position.
        window_hash = xxhash64(
            *(get("words", col("start") + offset) for offset in range(length))
        )
        return struct(lit(length).alias("length"), window_hash.alias("hash"))

    texts = ensure_parallelism(docs.select("doc_id", "text"))
    tokenized = select_with_barrier(
        texts, document_key(), normalized_words(text_or_empty()).alias("words")
    )
    starts = tokenized.select(
        "document", "words", explode(indexes(size("words"))).alias("start")
    )
    return starts.select("*", inline(array(*map(build_probe, lengths))))


def _filter_by_hashes(probes: DataFrame, hashes: DataFrame) -> DataFrame:
    window = F.slice("words", col("start") + 1, col("length")).alias("window")
    return materialize(
        probes.join(broadcast(hashes), "hash", "left_semi").select(
            "document", "start", window
        )
    )
