"""Train a language identification model on labelled documents and predict the language of every word.

Labels are document-level, so code-switched training examples are synthesized by concatenating runs of words.

Rows with a null lang or text are excluded from training. Text that is null or has no letters is labelled "und" with a
score of 0, as is all text if the model has no languages. Ties between languages are broken by code point order. Every
input row gets its own result, including duplicates and null ids. Empty input gives an empty result. Other columns are
ignored.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelmill.llm.batches import map_texts, slice_batches
from reelmill.llm.language.features import Lexicon, Words
from reelmill.llm.language.model import PREDICTION_SCHEMA, UNDETERMINED, LanguageModel
from reelmill.llm.words import text_or_empty
from reelmill.operators.ranking import top_k
from reelmill.operators.sizing import ensure_parallelism
from reelmill.sources.scratch import MaterializedStep, materialize

# Limits the size of the broadcast model, which takes 1 MB per language.
MAX_LANGUAGES = 256
PASSAGE_CHARACTERS = 1_000

# Bytes of text a task processes per batch. The prediction limit is divided by the number of languages.
_PREDICT_BATCH_BYTES = 16 * 1024 * 1024
_WORD_COUNT_BATCH_BYTES = 8 * 1024 * 1024


def fit_language_model(
    train_df: DataFrame,
    max_passages: int = 4_000,
    min_word_freq: float = 1e-4,
    steps: int = 100,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language identification model on the `text` and `lang` columns of `train_df`.

    The lexicon holds words with a relative frequency of at least `min_word_freq` across all documents of a language,
    which also bounds its size. The weights are trained for `steps` iterations on at most `max_passages` passages of
    PASSAGE_CHARACTERS characters, split evenly across languages.
    """
    texts = train_df.select("lang", "text").dropna()
    passages = _sample_passages(texts, max_passages, seed)
    return LanguageModel.learn(
        passages, _build_lexicon(ensure_parallelism(texts), min_word_freq), steps, seed
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and segments for each document. Predictions depend only on the text.

    lang_pred is the language with the highest expected word count, and score is its expected fraction of the words.
    segments are runs of words with the same most likely language, as (lang, start, exclusive end). Positions count
    only words that contain a letter.
    """
    if not model.languages:
        empty_segments = (
            array()
            .cast(StructType.fromDDL(PREDICTION_SCHEMA)["segments"].dataType)
            .alias("segments")
        )
        return docs.select(
            "doc_id",
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
            empty_segments,
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = ensure_parallelism(docs.select("doc_id", text_or_empty().alias("text")))
    batch_bytes = _PREDICT_BATCH_BYTES // max(len(model.languages), 4)
    return map_texts(
        texts,
        lambda batch: broadcast_model.value.predict(batch),
        PREDICTION_SCHEMA,
        batch_bytes,
    )


def _sample_passages(texts: DataFrame, max_passages: int, seed: int) -> pa.Table:
    """Sample distinct texts by hash, stratified by language, and take a passage from each at a pseudorandom offset."""
    hashed = texts.withColumn("lot", xxhash64(lit(seed), "text"))
    sample_keys = materialize(hashed.select("lang", "lot").distinct())
    languages = MaterializedStep(sample_keys.groupBy("lang").count())
    if languages.count > min(MAX_LANGUAGES, max_passages):
        raise ValueError(
            f"{languages.count} languages are more than the model, or the sample, has room for"
        )
    quota = max_passages // max(languages.count, 1)
    # Downsample each language to a small multiple of its quota so that it fits in one task regardless of its size.
    downsample_factor = greatest(floor(col("count") / (2 * quota + 20)), lit(1))
    candidates = sample_keys.join(broadcast(languages.rows), "lang").filter(
        pmod("lot", downsample_factor) == 0
    )
    selected_keys = top_k(candidates, ["lang"], ["lot"], quota).select("lang", "lot")
    start = 1 + pmod("lot", greatest(length("text") - PASSAGE_CHARACTERS, lit(1)))
    passage = substring("text", start.cast("int"), PASSAGE_CHARACTERS).alias("text")
    sample = (
        hashed.join(broadcast(selected_keys), ["lang", "lot"])
        .select("lang", passage)
        .distinct()
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])


def _build_lexicon(texts: DataFrame, min_word_freq: float) -> Lexicon:
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    frequent_words = counts.join(broadcast(totals), "lang").filter(
        col("count") >= min_word_freq * col("total")
    )
    entries = sorted(
        frequent_words.selectExpr(
            "lang", "word", "floor(log10(total / count)) AS rarity"
        ).collect()
    )
    classes: dict[tuple[str, int], int] = {}
    class_ids = [
        classes.setdefault((lang, rarity), len(classes)) for lang, _, rarity in entries
    ]
    return Lexicon([entry.word for entry in entries], np.array(class_ids, np.uint32))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _WORD_COUNT_BATCH_BYTES):
        for lang in pc.unique(batch["lang"]):
            words = Words.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
            counts = np.bincount(words.numbers, minlength=len(words.vocabulary))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "word": words.vocabulary,
                    "count": counts,
                }
            )
