"""Conditional random field for language identification: parameters, training and inference."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from reelmill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    positions_within_lists,
)
from reelmill.llm.language.chains import ChainDistribution
from reelmill.llm.language.features import FEATURE_BITS, Features, Lexicon, Words

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<lang:string,start:long,end:long>>"

# Number of word runs per training sequence, and their mean length. Each run may come from any language.
_RUNS_PER_CHAIN, _MEAN_RUN_WORDS = 4, 16
_CHAINS_PER_STEP = 128
_LEARNING_RATE, _TRANSITION_RATE = 0.1, 0.5


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def learn(
        cls, passages: pa.Table, lexicon: Lexicon, steps: int, seed: int
    ) -> "LanguageModel":
        """Maximize the likelihood of code-switched sequences synthesized from `passages` (lang, text) with AdaGrad."""
        words = Words.of(passages["text"].combine_chunks())
        non_empty = np.flatnonzero(words.counts)
        languages, labels = np.unique(
            passages["lang"].to_numpy(zero_copy_only=False)[non_empty],
            return_inverse=True,
        )
        num_languages = len(languages)
        weights = np.zeros((num_languages, 1 << FEATURE_BITS), np.float32)
        model = cls(
            languages.tolist(),
            lexicon,
            weights,
            np.zeros((num_languages, num_languages)),
        )
        accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
        rng = np.random.default_rng(seed)
        ends = lengths_to_offsets(words.counts)[1:]
        balanced_probs = 1 / (num_languages * np.bincount(labels)[labels])
        for _ in range(steps if num_languages > 1 else 0):
            sampled = rng.choice(
                len(non_empty), _CHAINS_PER_STEP * _RUNS_PER_CHAIN, p=balanced_probs
            )
            remaining = rng.integers(1, words.counts[non_empty[sampled]] + 1)
            lengths = np.minimum(
                remaining, rng.geometric(1 / _MEAN_RUN_WORDS, len(sampled))
            )
            positions = np.repeat(
                ends[non_empty[sampled]] - remaining, lengths
            ) + positions_within_lists(lengths)
            vocab_ids, word_ids = np.unique(
                words.numbers[positions], return_inverse=True
            )
            batch = Words(
                words.vocabulary.take(vocab_ids),
                word_ids,
                lengths.reshape(-1, _RUNS_PER_CHAIN).sum(axis=1),
            )
            grads = model.gradients(batch, np.repeat(labels[sampled], lengths))
            updates = zip(
                (model.weights, model.transitions),
                (_LEARNING_RATE, _TRANSITION_RATE),
                grads,
                accumulators,
            )
            for param, learning_rate, grad, accumulator in updates:
                accumulator += grad**2
                param += learning_rate * grad / np.sqrt(accumulator)
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        parameters = pa.table(
            [self.languages, list(self.weights), list(self.transitions)],
            ["lang", "weights", "next"],
        )
        spark.createDataFrame(parameters).write.parquet(f"{path}/parameters")
        spark.createDataFrame(self.lexicon.as_table()).write.parquet(f"{path}/lexicon")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        parameters = spark.read.parquet(f"{path}/parameters").toArrow().sort_by("lang")
        weights, transitions = (
            np.stack(parameters[name].to_numpy()) for name in ("weights", "next")
        )
        lexicon = Lexicon.from_table(spark.read.parquet(f"{path}/lexicon").toArrow())
        return cls(parameters["lang"].to_pylist(), lexicon, weights, transitions)

    def gradients(
        self, words: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions: observed minus expected counts."""
        features = Features.of(words.vocabulary, self.lexicon)
        chains = self._chains(words, features)
        one_hot = np.eye(len(self.languages))[labels]
        score_grad = np.zeros((features.size, len(self.languages)))
        np.add.at(score_grad, words.numbers, one_hot - chains.marginals())
        non_initial = np.flatnonzero(positions_within_lists(words.counts))
        return (
            features.gradient(score_grad),
            one_hot[non_initial - 1].T @ one_hot[non_initial]
            - chains.expected_transitions(),
        )

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the PREDICTION_SCHEMA columns for non-null `texts`."""
        words = Words.of(texts)
        marginals = self._chains(
            words, Features.of(words.vocabulary, self.lexicon)
        ).marginals()
        text_ids = np.repeat(np.arange(len(texts)), words.counts)
        scores = np.stack(
            [np.bincount(text_ids, row, len(texts)) for row in marginals.T]
        ) / np.maximum(words.counts, 1)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        text_labels = np.where(
            words.counts > 0, scores.argmax(axis=0), len(self.languages)
        )

        word_labels = marginals.argmax(axis=1)
        positions = positions_within_lists(words.counts)
        starts = np.flatnonzero(
            (positions == 0) | (word_labels != np.roll(word_labels, 1))
        )
        ends = positions[starts] + np.diff(starts, append=len(word_labels))
        fields = {
            "lang": lang_codes.take(word_labels[starts]),
            "start": positions[starts],
            "end": ends,
        }
        segments = pa.record_batch(fields).to_struct_array()
        segments_by_text = to_list_array(
            segments, np.bincount(text_ids[starts], minlength=len(texts))
        )
        return [
            lang_codes.take(text_labels),
            pa.array(scores.max(axis=0).clip(0, 1).round(5)),
            segments_by_text,
        ]

    def _chains(self, words: Words, features: Features) -> ChainDistribution:
        return ChainDistribution(
            features.scores(self.weights).astype(np.float32)[words.numbers],
            words.counts,
            self.transitions,
        )
