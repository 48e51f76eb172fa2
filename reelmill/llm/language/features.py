"""Tokenize a batch of texts and extract hashed affix, n-gram and lexicon features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.batches import lengths_to_offsets

FEATURE_BITS = 18
LONGEST_NGRAM, LONGEST_AFFIX = 3, 4

# An odd multiplier with well-mixed bits: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFIX = np.uint32(1)
_SUFFIX = np.uint32(2)
_LEXICON = np.uint32(3)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    A word is a whitespace-delimited token with at least one letter, lowercased and reduced to its letters and marks.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", ""
        )
        words = pc.if_else(
            pc.match_substring_regex(normalized, r"\pL"), normalized, None
        ).dictionary_encode()
        word_ids = words.indices.fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
        counts = np.diff(
            lengths_to_offsets(word_ids >= 0)[
                lengths_to_offsets(tokens.value_lengths().to_numpy())
            ]
        )
        return cls(words.dictionary, word_ids[word_ids >= 0], counts)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words of each language. An entry's class encodes its language and frequency bucket."""

    words: list[str]
    classes: np.ndarray

    def as_table(self) -> pa.Table:
        return pa.table(
            {
                "word": pa.array(self.words, pa.string()),
                "class": self.classes.astype(np.int32),
            }
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "Lexicon":
        return cls(
            table["word"].to_pylist(), table["class"].to_numpy().astype(np.uint32)
        )


@dataclass(frozen=True)
class Features:
    """A sparse matrix of ones in COO format, with one row per vocabulary word and one column per feature."""

    size: int
    words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, lexicon: Lexicon) -> "Features":
        lengths = pc.utf8_length(vocabulary).to_numpy()
        code_points = np.frombuffer(
            "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            np.uint32,
        )
        offsets = lengths_to_offsets(lengths)
        char_word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        remaining = offsets[1:][char_word_ids] - np.arange(len(code_points))

        entries = []
        ngram_hashes = np.zeros_like(code_points)
        for size in range(1, LONGEST_AFFIX + 1):
            ngram_hashes = _mix_hash(ngram_hashes + np.roll(code_points, 1 - size))
            if size <= LONGEST_NGRAM:
                entries.append(
                    (char_word_ids[remaining >= size], ngram_hashes[remaining >= size])
                )
            eligible_ids = np.flatnonzero(lengths >= size)
            entries.append(
                (eligible_ids, _mix_hash(ngram_hashes[offsets[eligible_ids]] + _PREFIX))
            )
            entries.append(
                (
                    eligible_ids,
                    _mix_hash(ngram_hashes[offsets[eligible_ids + 1] - size] + _SUFFIX),
                )
            )
        vocab_ids = (
            pc.index_in(pa.array(lexicon.words, vocabulary.type), value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        entries.append(
            (
                vocab_ids[vocab_ids >= 0],
                _mix_hash(_mix_hash(lexicon.classes[vocab_ids >= 0]) + _LEXICON),
            )
        )
        word_ids, hashes = map(np.concatenate, zip(*entries))
        return cls(
            len(lengths),
            word_ids,
            (hashes >> np.uint32(32 - FEATURE_BITS)).astype(np.intp),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score each word for each language, given one row of feature `weights` per language."""
        return np.stack(
            [np.bincount(self.words, row[self.features], self.size) for row in weights],
            axis=1,
        )

    def gradient(self, score_grad: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of `scores` to the weights."""
        return np.stack(
            [
                np.bincount(self.features, row[self.words], 1 << FEATURE_BITS)
                for row in score_grad.T
            ]
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint32(15))
