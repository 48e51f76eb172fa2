"""Word shingles for a small batch of texts, stored in flat arrays.

Texts are lowercased and split on ASCII whitespace. A text with fewer words than the shingle width, including one with
no words, produces a single padded shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmill.llm.batches import lengths_to_offsets, positions_within_lists

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingles:
    width: int
    vocabulary: pa.Array
    word_numbers: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        token_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        words = tokens.filter(is_word).dictionary_encode()
        word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
        lengths = np.diff(
            word_offsets[lengths_to_offsets(token_lists.value_lengths().to_numpy())]
        )

        # Word ids start at 1; 0 is reserved for padding short texts.
        offsets = lengths_to_offsets(np.maximum(lengths, width))
        word_ids = np.zeros(offsets[-1], np.int64)
        word_ids[np.repeat(offsets[:-1], lengths) + positions_within_lists(lengths)] = (
            words.indices.to_numpy() + 1
        )
        counts = np.diff(offsets) - (width - 1)
        starts = np.repeat(offsets[:-1], counts) + positions_within_lists(counts)
        return cls(width, words.dictionary, word_ids, starts, counts)

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each shingle that is stable across batches and processes."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [b"", *words]), np.uint64
        )
        hashes = np.zeros(len(self.word_numbers) - (self.width - 1), np.uint64)
        for column in self._columns(word_hashes[self.word_numbers]):
            hashes += column
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes[self.starts].astype(np.uint32)

    def numbers(self) -> np.ndarray:
        """Return an id for each shingle. Within this batch, ids are equal if and only if the shingles are equal."""
        shingle_ids, *remaining_columns = self._columns(self.word_numbers)
        for column in remaining_columns:
            prefix_keys = pa.array(shingle_ids * (len(self.vocabulary) + 1) + column)
            shingle_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return shingle_ids[self.starts]

    def _columns(self, word_values: np.ndarray) -> Iterator[np.ndarray]:
        """Return `width` shifted views of `word_values`, where view i holds element i of every sliding window."""
        num_windows = len(word_values) - (self.width - 1)
        return (
            word_values[offset : offset + num_windows] for offset in range(self.width)
        )
