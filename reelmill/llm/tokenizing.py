"""Encode text as token ids using a Hugging Face `tokenizers` file."""

from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelmill.llm.batches import to_list_array, lengths_to_offsets

# Per-worker size limit of the word-to-ids cache. There is no eviction, since frequent words are seen early.
_CACHE_BYTES = 48 * 1024 * 1024

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# A plain word consists of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = "!#$%&*,.:;?"
_PROBE_TEXT = "It's  a Test,\n\tof 12 Wörds: ΟΔΟΣ ́e 日本 語 ... THE End?!"


class Encoder:
    """Encodes texts without adding the tokenizer's special tokens, and appends `end_id` to each.

    Set `by_word` for an uncased tokenizer that drops whitespace and splits punctuation from words. Each distinct word
    is then encoded only once and the ids are concatenated per text, which is several times faster.
    """

    def __init__(self, tokenizer_path: str, end_id: int, by_word: bool = False):
        self.__setstate__(
            (Path(tokenizer_path).read_text(encoding="utf-8"), end_id, by_word)
        )
        probes = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        if by_word and self._encode_by_word(probes) != self._encode_whole(probes):
            raise ValueError(
                f"{tokenizer_path} gives other ids when it is applied word by word"
            )

    def __getstate__(self) -> tuple[str, int, bool]:
        return self.definition, self.end_id, self.by_word

    def __setstate__(self, state: tuple[str, int, bool]) -> None:
        self.definition, self.end_id, self.by_word = state
        self._known_words, self._known_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        ids = self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        lengths = ids.value_lengths().to_numpy()
        return to_list_array(
            np.insert(
                ids.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], self.end_id
            ),
            lengths + 1,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model_letters(self) -> dict[int, str]:
        """Translation table from each letter to its pre-tokenized form, which may be byte-level."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            {
                ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
                for letter in _LETTERS
            }
            if pre_tokenizer
            else {}
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ),
            _TOKEN_IDS_TYPE,
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_pieces(
            texts,
            lambda words: _encode_by_pieces(_normalize_words(words), self._recall),
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct `words` in the cache, tokenizing only the misses."""
        match_indices = pc.index_in(self._known_words, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(
            list(map(self._encode_word, new_words.to_numpy(zero_copy_only=False))),
            _TOKEN_IDS_TYPE,
        )
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Lowercase Latin-1 words skip normalization and pre-tokenization, which cost more than the model."""
        if word.islower() and not word.strip(_LETTERS):
            return [
                token.id
                for token in self._tokenizer.model.tokenize(
                    word.translate(self._model_letters)
                )
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each plain word and split off its trailing punctuation, so that its variants are encoded only once."""
    is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    return pc.if_else(
        is_plain,
        pc.binary_join_element_wise(pc.utf8_lower(stems), suffixes, " "),
        words,
    )


def _encode_by_pieces(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split the texts on whitespace, encode each distinct piece once, and concatenate the ids per text."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
    dict_encoded = pieces.flatten().dictionary_encode()
    piece_ids = encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        piece_ids.offsets.take(pieces.offsets), piece_ids.values
    )
