"""The two word-splitting strategies used by the operators: whitespace-delimited and normalized."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    translate,
    when,
)

# Characters of a normalized word. Java matches this class several times faster than a negated class of separators.
_NORMALIZED_WORD_CHARS = r"a-z0-9\x80-\x{10FFFF}"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def normalized_words(text: Column) -> Column:
    """Split `text` into words on non-alphanumeric ASCII characters, lowercasing only A to Z."""
    is_ascii = octet_length(text) == length(text)
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(is_ascii, lower(text)).otherwise(ascii_lowered)
    return regexp_extract_all(lowered, lit(f"[{_NORMALIZED_WORD_CHARS}]+"), 0)


def normalized_word_count(text: Column) -> Column:
    """Count the words that `normalized_words` would return, without the cost of lowercasing."""
    return regexp_count(text, lit(f"[{_NORMALIZED_WORD_CHARS}A-Z]+")).cast("long")


def split_with_separators(text: Column) -> Column:
    """Split the original text into one segment per word in `normalized_words`, keeping trailing separators."""
    word_chars = f"{_NORMALIZED_WORD_CHARS}A-Z"
    return regexp_extract_all(
        text, lit(rf"\G[^{word_chars}]*+[{word_chars}]++[^{word_chars}]*+"), 0
    )
