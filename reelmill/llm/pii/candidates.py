"""Regex generators for candidate PII spans. They favour recall, and their matches may overlap.

The patterns use possessive quantifiers and never restart inside a run that has already failed to match. They therefore
run in linear time without growing the stack, even on a megabyte of digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from reelmill.llm.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Number of context characters captured before and after each candidate.
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12

_CANDIDATES_TYPE = "array<struct<kind:string,start:int,end:int,is_base:boolean,value:string,before:string,after:string>>"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D+", "")


def passes_luhn(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            get(lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), digit)
        )

    reversed_digits = regexp_extract_all(reverse(digits), lit(r"\d"), 0).cast(
        "array<int>"
    )
    return (
        aggregate(
            transform(reversed_digits, apply_weight), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def has_byte_parts(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    return length(extract_digits(value)).between(16, 19) & passes_luhn(
        extract_digits(value)
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of `pattern` in texts that pass the cheap `hint` prefilter.

    A match that passes the `proof` validator is a base span, which counts as PII regardless of the model's score.
    """

    kind: str
    hint: str
    pattern: str
    proof: Callable[[Column], Column] = lambda _: lit(False)


_DIGIT = r"\d"
_LOCAL_PART = "[A-Za-z0-9._%+-]"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"\d(?<!\d\d)\d*+\.\d++\.\d++\.\d++", has_byte_parts
    ),
    CandidateGenerator("card", _DIGIT, r"\d(?:[ -]?\d){12,}+", _is_card),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+\d[ ().\d-]+\d",
        lambda value: length(extract_digits(value)).between(8, 15),
    ),
    # Email addresses obfuscated against scrapers, IPv6 addresses, and phone numbers without a country code.
    CandidateGenerator(
        "email",
        r"(?i)[\[(]at[\])]| dot | @ ",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | @ )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator("phone", _DIGIT, r"[(\d](?<!\w.)[ ().\d-]{5,18}\d(?!\w)"),
    CandidateGenerator("ssn", _DIGIT, r"\d(?<!\w\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\w)"),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", _DIGIT, r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}"
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidates in non-null text: kind, start, end (in code points), is_base, value, before, after."""

    def find_with_prefilter(hint: str) -> Column:
        candidates = concat(
            *(
                _find_matches(text, generator)
                for generator in GENERATORS
                if generator.hint == hint
            )
        )
        return when(text.rlike(hint), candidates).otherwise(
            array().cast(_CANDIDATES_TYPE)
        )

    return concat(
        *map(
            find_with_prefilter,
            dict.fromkeys(generator.hint for generator in GENERATORS),
        )
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's matches. SQL does not return their offsets, so derive them from match and gap lengths."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def to_struct(end: Column, index: Column) -> Column:
            value = get(matches, index)
            return struct(
                lit(generator.kind).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                generator.proof(value).alias("is_base"),
                value.alias("value"),
                F.right(get(gaps, index), lit(CONTEXT_BEFORE)).alias("before"),
                F.left(get(gaps, index + 1), lit(CONTEXT_AFTER)).alias("after"),
            )

        segment_lengths = transform(
            matches, lambda value, index: length(get(gaps, index)) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda left, right: left + right), to_struct
        )

    def locate_matches(matches: Column) -> Column:
        candidates = let(
            split(text, generator.pattern), lambda gaps: build_candidates(matches, gaps)
        )
        return when(size(matches) > 0, candidates).otherwise(
            array().cast(_CANDIDATES_TYPE)
        )

    return let(regexp_extract_all(text, lit(generator.pattern), 0), locate_matches)
