"""Feature extraction for PII candidates, based on the value's format and its surrounding context."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    substr,
    when,
)

from reelmill.llm.pii.candidates import (
    KINDS,
    extract_digits,
    has_byte_parts,
    passes_luhn,
)

# Cue words that indicate each kind of PII, followed by those that indicate a non-PII number or code.
CUES = {
    "email": "mail|contact|write|reach|kontakt|correo|courriel",
    "ip": "ip|ipv6|address|host|client|login|server",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "secret": "token|key|apikey|secret|password|passwd|bearer|credential",
}
NON_PII_CUES = "order|invoice|isbn|serial|version|commit|checksum|sha|md5|tracking|ticket|part|article|build|request"

# Format patterns, in order: date, time, three-group phone number, three-group social security number, leading zero,
# UUID, hexadecimal, API key vendor prefix, common top-level domain, and spelt-out "at" or "dot".
FORMATS = (
    r"^(\d{4}[.-]\d\d?[.-]\d\d?|\d\d?[.-]\d\d?[.-]\d{4}|\d{4} ?- ?\d{4})\b",
    r"^\d\d?:\d\d:\d\d$",
    r"^\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}$",
    r"^(?!000|666|9)\d{3}[ -](?!00)\d\d[ -](?!0000)\d{4}$",
    r"^\(?0",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^\p{XDigit}++$",
    r"^([a-z]{2,4}[_-]|A[A-Z]IA)",
    r"(?i)\b(com|org|net|edu|gov|io|de|fr|es|uk)$",
    r"(?i)[\[(]at[\])]|\bdot\b",
)


def features_of(candidate: Column) -> Column:
    """Return the candidate's numeric feature array. Saved models depend on the feature order."""
    kind = candidate["kind"]
    value = candidate["value"]
    after = candidate["after"]
    before = lower(candidate["before"])
    length = F.length(candidate["value"])

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}})({cues})(?!\p{{L}})")

    format_features = [
        *(kind == name for name in KINDS),
        candidate["is_base"],
        length,
        count_matches(r"\d"),
        count_matches(r"\d") / length,
        count_matches("[A-Z]") / length,
        count_matches("[aeiou]") / length,
        count_matches(r"\d[A-Za-z]|[a-z][A-Z]") / length,
        *map(count_matches, (" ", "-", r"\.", ":", "/", "[()]")),
        passes_luhn(extract_digits(value)),
        has_byte_parts(value),
        (kind == "iban") & _passes_mod_97(value),
        *(value.rlike(pattern) for pattern in FORMATS),
    ]
    context_features = [
        coalesce(
            *(when(kind == name, is_preceded_by(cues)) for name, cues in CUES.items())
        ),
        is_preceded_by(NON_PII_CUES),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[\w./-]\z"),
        after.rlike(r"^[./-]?\w"),
        before.rlike(r"[$€£] ?\z")
        | after.rlike(r"(?i)^ ?([$€£%]|(eur|usd|km|kg|people|units)\b)"),
    ]
    return array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit(r"[A-Z\d]"), 0), lit(0), update_remainder
        )
        == 1
    )
