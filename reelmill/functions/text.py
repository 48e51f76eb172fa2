"""Text normalisation for comparing names and titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_replace,
    trim,
    when,
)


def normal_form(text: Column) -> Column:
    """Normalise to lowercase NFC, then collapse and trim whitespace. Accents are preserved."""
    has_non_ascii = octet_length(text) > length(text)
    lowercased = when(has_non_ascii, _lower_case(_normalize_nfc(text))).otherwise(
        lower(text)
    )
    return trim(regexp_replace(lowercased, r"[ \t\r\n]+", " "))


def _normalize_nfc(text: Column) -> Column:
    """Normalise to Unicode NFC. Spark has no built-in function for this, but bundles ICU."""
    return reflect(lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False))


def _lower_case(text: Column) -> Column:
    """Convert to lowercase using the root locale, regardless of the JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")
