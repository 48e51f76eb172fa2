"""Synthetic labelled sentences for bootstrapping the PII detector when no labelled documents are available.

All values are randomly generated, not taken from real people. A model trained on them learns formats and cue words
but no corpus-specific patterns, so prefer labelled documents from your own corpus.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    get,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from reelmill.llm.rows import select_with_barrier

# Each of these placeholders in a pattern is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "!": "2345678",
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "~": string.ascii_lowercase + "aeiou",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# Patterns for the filler words before and after a template.
_PREFIXES = ["", "~~~~ ", "~~ ~~~~~~ ~~~ ", "~~~~~~~~ ~~~, ~~~~~ ~~ ~~~~~~. "]
_SUFFIXES = ["", ".", " ~~~~~", ", ~~ ~~~~~~~", " ~~~ ~~~~~~ ~~."]

# Each template holds a PII kind (None for negative examples), value patterns, and the phrases surrounding the value.
_TEMPLATES_TYPE = (
    "array<struct<kind:string,shapes:array<string>,wordings:array<string>>>"
)
_TEMPLATES = (
    (
        "email",
        ("~~~~.~~~~~@~~~~~.com", "~~~##@~~~~.~~~~~~.org"),
        ("{}", "write to {}", "mail: {}"),
    ),
    (
        "email",
        (
            "~~~~ [at] ~~~~~ [dot] com",
            "~~~~.~~~(at)~~~~~~.de",
            "~~~~~ at ~~~~~ dot org",
            "~~~~~ @ ~~~~~~.net",
        ),
        ("{}", "contact {}", "reach me: {}"),
    ),
    (
        None,
        (
            "look at ~~~~~.html",
            "meet at ~~~ dot ~~~~~",
            "## @ #.##",
            "stared at the dot ~~~~",
        ),
        ("{}", "a dot and {}"),
    ),
    (
        "ip",
        (
            "1##.##.1##.##",
            "##.#.##.1##",
            "2001:db8:%%%%::%%%:%%%%",
            ":".join(["%%%%"] * 8),
        ),
        ("{}", "login from {}", "IP {}"),
    ),
    (
        None,
        ("1#:!#:!#", "#:##:##", "#:#:#", "~~ ::%%%", "##.#.!####.!##"),
        ("{}", "at {}", "version {}"),
    ),
    (
        "card",
        (
            "4###############",
            "5### #### #### ####",
            "3### ###### #####",
            "4###-####-####-####",
        ),
        ("card {}", "Visa: {}", "credit card number {}"),
    ),
    (
        None,
        (
            "#" * 13,
            "#" * 16,
            "#" * 16,
            "#" * 18,
            "978-#-###-#####-#",
            "#### #### #### ####",
        ),
        ("{}", "{}", "tracking {}", "ISBN {}", "serial: {}"),
    ),
    (
        "phone",
        (
            "+1 (!##) !##-####",
            "+4# ## #######",
            "(!##) !##-####",
            "!##-!##-####",
            "0# ## ## ## ##",
        ),
        ("{}", "call {}", "Tel. {}"),
    ),
    (
        "phone",
        ("!#########", "0## #######", "!## ### ###", "!##-####", "!##.!##.####"),
        ("phone: {}", "call me on {}", "mobile {}", "Telefon {}"),
    ),
    (
        None,
        (
            "20##-0#-1#",
            "1#.0#.19##",
            "19##-20##",
            "(19##-20##)",
            "#######",
            "##########",
            "#.######",
            "## ## ##",
        ),
        ("{}", "on {}"),
    ),
    (
        None,
        ("!## ### ###", "!.###.###", "!########"),
        ("$ {}", "{} EUR", "{} people", "{} km", "{}"),
    ),
    (
        None,
        ("!##-!##-####", "!##-##-####", "!########", "!##-####"),
        ("order {}", "invoice no. {}", "part {}", "ticket: {}"),
    ),
    ("ssn", ("1##-!#-!###", "4##-!#-!###"), ("{}", "SSN {}")),
    ("ssn", ("1##!#!###", "3## !# !###"), ("SSN: {}", "social security number {}")),
    (
        "iban",
        (
            "DE## #### #### #### #### ##",
            "FR## #### #### #### #### #### ###",
            "ES" + "#" * 22,
        ),
        ("IBAN {}", "account: {}", "transfer to {}"),
    ),
    (
        None,
        ("XK## ^^^^ ^^^^", "AB##" + "^" * 12, "RR" + "#" * 14),
        ("{}", "serial {}", "tracking: {}"),
    ),
    (
        "secret",
        ("%" * 32, "%" * 40, "&" * 40, "%" * 64, "#" + "*" * 23, "#" + "*" * 42 + "="),
        ('token = "{}"', "API_KEY={}", "secret: '{}'", "Bearer {}", "password {}"),
    ),
    (
        "secret",
        ("ghp_#" + "*" * 35, "sk-#" + "*" * 40, "AKIA#" + "^" * 15),
        ("{}", "key: {}"),
    ),
    (
        None,
        ("%" * 32, "%" * 40, "&" * 40, "%" * 64),
        ("{}", "commit {}", "checksum: {}", 'md5 = "{}"'),
    ),
    (None, ("%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",), ("{}", "request {}", "id: {}")),
    (
        None,
        (
            "com/~~~~~/20##/0#/~~~~~-~~~~~~",
            "~~~~~~_~~~~~~~_20##_~~~~~",
            "~~~~~~~-~~~~~-~~~~~~-##",
        ),
        ("{}", "see ~~~~~.{}", "{}.pdf"),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate `count` sentences as `text` and `spans`, each containing one PII value or one hard negative."""
    alphabets = create_map(
        *(
            lit(item)
            for symbol, chars in _ALPHABETS.items()
            for item in (symbol, list(chars))
        )
    )

    def choose(options: Column, *salts: Column) -> Column:
        return get(
            options, pmod(xxhash64(lit(seed), "id", *salts), size(options)).cast("int")
        )

    def generate_text(patterns: Column, name: str) -> Column:
        def fill_placeholder(symbol: Column, index: Column) -> Column:
            return coalesce(
                choose(try_element_at(alphabets, symbol), lit(name), index), symbol
            )

        return array_join(
            transform(split(choose(patterns, lit(name)), ""), fill_placeholder), ""
        ).alias(name)

    templates = [
        struct(lit(kind), lit(list(patterns)), lit(list(phrases)))
        for kind, patterns, phrases in _TEMPLATES
    ]
    template = get(
        array(*templates).cast(_TEMPLATES_TYPE),
        (col("id") % len(templates)).cast("int"),
    )
    generated_df = select_with_barrier(
        spark.range(count).withColumn("scene", template),
        "scene.kind",
        generate_text(col("scene.shapes"), "value"),
        generate_text(col("scene.wordings"), "wording"),
        generate_text(lit(_PREFIXES), "opening"),
        generate_text(lit(_SUFFIXES), "ending"),
    )
    prefix = concat("opening", substring_index("wording", "{}", 1))
    text = concat(prefix, "value", substring_index("wording", "{}", -1), "ending")
    start = length(prefix)
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return generated_df.select(
        text.alias("text"),
        array_compact(array(when(isnotnull("kind"), span))).alias("spans"),
    )
