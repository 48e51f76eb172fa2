"""Rule-based quality filtering for documents and their hosts.

If a host's documents mostly fail the rules, its remaining documents are rejected too. Its failure rate is first shrunk
towards a beta prior fitted to all hosts, so a small host is not rejected because of a few bad documents.

Null text is treated as empty and fails as too short. Documents with a null host are assessed by the rules alone. Every
input row is assessed and counted, including duplicates and null ids. Empty input gives an empty result. Other columns
are ignored.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from reelmill.llm.arrays import count_covered_positions, indexes, let, span
from reelmill.llm.rows import select_with_barrier, row_struct
from reelmill.llm.words import split_on_whitespace, text_or_empty
from reelmill.operators.joins import salted_join
from reelmill.operators.sizing import ensure_parallelism
from reelmill.sources.scratch import materialize

REPEAT_WINDOW_WORDS = 8

# Each rule is an SQL predicate over a document's metrics that is true when the document fails.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
STYLE_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "shouting": "2 * n_shouted_words > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Bounds on the prior's effective sample size in documents, regardless of the variance between hosts.
_LEAST_STRENGTH, _GREATEST_STRENGTH = 5.0, 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, defined by its mean and strength (effective sample size in documents)."""

    mean: float
    strength: float

    @classmethod
    def fitted_to(cls, hosts_df: DataFrame) -> "BetaPrior":
        """Fit host failure rates by the method of moments, subtracting the sampling variance of small hosts."""
        rate = col("failures") / col("documents")
        mean, variance, noise = hosts_df.agg(
            avg(rate), var_pop(rate), avg(1 / col("documents"))
        ).first()
        if not variance or noise == 1:
            return cls(mean or 0.0, _GREATEST_STRENGTH)
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = 1 / correlation - 1 if correlation > 0 else _GREATEST_STRENGTH
        return cls(mean, min(max(strength, _LEAST_STRENGTH), _GREATEST_STRENGTH))

    def shrink(self, failure_count: Column, doc_count: Column) -> Column:
        return (failure_count + self.mean * self.strength) / (doc_count + self.strength)


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercase host name without "www.", or null. Use as `host` for corpora that have URLs."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def assess_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = STYLE_RULES,
    min_pass_ratio: float = 0.5,
) -> DataFrame:
    """Return doc_id, host, metrics, base_failed, failed_rules, host_failure_rate, host_rejected and kept per document.

    `rules` apply in addition to the base rules. A host is rejected if its smoothed pass rate is below `min_pass_ratio`
    times the mean across hosts. A document is kept if it passes every rule and its host is not rejected.
    """
    checked_df = _apply_rules(docs, col("doc_id"), host, rules)
    assessed_df = salted_join(
        checked_df, assess_hosts(checked_df, min_pass_ratio), ["host"], "left"
    ).fillna(False, "host_rejected")
    return assessed_df.withColumn(
        "kept", (size("failed_rules") == 0) & ~col("host_rejected")
    )


def keep_good(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = STYLE_RULES,
    min_pass_ratio: float = 0.5,
) -> DataFrame:
    """Return the original rows of the documents that `assess_quality` marks as kept.

    Only the rejected hosts are joined back, so no text is shuffled as long as they are small enough to broadcast.
    """
    checked_df = _apply_rules(docs, row_struct(docs), host, rules)
    rejected_hosts_df = materialize(
        assess_hosts(checked_df, min_pass_ratio).filter("host_rejected").select("host")
    )
    passing_df = checked_df.filter(size("failed_rules") == 0).select("row", "host")
    return salted_join(passing_df, rejected_hosts_df, ["host"], "left_anti").select(
        "row.*"
    )


def assess_hosts(checked_df: DataFrame, min_pass_ratio: float) -> DataFrame:
    """Aggregate `failed_rules` into a smoothed host_failure_rate and a host_rejected flag per non-null `host`."""
    hosts_df = materialize(
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    prior = BetaPrior.fitted_to(hosts_df)
    failure_rate = prior.shrink(col("failures"), col("documents"))
    is_rejected = 1 - failure_rate < min_pass_ratio * (1 - prior.mean)
    return hosts_df.select(
        "host",
        failure_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def _apply_rules(
    docs: DataFrame,
    passthrough_col: Column,
    host: Column | str,
    rules: Mapping[str, str],
) -> DataFrame:
    """Return `passthrough_col`, host, metrics, base_failed and failed_rules for each document."""
    host = col(host) if isinstance(host, str) else host
    failed_rules = [
        when(expr(condition), name)
        for name, condition in {**BASE_RULES, **rules}.items()
    ]
    return materialize(
        _compute_metrics(
            ensure_parallelism(
                docs.select(
                    passthrough_col,
                    host.cast("string").alias("host"),
                    text_or_empty().alias("text"),
                )
            )
        )
        .withColumn("base_failed", expr(" OR ".join(BASE_RULES.values())))
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
    )


def _compute_metrics(df: DataFrame) -> DataFrame:
    passthrough_cols = df.drop("text").columns
    text = col("text")
    words = col("words")
    lines = col("lines")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    parsed_df = select_with_barrier(
        df,
        *passthrough_cols,
        text,
        split_on_whitespace(text).alias("words"),
        non_blank_lines.alias("lines")
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_shouted_words": regexp_count(text, lit(r"\p{Lu}\p{Lu}\S*")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return select_with_barrier(
        parsed_df,
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text, comparing n-grams by 64-bit hash."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return count_covered_positions(
            transform(
                sort_array(starts),
                lambda start: span(start, start + REPEAT_WINDOW_WORDS),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(ngrams), count_covered_words)
        )

    ngram_starts = indexes(size(words) - (REPEAT_WINDOW_WORDS - 1))
    return let(
        transform(
            ngram_starts, lambda i: xxhash64(F.slice(words, i + 1, REPEAT_WINDOW_WORDS))
        ),
        count_from_hashes,
    )
