"""Mix sources to target weights using systematic sampling.

Each document's quota (its expected number of copies) is its source's target divided by the source's size. Quotas are
accumulated within each source from a single random offset, and a document is emitted once for each integer that the
cumulative sum crosses at that document. Its copy count is therefore its quota rounded down or up. Documents are
ordered by size, which keeps each source's sampled word count within one document of its target.

Size is the number of words separated by ASCII whitespace. Null or empty text has size 0 and is sampled normally, but a
source with no words gets no copies. Null is treated as a separate source. Every input row counts as a document,
including duplicates and null ids, and ties in size are broken by a seeded row hash. Empty input gives an empty result.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    raise_error,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelmill.llm.rows import row_key, join_full_rows
from reelmill.llm.words import split_on_whitespace, text_or_empty
from reelmill.operators.joins import salted_join
from reelmill.operators.ranking import number_rows
from reelmill.operators.sizing import ensure_parallelism
from reelmill.sources.scratch import materialize

# Maps a source's name and zero-based index to its weight. Sources are indexed in code point order, nulls last.
Weights = Callable[[Column, Column], Column]

# Decimal addition is exact, so the sums do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**9


def cyclic_weights(*weights: float) -> Weights:
    """Assign `weights` to the sources in round-robin order."""
    return lambda _, index: get(
        lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )


def weights_by_name(weights: Mapping[str, float], default: float = 0) -> Weights:
    """Look up each source's weight by name, falling back to `default`."""

    def get_weight(source: Column, _: Column) -> Column:
        return coalesce(
            *(when(source == name, weight) for name, weight in weights.items()),
            lit(default)
        )

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: `volume` times the corpus word count is split by weight, capped at `max_epochs` per source."""

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the volume must not be negative, and max_epochs must be positive"
            )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the original rows of `docs`, each repeated according to its copy count from `plan_mix`."""
    sampled_df = materialize(
        plan_mix(docs, config).filter("copies > 0").select("row_key", "copies")
    )
    return join_full_rows(sampled_df, docs).select(
        inline(array_repeat("row", col("copies")))
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return doc_id, source, size, source_size and target (both in words), copies and row_key for each document."""
    size = F.size(split_on_whitespace(text_or_empty())).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    sizes_df = materialize(
        ensure_parallelism(docs).select(
            row_key(docs), "doc_id", struct("source").alias("origin"), size
        )
    )
    targets_df = _compute_source_targets(sizes_df, config)
    quota = coalesce(try_divide("target", "source_size"), lit(0)).cast(_COPIES_TYPE)
    tiebreaker = xxhash64(lit(config.seed), "row_key")
    cumulative_df = _with_cumulative_quota(
        salted_join(sizes_df, targets_df, ["origin"]).withColumns(
            {"due": quota, "lot": tiebreaker}
        )
    )

    offset = (
        pmod(xxhash64(lit(config.seed), "origin"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    start = col("due_before") + offset
    copies = (floor(start + col("due")) - floor(start)).cast("int").alias("copies")
    return cumulative_df.select(
        "doc_id", "origin.source", "size", "source_size", "target", copies, "row_key"
    )


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    totals_df = sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    indexed_df = number_rows(
        totals_df, [col("origin.source").asc_nulls_last()], "place"
    )
    weight = config.weights(col("origin.source"), col("place")).cast("double")
    valid_weight = when(weight >= 0, weight).otherwise(
        raise_error(lit("a weight must be 0 or more"))
    )
    sources_df = indexed_df.withColumns(
        {
            "weight": valid_weight,
            "ceiling": col("source_size") * float(config.max_epochs),
        }
    )
    target = least(
        "ceiling", col("weight") * _solve_words_per_weight(sources_df, config.volume)
    )
    return materialize(
        sources_df.select("origin", "place", "source_size", target.alias("target"))
    )


def _solve_words_per_weight(sources_df: DataFrame, volume: float) -> float:
    """Compute the words allocated per unit of weight after redistributing the excess from capped sources."""
    rate = 0.0
    while True:
        is_capped = col("ceiling") <= col("weight") * rate
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("ceiling"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_rate = (
            (volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _with_cumulative_quota(df: DataFrame) -> DataFrame:
    """Add the sum of the preceding quotas within each source. Large sources are summed in multiple sorted blocks."""
    sort_cols = ["size", "lot", "row_key"]
    # The input partition id only serves to distribute exact duplicates, whose relative order does not matter.
    partitioned_df = df.withColumn("block", spark_partition_id()).repartitionByRange(
        "place", *sort_cols, "block"
    )
    blocks_df = materialize(partitioned_df.withColumn("block", spark_partition_id()))

    def sum_preceding(window: WindowSpec) -> Column:
        total = F.sum("due").over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0)).cast("decimal(32, 12)")

    totals_df = blocks_df.groupBy("place", "block").agg(F.sum("due").alias("due"))
    offsets_df = totals_df.select(
        "place",
        "block",
        sum_preceding(Window.partitionBy("place").orderBy("block")).alias("start"),
    )
    sum_in_block = sum_preceding(
        Window.partitionBy("place", "block").orderBy(*sort_cols)
    )
    return blocks_df.join(offsets_df, ["place", "block"]).withColumn(
        "due_before", col("start") + sum_in_block
    )
