"""Find titles with similar casts using Jaccard similarity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, least

from reelmill.graph.cast_graph import CastGraph
from reelmill.operators.joins import salted_join, tiled_join
from reelmill.operators.ranking import rank_within
from reelmill.sources.scratch import materialize


def find_similar_titles(
    graph: CastGraph, min_similarity: Fraction = Fraction(1, 2), min_shared: int = 2
) -> DataFrame:
    """Return title pairs with at least `min_shared` common actors and a Jaccard index of at least `min_similarity`.

    Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). If a cast
    of n must share k actors with another, the rarest shared actor is among its n - k + 1 rarest, so only that prefix
    generates candidate pairs. No pair is missed, and high-degree actors that sort last generate no candidates.
    """
    casts = graph.edges.filter(col("title_degree") >= min_shared)
    ranked = rank_within(casts, ["title"], ["actor_degree", "actor"], "rarity")
    ranked = materialize(ranked.filter(col("actor_degree") > 1))

    def select_prefixes(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        remaining = col("title_degree") - col("rarity") + 1
        in_prefix = (remaining >= min_shared) & _meets_ratio_threshold(
            remaining, min_overlap_ratio, col("title_degree")
        )
        return (
            ranked.filter(in_prefix)
            .select("actor", "title", "title_degree")
            .toDF("actor", side, f"{side}_size")
        )

    smaller_prefixes = select_prefixes(
        "smaller", 2 * min_similarity / (1 + min_similarity)
    )
    candidates = materialize(
        tiled_join(
            smaller_prefixes, select_prefixes("larger", min_similarity), ["actor"]
        )
        .filter(array("smaller_size", "smaller") < array("larger_size", "larger"))
        .filter(
            _meets_ratio_threshold(
                col("smaller_size"), min_similarity, col("larger_size")
            )
        )
        .select(
            "smaller",
            "larger",
            (col("smaller_size") + col("larger_size")).alias("sizes"),
        )
        .distinct()
    )

    title_actors = ranked.select("title", "actor")
    candidate_actors = tiled_join(
        candidates, title_actors.toDF("smaller", "actor"), ["smaller"]
    )
    overlap = col("count")
    union_size = col("sizes") - col("count")
    pairs = materialize(
        salted_join(
            candidate_actors,
            title_actors.toDF("larger", "actor"),
            ["larger", "actor"],
            "left_semi",
        )
        .groupBy("smaller", "larger", "sizes")
        .count()
        .filter(
            (overlap >= min_shared)
            & _meets_ratio_threshold(overlap, min_similarity, union_size)
        )
        .select(
            least("smaller", "larger").alias("title_a"),
            greatest("smaller", "larger").alias("title_b"),
            overlap.alias("shared_actors"),
            (overlap / union_size).alias("similarity"),
        )
    )
    return graph.named(pairs, "title_a", "title_b")


def _meets_ratio_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    """Check `count / total >= threshold` in integers, so rounding never drops a pair exactly at the threshold."""
    return count * threshold.denominator >= total * threshold.numerator
