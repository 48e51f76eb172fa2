"""Corpus self-join on the Jaccard similarity of word shingles.

Identical texts are deduplicated first. The LSH forest generates candidates among the distinct texts, which are verified
against their full shingle sets, so there are no false positives. A link is a pair at or above the similarity threshold,
and a class is a connected component of the link graph.

Null text is treated as empty, and all texts without words are duplicates of each other. Every input row counts as a
document, including duplicate rows and rows with null ids. A class is identified by its canonical document: the one with
the smallest doc_id, with nulls last and ties broken by row fingerprint. Other columns are used only for tie-breaking.
Empty input produces an empty result.
"""

from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reelmill.graph.communities import find_component_roots
from reelmill.llm.rows import fingerprint, row_key, join_full_rows
from reelmill.llm.similarity.forest import LshForest
from reelmill.llm.similarity.tiles import Homes
from reelmill.llm.similarity.verification import (
    LINK_SCHEMA,
    LINK_SUMMARY_SCHEMA,
    list_links,
    summarize_links,
)
from reelmill.llm.words import text_or_empty
from reelmill.operators.joins import salted_join
from reelmill.operators.sizing import get_shuffle_partitions, ensure_parallelism
from reelmill.settings import Setting
from reelmill.sources.scratch import MaterializedStep, materialize

# Up to this many candidates are selected by broadcasting their hashes. Above the limit, the corpus is shuffled once.
MAX_BROADCAST_CANDIDATES = Setting("spark.reelmill.broadcastCandidates", 4_000_000)

_ROUNDING_MARGIN = 1e-9


class SimilarityJoin:
    """A similarity self-join of `docs` (doc_id, text). Candidate generation is shared across its outputs."""

    def __init__(self, docs: DataFrame, forest: LshForest = LshForest()):
        self.docs = docs
        self.forest = forest

    def classes(self) -> DataFrame:
        """Return each document's doc_id, class_id, class_size and n_links (other documents meeting the threshold).

        Jaccard distance satisfies the triangle inequality, so texts within half the maximum distance of a pivot form
        a clique. Links within a clique are counted without pairwise comparison.
        """
        pivot_plan = MaterializedStep(self._homes.plan_pivots())
        if pivot_plan.count:
            cliques = self._cliques(pivot_plan)
            clique_sizes = cliques.rows.groupBy("root").agg(
                F.sum("copies").alias("total")
            )
            intra_clique = salted_join(cliques.rows, clique_sizes, ["root"]).selectExpr(
                "text_id", "root", "total - copies"
            )
            summaries = self._summaries_outside(cliques).union(intra_clique)
        else:
            summaries = self._summaries(self._all_tiles)
        text_classes = self._classify(summaries).selectExpr(
            "digest", "founder.doc_id AS class_id", "class_size", "n_links"
        )
        return salted_join(self._members, text_classes, ["digest"]).drop("digest")

    def first_of_each_class(self) -> DataFrame:
        """Deduplicate the corpus, returning one unchanged row per class: its canonical document.

        Links between texts already known to be connected are not needed. Large near-duplicate clusters are therefore
        connected in a linear pass first, then compared only with texts outside the cluster.
        """
        probe_plan = MaterializedStep(self._homes.plan_probes())
        if probe_plan.count:
            probed = self._summaries(probe_plan)
            summaries = probed.union(
                self._summaries_outside(
                    MaterializedStep(self._homes.large(_find_components(probed)))
                )
            )
        else:
            summaries = self._summaries(self._all_tiles)
        canonical_keys = (
            self._classify(summaries).filter("is_founder").select("founder.row_key")
        )
        return join_full_rows(canonical_keys, self.docs).select("row.*")

    def links(self) -> DataFrame:
        """Return (doc_id, other_id, similarity) for each link between distinct texts, using their canonical ids."""
        canonical = self._texts.select("text_id", "first")
        pairs = self._verify(self._all_tiles, list_links, LINK_SCHEMA)
        joined = salted_join(
            salted_join(pairs, canonical, ["text_id"]),
            canonical.toDF("other", "second"),
            ["other"],
            skew_from=pairs,
        )
        id_exprs = (
            "least(first, second).doc_id AS doc_id",
            "greatest(first, second).doc_id AS other_id",
        )
        return joined.selectExpr(*id_exprs, "similarity")

    def copies(self) -> DataFrame:
        """Map each doc_id to first_id, the canonical document that represents its text in `links`."""
        canonical_ids = self._texts.selectExpr("digest", "first.doc_id AS first_id")
        return salted_join(self._members, canonical_ids, ["digest"]).drop("digest")

    @cached_property
    def _members(self) -> DataFrame:
        return materialize(self.docs.select("doc_id", _digest()))

    @cached_property
    def _texts(self) -> DataFrame:
        """One row per distinct text. `text_id` is valid only within this materialized table."""
        keyed = ensure_parallelism(self.docs).select(
            "doc_id", row_key(self.docs), _digest(), text_or_empty().alias("text")
        )
        signatures = self.forest.sign(keyed)
        distinct_texts = signatures.groupBy("digest").agg(
            F.min(
                struct(isnull("doc_id").alias("nameless"), "doc_id", "row_key")
            ).alias("first"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
            first("labels").alias("labels"),
        )
        return materialize(
            distinct_texts.withColumn("text_id", monotonically_increasing_id())
        )

    @cached_property
    def _homes(self) -> Homes:
        return Homes.of(
            self.forest.visits(self._texts),
            self._texts.select("text_id", "digest", "copies", "shingles"),
        )

    @cached_property
    def _all_tiles(self) -> MaterializedStep:
        return MaterializedStep(self._homes.plan_tiles())

    @cached_property
    def _candidate_texts(self) -> DataFrame:
        """Texts with at least one candidate, materialized so that all verification passes share one shuffle."""
        distinct_texts = _key_by_digest(self.docs).dropDuplicates(["digest"])
        return materialize(
            distinct_texts.join(
                self._homes.residents.select("digest"), "digest", "left_semi"
            )
        )

    def _classify(self, summaries: DataFrame) -> DataFrame:
        """Return digest, n_links, class_size, founder (the class's canonical document) and is_founder per text."""
        linked = (
            summaries.groupBy("text_id")
            .agg(F.sum("linked").alias("linked"))
            .join(_find_components(summaries), "text_id")
        )
        texts = materialize(
            self._texts.select("text_id", "digest", "first", "copies").join(
                linked, "text_id", "left"
            )
        )

        clustered = texts.filter("root IS NOT NULL")
        classes = clustered.groupBy("root").agg(
            F.min("first").alias("founder"), F.sum("copies").alias("class_size")
        )
        singletons = texts.filter("root IS NULL").withColumns(
            {"founder": col("first"), "class_size": col("copies")}
        )
        all_texts = singletons.unionByName(
            salted_join(clustered, materialize(classes), ["root"])
        )
        n_links = "copies - 1 + coalesce(linked, 0) AS n_links"
        is_canonical = "founder = first AS is_founder"
        return materialize(
            all_texts.selectExpr(
                "digest", n_links, "class_size", "founder", is_canonical
            )
        )

    def _cliques(self, pivot_plan: MaterializedStep) -> MaterializedStep:
        """Find large groups of texts that are similar enough to one pivot (`root`) to form a clique."""
        clique_threshold = (1 + self.forest.threshold) / 2 + _ROUNDING_MARGIN
        pivot_links = self._verify(pivot_plan, list_links, LINK_SCHEMA).filter(
            col("similarity") > clique_threshold
        )
        members = pivot_links.selectExpr(
            "explode(array(text_id, other))", "least(text_id, other)"
        ).distinct()
        return MaterializedStep(self._homes.large(members.toDF("text_id", "root")))

    def _summaries_outside(self, groups: MaterializedStep) -> DataFrame:
        """Summarize all links except those between members of the same group in `groups`."""
        return self._summaries(
            MaterializedStep(self._homes.settled(groups.rows).plan_tiles())
            if groups.count
            else self._all_tiles
        )

    def _summaries(self, plan: MaterializedStep) -> DataFrame:
        return self._verify(plan, summarize_links, LINK_SUMMARY_SCHEMA)

    def _texts_for(self, plan: MaterializedStep) -> DataFrame:
        """Return one (digest, text) row per text in `plan`. The result may also include other texts."""
        if plan.count > MAX_BROADCAST_CANDIDATES.of(self.docs.sparkSession):
            return self._candidate_texts
        digest_hashes = broadcast(plan.rows.select(xxhash64("digest").alias("wanted")))
        matched = _key_by_digest(self.docs).join(
            digest_hashes, xxhash64("digest") == col("wanted"), "left_semi"
        )
        return matched.dropDuplicates(["digest"])

    def _verify(
        self,
        plan: MaterializedStep,
        verify_tile: Callable[[pa.Table, LshForest], pa.Table],
        schema: str,
    ) -> DataFrame:
        spark = self.docs.sparkSession
        forest = self.forest
        tile_rows = salted_join(plan.rows, self._texts_for(plan), ["digest"]).drop(
            "digest"
        )
        # Tile sizes are skewed. Range partitioning balances rows across tasks, whereas hash partitioning would not.
        tiles = tile_rows.repartitionByRange(
            get_shuffle_partitions(spark), "low", "high"
        ).groupBy("low", "high")
        return materialize(
            tiles.applyInArrow(lambda tile: verify_tile(tile, forest), schema)
        )


def _find_components(summaries: DataFrame) -> DataFrame:
    edges = summaries.filter("text_id != other").selectExpr("text_id AS node", "other")
    return find_component_roots(edges).toDF("text_id", "root")


def _key_by_digest(docs: DataFrame) -> DataFrame:
    return docs.select(_digest(), text_or_empty().alias("text"))


def _digest() -> Column:
    return fingerprint(text_or_empty()).alias("digest")
