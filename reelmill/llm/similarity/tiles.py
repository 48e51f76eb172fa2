"""Co-locate candidates for verification without enumerating candidate pairs.

Each text is assigned to a cluster (`home`) that usually also contains its candidates. Large clusters are split into
blocks of bounded size. A tile is a pair of blocks, or a block paired with itself. Each text is replicated to the tiles
that pair its block with every block in its candidates' clusters. Each candidate pair is therefore compared in exactly
one tile, however many trees generated it, and very large near-duplicate groups are spread across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelmill.operators.joins import salted_join
from reelmill.settings import Setting
from reelmill.sources.scratch import materialize

# Target number of texts per block. A text with more than _SHINGLES_PER_TEXT shingles counts as multiple texts.
TEXTS_PER_BLOCK = Setting("spark.reelmill.blockTexts", 256)
_SHINGLES_PER_TEXT = 1024

# Label propagation rounds that spread the minimum text_id through shared nodes. Affects only the number of tiles.
_HOMING_STEPS = 2

# Sentinel subcluster (`wing`) for texts that are not in a resolved group.
_OPEN_WING = -1


class Homes:
    """Cluster assignments for candidate texts, used to build verification plans.

    `residents` (text_id, shingles, ..., home, wing) holds each text's cluster (`home`) and subcluster (`wing`).
    `candidate_clusters` (text_id, home) lists the clusters each text must be compared with.

    A *resolved* group needs no further internal comparisons and gets its own subcluster and blocks. A plan has one row
    per text and tile that needs it, with the text's `block` and the tile's two blocks, `low` and `high`.
    """

    def __init__(self, members: DataFrame, candidate_clusters: DataFrame):
        self.residents = materialize(members)
        self._calls = candidate_clusters
        self._block_texts = TEXTS_PER_BLOCK.of(members.sparkSession)
        num_blocks = ceil(F.sum(_load()) / self._block_texts).alias("blocks")
        self._wings = materialize(
            self.residents.groupBy("home", "wing").agg(
                num_blocks, F.min("text_id").alias("pivot")
            )
        )
        block_index = pmod(xxhash64("text_id"), "blocks")
        self._placed = salted_join(
            self.residents, self._wings, ["home", "wing"]
        ).withColumn("own_number", block_index)

    @classmethod
    def of(cls, text_nodes: DataFrame, texts: DataFrame) -> "Homes":
        """Cluster the `texts` that share a node in `text_nodes` (text_id, node) using label propagation."""
        labeled = text_nodes.withColumn("home", col("text_id"))
        for _ in range(_HOMING_STEPS):
            nodes = labeled.groupBy("node").agg(
                F.min("home").alias("home"), count("*").alias("texts")
            )
            propagated = salted_join(
                labeled.drop("home"),
                materialize(nodes.filter("texts > 1").drop("texts")),
                ["node"],
            )
            labeled = materialize(
                propagated.withColumn(
                    "home", F.min("home").over(Window.partitionBy("text_id"))
                )
            )
        node_clusters = materialize(labeled.select("node", "home").distinct())
        candidate_clusters = materialize(
            salted_join(labeled.drop("home"), node_clusters, ["node"])
            .select("text_id", "home")
            .distinct()
        )
        members = texts.join(labeled.select("text_id", "home").distinct(), "text_id")
        return cls(
            members.withColumn("wing", lit(_OPEN_WING).cast("long")), candidate_clusters
        )

    def plan_tiles(self) -> DataFrame:
        """Build a plan that compares all candidate pairs except those within the same resolved group."""
        subclusters = salted_join(self._calls, self._wings, ["home"])
        targets = subclusters.selectExpr(
            "text_id", "home AS other_home", "wing AS other_wing", "blocks"
        )
        joined = self._placed.drop("blocks").join(targets, "text_id")
        unresolved = joined.filter(
            (col("wing") == _OPEN_WING) | (col("wing") != col("other_wing"))
        )
        return self._as_plan(unresolved, _block_indexes())

    def plan_probes(self) -> DataFrame:
        """Build a linear-size plan that compares each block of a large cluster only with the cluster's first block."""
        return self._plan_around(0, self._placed)

    def plan_pivots(self) -> DataFrame:
        """Build a linear-size plan that compares each text of a large cluster only with its pivot (minimum text_id)."""
        block_index = when(col("text_id") == col("pivot"), -1).otherwise(
            col("own_number")
        )
        return self._plan_around(-1, self._placed.withColumn("own_number", block_index))

    def large(self, groups: DataFrame) -> DataFrame:
        """Return the members of `groups` (text_id, root) whose group exceeds one block, joined with `residents`."""
        members = groups.join(self.residents, "text_id")
        loads = members.groupBy("root").agg(F.sum(_load()).alias("load"))
        large_groups = materialize(loads.filter(col("load") > self._block_texts))
        return salted_join(
            members, large_groups, ["root"], "left_semi", skew_from=groups
        )

    def settled(self, groups: DataFrame) -> "Homes":
        """Return a copy with each of `groups` (text_id, root) marked as resolved, in its own subcluster."""
        reassigned = self.residents.drop("wing").join(
            groups.selectExpr("text_id", "root AS wing"), "text_id", "left"
        )
        return Homes(reassigned.fillna({"wing": _OPEN_WING}), self._calls)

    def _plan_around(self, hub_block: int, assignments: DataFrame) -> DataFrame:
        large_clusters = assignments.filter("blocks > 2").selectExpr(
            "*", "home AS other_home", "wing AS other_wing"
        )
        return self._as_plan(
            large_clusters,
            when(col("own_number") == hub_block, _block_indexes()).otherwise(
                lit([hub_block])
            ),
        )

    def _as_plan(self, texts: DataFrame, target_blocks: Column) -> DataFrame:
        """Replicate each row to the tiles pairing its block with `target_blocks` in its other_home and other_wing."""
        own_block = xxhash64("home", "wing", "own_number")
        other_block = xxhash64("other_home", "other_wing", "number")
        tile_key = least(own_block, other_block).alias("low"), greatest(
            own_block, other_block
        ).alias("high")
        replicated = texts.withColumn("number", explode(target_blocks))
        return replicated.select(
            *self.residents.drop("home", "wing").columns,
            own_block.alias("block"),
            *tile_key
        )


def _load() -> Column:
    return ceil(col("shingles") / _SHINGLES_PER_TEXT)


def _block_indexes() -> Column:
    return sequence(lit(0), col("blocks") - 1)
