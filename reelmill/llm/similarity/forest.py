"""Candidate generation for similarity joins using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns a text a label whose digits are MinHash values, and the sorted labels form a prefix trie. Two texts
with similarity s share their first d digits with probability s^d. Starting from its leaves, each text shortens its
prefixes one level at a time, going from its smallest bucket (trie node) to its largest within a level. It stops as soon
as a text at the similarity threshold would be found with the target recall. As a result, it keeps a longer prefix in
buckets that are skewed by a common passage.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from reelmill.llm.batches import to_list_array, lengths_to_offsets, map_texts
from reelmill.llm.similarity.shingles import HASH_MULTIPLIER, Shingles
from reelmill.operators.joins import salted_join
from reelmill.operators.sizing import get_shuffle_partitions
from reelmill.sources.scratch import MaterializedStep, materialize

# A label is packed into the 63 bits of a non-negative long.
DIGITS, DIGIT_BITS = 7, 9

# Sized so that a slice's shingles stay in the CPU cache while all hash functions are applied.
_SLICE_BYTES = 512 * 1024


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that finds each pair with Jaccard similarity >= `threshold` with probability >= `recall`."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    trees: int = 45
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and a shingle needs a word"
            )
        self.stop()

    def stop(self) -> tuple[int, int]:
        """Return the prefix depth needed for the target recall, and how many of the largest buckets use depth + 1."""
        for depth in range(DIGITS, 0, -1):
            for num_deeper in range(self.trees - 1, -1, -1) if depth < DIGITS else [0]:
                if self.miss_probability(depth, num_deeper) <= 1 - self.recall:
                    return depth, num_deeper
        raise ValueError(
            f"{self.trees} trees cannot reach this recall at this threshold"
        )

    def miss_probability(self, depth: int, num_deeper: int) -> float:
        """Return an upper bound on the false negative probability at the threshold, regardless of bucket sizes.

        Two texts become candidates if they share the longer prefix in any tree. Sharing the shorter prefix in more
        than `num_deeper` trees is also enough: both texts rank those buckets in the same order, so both use the
        shorter prefix in the smallest one.
        """
        p_short = self.threshold**depth
        p_long = self.threshold ** (depth + 1)
        return sum(
            math.comb(self.trees, matches)
            * (p_short - p_long) ** matches
            * (1 - p_short) ** (self.trees - matches)
            for matches in range(num_deeper + 1)
        )

    def sign(self, texts: DataFrame) -> DataFrame:
        """Replace the non-null `text` column with a `shingles` count and MinHash `labels`, one per tree."""
        return map_texts(
            texts, self._sign, "shingles long, labels array<long>", _SLICE_BYTES
        )

    def visits(self, signatures: DataFrame) -> DataFrame:
        """Map each `text_id` to the trie nodes matching its `labels`. Texts that share a `node` are candidates."""
        depth, num_deeper = self.stop()
        leaves = signatures.select(
            "text_id", posexplode("labels").alias("tree", "label")
        )
        partitioned = leaves.repartitionByRange(
            get_shuffle_partitions(signatures.sparkSession), "label", "text_id"
        )
        tries = partitioned.sortWithinPartitions("label")
        pruned = MaterializedStep(
            tries.mapInArrow(
                lambda batches: _drop_singleton_leaves(batches, depth), tries.schema
            )
        )

        ancestors = pruned.rows.withColumn("node", _prefix_hash(depth))
        bucket_sizes = materialize(
            ancestors.groupBy("node").count().filter("count > 1")
        )
        rank = row_number().over(
            Window.partitionBy("text_id").orderBy(desc("count"), "node")
        )
        nodes = [
            when(col("rank") > num_deeper, col("node")),
            *([_prefix_hash(depth + 1)] if num_deeper else []),
        ]
        ranked = salted_join(ancestors, bucket_sizes, ["node"]).withColumn("rank", rank)
        text_nodes = materialize(
            ranked.select("text_id", explode(array(*nodes)).alias("node")).dropna()
        )
        pruned.discard()
        return text_nodes

    def _sign(self, texts: pa.Array) -> list[pa.Array]:
        shingles = Shingles.of(texts, self.shingle_words)
        hashes = shingles.hashes()
        offsets = lengths_to_offsets(shingles.counts)[:-1]
        permuted = np.empty_like(hashes)
        minhashes = np.empty((self.trees * DIGITS, len(texts)), np.uint32)
        for hash_index, row in enumerate(minhashes):
            multiplier = np.uint32(
                xxhash.xxh32_intdigest(b"%d/%d" % (self.seed, hash_index)) | 1
            )
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), offsets, out=row
            )
        digits = (
            (minhashes.T * HASH_MULTIPLIER >> np.uint64(64 - DIGIT_BITS))
            .astype(np.int64)
            .reshape(-1, DIGITS)
        )
        labels = (digits << DIGIT_BITS * np.arange(DIGITS - 1, -1, -1)).sum(axis=1)
        return [
            pa.array(shingles.counts),
            to_list_array(labels, np.full(len(texts), self.trees)),
        ]


def _prefix_hash(depth: int) -> Column:
    return xxhash64(
        "tree", lit(depth), shiftright("label", DIGIT_BITS * (DIGITS - depth))
    )


def _drop_singleton_leaves(
    sorted_leaves: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Drop leaves with a unique prefix (nearly all). Keep those at batch boundaries, which may match across batches."""
    for batch in sorted_leaves:
        if batch.num_rows:
            prefixes = batch["label"].to_numpy() >> DIGIT_BITS * (DIGITS - depth)
            same_prefix = np.concatenate(
                [[True], prefixes[1:] == prefixes[:-1], [True]]
            )
            yield batch.filter(same_prefix[:-1] | same_prefix[1:])
