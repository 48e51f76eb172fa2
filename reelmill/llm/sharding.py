"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Rows are hashed onto a ring on which each shard has many virtual nodes. In ring order, each row is assigned to the next
node clockwise whose shard has spare capacity. No shard exceeds its capacity, and most rows keep their shard when shards
or rows are added.

The ring is divided into a fixed number of cells. All rows in a cell follow the same probe sequence, so assignments are
computed from per-cell counts alone, and each row's shard and slot are derived from its row number in ring order.

Every input row gets its own slot. Exact duplicates are distributed as if they had different keys. Null keys are treated
like any other key, and distinct rows with the same key are ordered by fingerprint. Text gets no special handling. Empty
input produces an empty result. Existing shard or slot columns are overwritten.
"""

import bisect
import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from reelmill.llm.rows import row_key, join_full_rows
from reelmill.operators.ranking import explode_range, number_rows
from reelmill.sources.scratch import materialize

_QUOTA_SCHEMA = pa.schema(
    {
        "cell": "int64",
        "first": "int64",
        "end": "int64",
        "shard": "int32",
        "first_slot": "int64",
    }
)


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring on which a shard may exceed the average load by the fraction `slack`.

    With zero slack, shard sizes differ by at most one row. Higher slack reassigns fewer rows when rebalancing. `cells`
    should be many times the largest expected shard count. Both `cells` and `virtual_nodes` must stay constant for
    assignments to be consistent across runs.
    """

    shards: int
    slack: float = 0.0
    virtual_nodes: int = 256
    cells: int = 16_384

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes, self.cells) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, nodes and cells, and its slack must not be negative"
            )

    def capacities(self, num_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]

    def nodes(self) -> list[tuple[float, int]]:
        """Return (position, shard) for each virtual node in ring order, with positions measured in cells."""

        def ring_position(shard: int, node: int) -> float:
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            return int.from_bytes(digest) / 2**64 * self.cells

        return sorted(
            (ring_position(shard, node), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def quotas(self, cell_counts: Mapping[int, int]) -> Iterator[dict]:
        """Yield assignments of row number ranges [`first`, `end`) to shards, at most cells + shards in total."""
        nodes = self.nodes()
        capacities = self.capacities(sum(cell_counts.values()))
        loads, offset = [0] * self.shards, 0
        for cell, remaining in sorted(cell_counts.items()):
            node_index = bisect.bisect_left(nodes, (cell,))
            while remaining:
                _, shard = nodes[node_index % len(nodes)]
                if quota := min(remaining, capacities[shard] - loads[shard]):
                    yield dict(
                        zip(
                            _QUOTA_SCHEMA.names,
                            (cell, offset, offset + quota, shard, loads[shard]),
                        )
                    )
                    loads[shard] += quota
                    offset += quota
                    remaining -= quota
                node_index += 1


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard. Both are zero-based and contiguous."""
    assigned = join_full_rows(materialize(_assign_slots(df, ring, key)), df)
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files by name gives rows in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_slots(df: DataFrame, ring: HashRing, key: str) -> DataFrame:
    distinct_rows = df.groupBy(row_key(df), xxhash64(key).alias("key_hash")).agg(
        count("*").alias("repeats")
    )
    ring_hash = xxhash64("key_hash", "repeat")
    hashed = explode_range(distinct_rows, col("repeats"), "repeat").select(
        "row_key",
        ring_hash.alias("point"),
        pmod(ring_hash, lit(ring.cells)).alias("cell"),
    )
    numbered = number_rows(hashed, ["cell", "point", "row_key"], "number")
    cell_counts = dict(numbered.groupBy("cell").count().collect())
    quotas = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(ring.quotas(cell_counts)), _QUOTA_SCHEMA)
    )
    return (
        numbered.join(broadcast(quotas), "cell")
        .filter("number >= first AND number < end")
        .selectExpr("row_key", "shard", "first_slot + number - first AS slot")
    )
