"""Block-partitioned message passing, for iterative algorithms where shuffling a row per edge is too expensive.

Actors and titles are each hash-partitioned into blocks. Two blocks store their shared edges in the same order, so
everything one sends to the other fits in a single row, a *message* of compressed arrays with no node ids. The number
of blocks grows with the square root of the edge count, which keeps the message size constant.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelmill.graph.cast_graph import CastGraph
from reelmill.graph.packing import pack, unpack
from reelmill.session import build_iterative_session
from reelmill.settings import ROWS_PER_KEY

ACTORS, TITLES = "actor", "title"
# A message sent to this key carries state to the block with the same id in the next step.
STATE_KEY = -1

_MIN_EDGES_PER_MESSAGE = 8
_MESSAGE_DDL = "block int, origin int, batch int, data binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "origin": pa.int32(),
        "batch": pa.int32(),
        "data": pa.binary(),
    }
)

# Incoming messages, keyed by origin block id.
Inbox = dict[int, bytes]
# Outgoing messages, as (destination block id, payload) pairs.
Outbox = Iterable[tuple[int, bytes]]


@dataclass(frozen=True)
class Block:
    """A graph partition: its sorted `nodes`, their `degrees`, and their edges ordered by destination block.

    For each edge, `ends` holds the local endpoint's index in `nodes`, and `to_leaf` whether the remote endpoint has
    degree 1. The edges to block b span `starts[b]` to `starts[b + 1]`.
    """

    nodes: np.ndarray
    degrees: np.ndarray
    ends: np.ndarray
    to_leaf: np.ndarray
    starts: np.ndarray

    def edges_to(self, block_id: int) -> slice:
        return slice(self.starts[block_id], self.starts[block_id + 1])

    def routes(self) -> Iterator[tuple[int, slice]]:
        """Yield the id of each adjacent block and the slice of edges that lead to it."""
        return (
            (block_id, self.edges_to(block_id))
            for block_id in np.flatnonzero(np.diff(self.starts)).tolist()
        )


class BlockGraph:
    """A graph partitioned into cached blocks, so each step shuffles only messages. Use as a context manager."""

    def __init__(self, graph: CastGraph, weight: int):
        """`weight` is the cost per edge and step, relative to processing one small row."""
        edges_per_message = max(
            ROWS_PER_KEY.of(graph.spark) / weight, _MIN_EDGES_PER_MESSAGE
        )
        self._count = max(1, math.ceil(math.sqrt(graph.edge_count / edges_per_message)))
        self.spark = build_iterative_session(graph.spark, self._count)
        edges = graph.edge_table.rows_in(self.spark)
        self._blocks = {
            ACTORS: self._cut(edges, ACTORS, TITLES),
            TITLES: self._cut(edges, TITLES, ACTORS),
        }

    def __enter__(self) -> "BlockGraph":
        return self

    def __exit__(self, *_) -> None:
        for blocks in self._blocks.values():
            blocks.unpersist()

    def no_parcels(self) -> DataFrame:
        return self.spark.range(0).selectExpr(
            "int(id) AS block", "0 AS origin", "0 AS batch", "X'' AS data"
        )

    def step(
        self,
        side: str,
        messages: DataFrame,
        send_fn: Callable[[Block, Inbox, int], Outbox],
        num_batches: int = 1,
    ) -> DataFrame:
        """Deliver `messages` to the blocks of `side`, call `send_fn` per block and batch, and return its messages."""

        def send_messages(
            block_id: int, block: Block, inboxes: list[Inbox]
        ) -> pa.Table:
            outgoing = [
                (
                    (block_id, STATE_KEY, batch, data)
                    if destination == STATE_KEY
                    else (destination, block_id, batch, data)
                )
                for batch, inbox in enumerate(inboxes)
                for destination, data in send_fn(block, inbox, batch)
            ]
            return (
                pa.table(
                    [list(column) for column in zip(*outgoing)],
                    schema=_MESSAGE_ARROW_SCHEMA,
                )
                if outgoing
                else _MESSAGE_ARROW_SCHEMA.empty_table()
            )

        return self._deliver(side, messages, num_batches, send_messages, _MESSAGE_DDL)

    def per_node(
        self,
        side: str,
        messages: DataFrame,
        read_fn: Callable[[Block, Inbox, int], Iterable[np.ndarray]],
        column_types: dict[str, str],
        num_batches: int = 1,
    ) -> DataFrame:
        """Return a row per `node` of `side` with the columns `read_fn` derives from `messages`, summed over batches."""

        def build_node_table(_: int, block: Block, inboxes: list[Inbox]) -> pa.Table:
            batch_results = (
                read_fn(block, inbox, batch) for batch, inbox in enumerate(inboxes)
            )
            return pa.table(
                [block.nodes, *map(sum, zip(*batch_results))], ["node", *column_types]
            )

        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in ({"node": "long"} | column_types).items()
        )
        return self._deliver(side, messages, num_batches, build_node_table, schema)

    def _deliver(
        self,
        side: str,
        messages: DataFrame,
        num_batches: int,
        block_fn: Callable,
        schema: str,
    ) -> DataFrame:
        def process_cogroup(block_table: pa.Table, message_table: pa.Table) -> pa.Table:
            inboxes = [{} for _ in range(num_batches)]
            for origin, batch, data in zip(
                *(
                    message_table[name].to_pylist()
                    for name in ("origin", "batch", "data")
                )
            ):
                inboxes[batch][origin] = data
            block = Block(*unpack(block_table["edges"][0].as_py()))
            # Sort by origin so floating-point sums do not depend on message arrival order.
            return block_fn(
                block_table["number"][0].as_py(),
                block,
                [dict(sorted(inbox.items())) for inbox in inboxes],
            )

        # Rename to give each step distinct column references, since a multi-step plan reads the blocks repeatedly.
        blocks = self._blocks[side].toDF("number", "edges")
        return (
            blocks.groupBy("number")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )

    def _cut(self, edges: DataFrame, side: str, opposite_side: str) -> DataFrame:
        """Partition the edges into one row per block of `side`, including empty blocks."""
        num_blocks = self._count

        def build_block(id_table: pa.Table, block_edges: pa.Table) -> pa.Table:
            block_edges = block_edges.sort_by(
                [(name, "ascending") for name in ("other", ACTORS, TITLES)]
            )
            nodes, node_indices, degrees = np.unique(
                block_edges[side].to_numpy(), return_inverse=True, return_counts=True
            )
            offsets = np.searchsorted(
                block_edges["other"].to_numpy(), np.arange(num_blocks + 1)
            )
            data = pack(
                nodes,
                degrees,
                node_indices.astype(np.int32),
                block_edges["to_leaf"].to_numpy(),
                offsets,
            )
            return pa.table({"block": id_table["number"], "data": [data]})

        src_block, dst_block = (
            pmod(xxhash64(endpoint), lit(num_blocks)).cast("int")
            for endpoint in (side, opposite_side)
        )
        to_leaf = col(f"{opposite_side}_degree") == 1
        assigned_edges = edges.select(
            ACTORS,
            TITLES,
            src_block.alias("home"),
            dst_block.alias("other"),
            to_leaf.alias("to_leaf"),
        )
        block_ids = self.spark.range(num_blocks, numPartitions=1).selectExpr(
            "int(id) AS number"
        )
        cogrouped = block_ids.groupBy("number").cogroup(assigned_edges.groupBy("home"))
        return (
            cogrouped.applyInArrow(build_block, "block int, data binary")
            .repartition("block")
            .persist()
        )
