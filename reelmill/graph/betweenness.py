"""Actor betweenness centrality, estimated with Brandes' two-pass algorithm over a sample of source nodes.

The actor-title graph is bipartite, so each neighbour of a node is either one hop closer to a source or one hop further.
A node therefore forwards its path count along exactly the edges it received no count from, and later sends its weight
back along the others. Each edge carries one value per source and pass, and no visited set is needed.

Title sources start one level after actor sources, so each breadth-first search (BFS) level holds a single node type.
No path passes through an actor with one title, so these actors are never visited, only counted as the title's leaves.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, percentile_approx, xxhash64

from reelmill.graph.blocks import (
    ACTORS,
    STATE_KEY,
    TITLES,
    Block,
    BlockGraph,
    Inbox,
    Outbox,
)
from reelmill.graph.cast_graph import CastGraph
from reelmill.graph.packing import (
    MANTISSA_BITS,
    downcast_unsigned,
    pack,
    pack_floats,
    unpack,
    unpack_floats,
)
from reelmill.sources.graph_store import MOVIE_LABEL
from reelmill.sources.scratch import MaterializedStep, read_steps

log = logging.getLogger(__name__)

# Sampling continues until this many standard errors fit within the error tolerance.
STANDARD_ERRORS = 3
# Sources processed at a time. For each one, a task holds two values per node in its block.
SOURCES_PER_BATCH = 192
# Materialize the backward pass at this interval of BFS levels to bound the query plan size.
LEVELS_PER_PLAN = 32
# Mantissa bits kept when shuffling sampled weights (about nine digits). Sampling error outweighs the rest.
SAMPLE_PRECISION = 28

_SIDES = (ACTORS, TITLES)


def betweenness(
    graph: CastGraph, max_error: float = 0.05, p95_error: float = 0.01
) -> DataFrame:
    """Estimate the mean fraction of shortest paths between two nodes that pass through each actor.

    Paths are counted from a hash-based sample of sources. The sample grows until its standard errors put
    every actor within `max_error` and 95% of them within `p95_error`. The result is exact if all nodes are sampled.
    """
    shuffled_nodes = graph.nodes.orderBy(xxhash64("kind", "name"), "node")
    # Sample enough sources to detect an actor who lies on paths from only a `max_error` fraction of them.
    target_size = min(
        graph.node_count, math.ceil(STANDARD_ERRORS**2 * (1 - max_error) / max_error)
    )
    sample_size, path_shares = 0, []
    estimates = graph.actors.select(
        col("name").alias("actor"), lit(0.0).alias("betweenness")
    )
    with BlockGraph(graph, weight=16) as blocks:
        while sample_size < target_size:
            precision = (
                SAMPLE_PRECISION if target_size < graph.node_count else MANTISSA_BITS
            )
            path_shares.append(
                _accumulate_path_shares(
                    blocks,
                    _batch_sources(
                        shuffled_nodes.limit(target_size).offset(sample_size)
                    ),
                    precision,
                )
            )
            sample_size = target_size
            moments = MaterializedStep(
                _compute_moments(
                    graph, read_steps(graph.spark, path_shares), sample_size
                ),
                worst=F.max("variance") / max_error**2,
                usual=percentile_approx("variance", 0.95) / p95_error**2,
            )
            estimates = moments.rows
            required_size = STANDARD_ERRORS**2 * max(
                moments.measures["worst"], moments.measures["usual"]
            )
            # Finite population correction: sampling without replacement needs fewer sources, at most the node count.
            required_size = math.ceil(
                required_size / (1 + required_size / graph.node_count)
            )
            log.info(
                "betweenness from %d sources, %d needed", sample_size, required_size
            )
            if required_size > sample_size:
                target_size = min(graph.node_count, required_size + required_size // 4)
    for step in path_shares:
        step.discard()
    return estimates.select(
        "actor", least("betweenness", lit(1.0)).alias("betweenness")
    )


def _batch_sources(sources: DataFrame) -> list[np.ndarray]:
    """Split the sources into batches, each an array with one (node, starting BFS level) row per source."""
    # The sample size depends on the error tolerances, not the graph size, so this collect is bounded.
    source_levels = np.array(
        [(source.node, source.kind == MOVIE_LABEL) for source in sources.collect()],
        np.int64,
    )
    return np.array_split(
        source_levels, math.ceil(len(source_levels) / SOURCES_PER_BATCH)
    )


def _compute_moments(
    graph: CastGraph, path_shares: DataFrame, sample_size: int
) -> DataFrame:
    """Compute the mean and variance, across sources, of the share of paths that pass through each actor."""
    scale = 2 / (graph.node_count - 1)
    mean = scale * F.sum("through") / sample_size
    mean_square = scale**2 * F.sum("squares") / sample_size
    moments = path_shares.groupBy("node").agg(
        mean.alias("betweenness"), (mean_square - mean**2).alias("variance")
    )
    return graph.by_actor_name(moments).fillna(0.0)


def _accumulate_path_shares(
    blocks: BlockGraph, batches: list[np.ndarray], precision: int
) -> MaterializedStep:
    """Compute the sum (`through`) and sum of squares (`squares`) of each actor's path weights across sources."""
    levels = _count_paths(blocks, batches)
    weights, checkpoints = blocks.no_parcels(), []
    for level_number in range(len(levels), 0, -1):
        send_weights = partial(_send_weights, batches, level_number, precision)
        weights = blocks.step(
            _SIDES[level_number % 2],
            _union_messages(weights, levels[level_number - 1].rows),
            send_weights,
            len(batches),
        )
        if level_number % LEVELS_PER_PLAN == 0:
            checkpoints.append(MaterializedStep(weights))
            weights = checkpoints[-1].rows
    column_types = {"through": "double", "squares": "double"}
    path_shares = MaterializedStep(
        blocks.per_node(
            ACTORS,
            weights,
            lambda block, inbox, _: _read_sums(block, inbox),
            column_types,
            len(batches),
        )
    )
    for step in levels + checkpoints:
        step.discard()
    return path_shares


def _count_paths(
    blocks: BlockGraph, batches: list[np.ndarray]
) -> list[MaterializedStep]:
    """Run the forward pass and return the shortest-path count messages for each BFS level, starting at level 1."""
    levels: list[MaterializedStep] = []
    while len(levels) < 2 or levels[-1].count:
        level_number = len(levels)
        messages = levels[-1].rows if levels else blocks.no_parcels()
        send_counts = partial(_send_path_counts, batches, level_number)
        levels.append(
            MaterializedStep(
                blocks.step(
                    _SIDES[level_number % 2], messages, send_counts, len(batches)
                )
            )
        )
    levels.pop().discard()
    return levels


def _union_messages(weights: DataFrame, path_counts: DataFrame) -> DataFrame:
    """Union both message types, remapping `path_counts` origins below STATE_KEY so they can share an inbox."""
    return weights.union(
        path_counts.withColumn("origin", STATE_KEY - 1 - col("origin"))
    )


class _BfsLevel:
    """One block's part of a BFS level. `paths` holds shortest-path counts, with a row per node and a column per source.

    A path count message contains a bitmask per edge, marking the sources it has counts for, followed by the counts.
    """

    def __init__(
        self, block: Block, path_messages: Inbox, sources: np.ndarray, number: int
    ):
        self.block = block
        self.of_titles = _SIDES[number % 2] == TITLES
        self.paths = np.zeros((len(block.nodes), len(sources)))
        start_indices = np.flatnonzero(
            (sources[:, 1] == number) & np.isin(sources[:, 0], block.nodes)
        )
        self.paths[
            np.searchsorted(block.nodes, sources[start_indices, 0]), start_indices
        ] = 1
        self.inward = {}
        for origin, data in path_messages.items():
            bitmask, counts = unpack(data)
            self.inward[origin] = bitmask.reshape(-1, math.ceil(len(sources) / 8))
            np.add.at(
                self.paths.reshape(-1),
                self.cells(origin, self.inward[origin]),
                counts.astype(float),
            )

    def outward(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each destination block id with a bitmask of the (edge, source) pairs whose paths continue to it."""
        reached_mask = np.packbits(self.paths > 0, axis=1)
        for block_id, edges in self.block.routes():
            bitmask = reached_mask[self.block.ends[edges]]
            if block_id in self.inward:
                bitmask &= ~self.inward[block_id]
            if self.of_titles:
                bitmask[self.block.to_leaf[edges]] = 0
            if bitmask.any():
                yield block_id, bitmask

    def cells(self, block_id: int, bitmask: np.ndarray) -> np.ndarray:
        """Convert the set bits of `bitmask`, which covers the edges to `block_id`, to flat indices into `paths`."""
        num_sources = self.paths.shape[1]
        active_edges = np.flatnonzero(bitmask.any(axis=1))
        bit_indices = np.flatnonzero(
            np.unpackbits(bitmask[active_edges], axis=1, count=num_sources).view(bool)
        )
        offsets = (
            self.block.ends[self.block.edges_to(block_id)][active_edges]
            - np.arange(len(active_edges))
        ) * num_sources
        return bit_indices + offsets[bit_indices // num_sources]


def _send_path_counts(
    batches: list[np.ndarray], number: int, block: Block, inbox: Inbox, batch: int
) -> Outbox:
    if inbox or number < len(_SIDES):
        level = _BfsLevel(block, inbox, batches[batch], number)
        for block_id, bitmask in level.outward():
            yield block_id, pack(
                bitmask,
                downcast_unsigned(level.paths.take(level.cells(block_id, bitmask))),
            )


def _send_weights(
    batches: list[np.ndarray],
    number: int,
    precision: int,
    block: Block,
    inbox: Inbox,
    batch: int,
) -> Outbox:
    """Send each node's per-path weight of downstream targets back one level, and accumulate actors' dependencies.

    A path's contribution to a node scales linearly with the node's position along it, which avoids overestimating
    the sources' neighbours (Geisberger et al., "Better approximation of betweenness centrality", 2008).
    """
    path_messages = {
        STATE_KEY - 1 - origin: data
        for origin, data in inbox.items()
        if origin < STATE_KEY
    }
    state = inbox.get(STATE_KEY)
    if path_messages:
        level = _BfsLevel(block, path_messages, batches[batch], number)
        weights = np.zeros(level.paths.size)
        for block_id, bitmask in level.outward():
            np.add.at(
                weights, level.cells(block_id, bitmask), unpack_floats(inbox[block_id])
            )
        flat_indices = np.flatnonzero(level.paths > 0)
        node_indices, source_indices = np.divmod(flat_indices, level.paths.shape[1])
        path_counts = level.paths.take(flat_indices)
        distance = (number - batches[batch][:, 1])[source_indices]
        target_weights = 1 / np.maximum(distance, 1)
        if level.of_titles:
            target_weights += np.bincount(block.ends, block.to_leaf)[node_indices] / (
                distance + 1
            )
        else:
            dependencies = distance * path_counts * weights[flat_indices]
            level_sums = [
                np.bincount(node_indices, dependencies**power, len(block.nodes))
                for power in (1, 2)
            ]
            state = pack(*np.add(_read_sums(block, inbox), level_sums))
        weights[flat_indices] += target_weights / path_counts
        for block_id, bitmask in level.inward.items():
            yield block_id, pack_floats(
                weights[level.cells(block_id, bitmask)], precision
            )
    if state:
        yield STATE_KEY, state


def _read_sums(block: Block, inbox: Inbox) -> list[np.ndarray]:
    return (
        unpack(inbox[STATE_KEY])
        if STATE_KEY in inbox
        else [np.zeros(len(block.nodes))] * 2
    )
