"""Node centrality measures: PageRank, core number and reach."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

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
from reelmill.graph.messages import Messenger, per_node, repeat
from reelmill.graph.packing import downcast_unsigned, pack, unpack
from reelmill.graph.sketches import Sketches
from reelmill.sources.scratch import MaterializedStep, materialize

# Materialize the core estimates and check for convergence at this iteration interval.
CORE_ITERATIONS_PER_PLAN = 4


def pagerank(
    graph: CastGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the undirected graph for a fixed number of iterations. The mean score is 1."""
    with Messenger(graph, weight=2) as messenger:

        def update_scores(scores: DataFrame) -> DataFrame:
            contributions = messenger.to_neighbours(
                scores.selectExpr("node", "degree", "score / degree AS share")
            )
            return per_node(
                contributions, f"1 - {damping} + {damping} * sum(share) AS score"
            )

        scores = repeat(
            graph.nodes.selectExpr("node", "degree", "1d AS score"),
            update_scores,
            iterations,
            cut_every=5,
        )
    return graph.nodes.join(scores, "node").select("kind", "name", "score")


def compute_core_numbers(graph: CastGraph) -> DataFrame:
    """Return each node's degree and core number (k-core decomposition).

    Starting from its degree, each node takes the h-index of its neighbours' values. The values never increase and
    converge to the core numbers (Lü et al., "The H-index of a network node", 2016), so iteration stops once
    their sum is unchanged.
    """
    core_sum = F.sum(
        when(col("origin") == STATE_KEY, col("data").cast("string").cast("long"))
    )
    with BlockGraph(graph, weight=2) as blocks:
        messages, checkpoint, is_decreasing = blocks.no_parcels(), None, True
        while is_decreasing:
            for side in (TITLES, ACTORS) * CORE_ITERATIONS_PER_PLAN:
                messages = blocks.step(side, messages, _send_cores)
            prev_checkpoint, checkpoint = checkpoint, MaterializedStep(
                messages, total=core_sum
            )
            messages = checkpoint.rows
            if prev_checkpoint:
                is_decreasing = (
                    checkpoint.measures["total"] < prev_checkpoint.measures["total"]
                )
                prev_checkpoint.discard()
        title_cores = blocks.per_node(TITLES, messages, _update_cores, {"core": "long"})
        actor_cores = blocks.per_node(
            ACTORS,
            blocks.step(TITLES, messages, _send_cores),
            _update_cores,
            {"core": "long"},
        )
        cores = materialize(
            actor_cores.union(title_cores).select("node", col("core").cast("int"))
        )
        checkpoint.discard()
    return graph.nodes.join(cores, "node").select("kind", "name", "degree", "core")


def _send_cores(block: Block, inbox: Inbox, batch: int) -> Outbox:
    """Send each node's core estimate to its neighbours, and emit the block total as a string for Spark to sum."""
    [cores] = _update_cores(block, inbox, batch)
    edge_values = downcast_unsigned(cores)[block.ends]
    yield from (
        (block_id, pack(edge_values[edges])) for block_id, edges in block.routes()
    )
    yield STATE_KEY, str(cores.sum()).encode()


def _update_cores(block: Block, inbox: Inbox, _: int) -> list[np.ndarray]:
    neighbour_cores = [
        unpack(data)[0] for origin, data in inbox.items() if origin != STATE_KEY
    ]
    return [
        (
            _h_index(block, np.concatenate(neighbour_cores))
            if neighbour_cores
            else block.degrees
        )
    ]


def _h_index(block: Block, values: np.ndarray) -> np.ndarray:
    """Return each node's h-index: the largest h such that at least h of its edges have `values` of h or more."""
    # Each node has one histogram bin per h from 1 to its degree, so there are exactly as many bins as edge values.
    end_offsets = np.cumsum(block.degrees)
    start_offsets = end_offsets - block.degrees
    histogram = np.bincount(
        np.minimum(start_offsets[block.ends] + values, end_offsets[block.ends]) - 1,
        minlength=len(values),
    )
    count_at_least_h = (
        np.repeat(end_offsets, block.degrees) - np.cumsum(histogram) + histogram
    )
    h = np.arange(1, len(values) + 1) - np.repeat(start_offsets, block.degrees)
    return np.add.reduceat(count_at_least_h >= h, start_offsets, dtype=np.int64)


def reach(graph: CastGraph, steps: int = 3) -> DataFrame:
    """Estimate the number of actors within 1 to `steps` co-star steps of each actor, including the actor.

    Each node holds a HyperLogLog sketch of the actors it reaches, and each step merges the neighbours' sketches
    (Boldi et al., "HyperANF", 2011). The cost per step scales with the number of edges, not of actor pairs.
    """
    column_types = {f"reach_{step}": "long" for step in range(1, steps + 1)}
    with BlockGraph(graph, weight=100) as blocks:
        messages = blocks.no_parcels()
        for step in range(steps):
            if step == 1:
                # The first step is cheap. Repeat it so the floors it computed propagate ahead of the sketches.
                messages = blocks.step(
                    TITLES,
                    blocks.step(ACTORS, messages, _forward_state),
                    _send_title_sketches,
                )
            messages = blocks.step(
                TITLES,
                blocks.step(ACTORS, messages, _send_actor_sketches),
                _send_title_sketches,
            )
        estimates = materialize(
            blocks.per_node(ACTORS, messages, _get_final_estimates, column_types)
        )
    return graph.by_actor_name(estimates)


def _read_reach_state(actors: Block, inbox: Inbox) -> tuple[Sketches, list[np.ndarray]]:
    """Return the actors' sketches and their non-decreasing reach estimates for each completed step."""
    if STATE_KEY not in inbox:
        return Sketches.of_nodes(actors), []
    sketches = Sketches.merged(actors, inbox)
    prev_estimates = unpack(inbox[STATE_KEY])
    return sketches, [
        *prev_estimates,
        np.maximum.reduce([*prev_estimates, sketches.estimates()]),
    ]


def _send_actor_sketches(actors: Block, inbox: Inbox, _: int) -> Outbox:
    sketches, estimates = _read_reach_state(actors, inbox)
    yield from sketches.parcels(actors)
    yield STATE_KEY, pack(*estimates)


def _forward_state(actors: Block, inbox: Inbox, _: int) -> Outbox:
    yield from replace(
        Sketches.of_nodes(actors), floors=Sketches.merged(actors, inbox).floors
    ).parcels(actors)
    yield STATE_KEY, inbox[STATE_KEY]


def _send_title_sketches(titles: Block, inbox: Inbox, _: int) -> Outbox:
    yield from Sketches.merged(titles, inbox).parcels(titles)
    yield STATE_KEY, inbox[STATE_KEY]


def _get_final_estimates(actors: Block, inbox: Inbox, _: int) -> list[np.ndarray]:
    return _read_reach_state(actors, inbox)[1]
