"""Tests that iterative graph algorithms shuffle little data per edge and are correct on block-partitioned graphs."""

import random

import numpy as np
import pytest
from reelmill.graph.blocks import Block
from reelmill.graph.packing import (
    downcast_unsigned,
    pack,
    pack_floats,
    unpack,
    unpack_floats,
)
from reelmill.graph.sketches import Sketches


def make_random_cast_edges(
    num_actors: int, num_titles: int, cast_size: int
) -> list[tuple]:
    rng = random.Random(0)
    names = [f"Actor {i:04d}" for i in range(num_actors)]
    return [
        (actor, f"Title {i}")
        for i in range(num_titles)
        for actor in rng.sample(names, cast_size)
    ]


def make_chain_edges(length: int) -> list[tuple]:
    """Return the edges of a path through `length` titles, starting at the first actor."""
    names = ["Actor 0000", *(f"Link {i}" for i in range(length))]
    return [(actor, f"Sequel {i}") for i in range(length) for actor in names[i : i + 2]]


def estimate_cardinality(node_ids: np.ndarray) -> int:
    """Return the cardinality estimate of a single sketch built directly from all `node_ids`."""
    indices = np.arange(len(node_ids))
    offsets = np.array([0, len(node_ids)])
    source_block = Block(node_ids, np.ones_like(indices), indices, indices < 0, offsets)
    target_block = Block(
        node_ids[:1], offsets[1:], np.zeros_like(indices), indices >= 0, offsets
    )
    return Sketches.merged(
        target_block, dict(Sketches.of_nodes(source_block).parcels(source_block))
    ).estimates()[0]


@pytest.mark.parametrize(
    "values", [[], [1.0], [1.0] * 9, [1.0, 300.0, 1.0, 1e200], list(range(1, 600)) * 2]
)
def test_packed_numbers_round_trip(values):
    counts = np.array(values, float)
    assert unpack(pack(downcast_unsigned(counts)))[0].tolist() == values
    np.testing.assert_array_equal(unpack_floats(pack_floats(1 / counts)), 1 / counts)
    np.testing.assert_allclose(
        unpack_floats(pack_floats(1 / counts, precision=28)), 1 / counts, rtol=2**-29
    )
