"""HyperLogLog sketches for every node in a block, in a compression-friendly encoding.

Spark's built-in sketches use one byte per register once merged, and shuffle compression saves little of that. Here
each register is serialized as a nibble, with similar sketches stored next to each other. An item's *coupon* encodes its
register index, extra hash bits and rank. Sparse sketches store coupons directly, giving a nearly exact cardinality.

Each node sends a *floor* with its sketch: a lower bound on every register of its next sketch. Its neighbours then omit
all ranks at or below that floor. Near a hub this prunes most ranks without changing any register.
"""

import math
from dataclasses import dataclass

import numpy as np

from reelmill.graph.blocks import Block, Inbox, Outbox
from reelmill.graph.packing import downcast_unsigned, pack, unpack

# HyperLogLog with 2^11 registers has a standard error of 2.3%.
LG_REGISTERS = 11
NUM_REGISTERS = 1 << LG_REGISTERS
# A sketch with more coupons than this switches to the dense (registers only) representation.
MAX_SPARSE_COUPONS = 192

_HASH_SEED = 9001
_RANK_BITS = 5
_REGISTER_SHIFT = _RANK_BITS + 8
_COUPON_BITS = _REGISTER_SHIFT + LG_REGISTERS
# Number of sketches per batch during cardinality estimation.
_STRIP_SIZE = 32


@dataclass(frozen=True)
class Sketches:
    """The sparse and dense HyperLogLog sketches of a block's nodes.

    `listed` holds each node's number of entries in `coupons`, or 0 if it has a row in `registers` instead.
    `floors` holds each node's floor, and `far_floors` holds the neighbour's floor for each edge.
    """

    listed: np.ndarray
    coupons: np.ndarray
    registers: np.ndarray
    floors: np.ndarray
    far_floors: np.ndarray

    @classmethod
    def of_nodes(cls, block: Block) -> "Sketches":
        """Create one sketch per node, containing only that node."""
        zeros = (
            np.zeros(shape, np.uint8)
            for shape in ((0, NUM_REGISTERS), len(block.nodes), len(block.ends))
        )
        return cls(
            np.ones(len(block.nodes), np.int64), _hash_to_coupons(block.nodes), *zeros
        )

    @classmethod
    def merged(cls, block: Block, inbox: Inbox) -> "Sketches":
        """Merge the sketches each node received from its neighbours."""
        entries = [np.zeros(0, np.int64)]
        is_dense = np.zeros(len(block.nodes), bool)
        registers = np.zeros((len(block.nodes), NUM_REGISTERS), np.uint8)
        rows = list(registers)
        far_floors, applied_floors = np.zeros((2, len(block.ends)), np.uint8)
        for peer, edges in block.routes():
            (
                far_floors[edges],
                applied_floors[edges],
                levels,
                bases,
                nibbles,
                counts,
                *coupons,
            ) = unpack(inbox[peer])
            endpoints = block.ends[edges].astype(np.int64)
            entries.append(
                np.repeat(endpoints << _COUPON_BITS, counts)
                | _delta_decode_coupons(*coupons)
            )
            receivers = endpoints[_argsort_by_level(levels)]
            is_dense[receivers] = True
            for receiver, row in zip(
                receivers.tolist(), _decode_registers(bases, nibbles)
            ):
                np.maximum(rows[receiver], row, out=rows[receiver])

        entries = np.sort(np.concatenate(entries))
        entries = entries[np.diff(entries, prepend=-1) > 0]
        node_indices = entries >> _COUPON_BITS
        coupons = _low_bits(entries, _COUPON_BITS)
        counts = np.bincount(node_indices, minlength=len(block.nodes))
        min_ranks = _max_per_node(block, applied_floors)
        is_dense |= (counts > MAX_SPARSE_COUPONS) | (min_ranks > 0)
        dense_entries = entries[is_dense[node_indices]]
        ranks = _low_bits(dense_entries, _RANK_BITS).astype(np.uint8)
        np.maximum.at(registers.reshape(-1), dense_entries >> _REGISTER_SHIFT, ranks)
        registers = np.maximum(registers[is_dense], min_ranks[is_dense, None])

        # A node's next sketch is a superset of its current sketch and of its neighbours' next sketches.
        floors = _max_per_node(block, far_floors)
        floors[is_dense] = np.maximum(floors[is_dense], registers.min(axis=1))
        return cls(
            np.where(is_dense, 0, counts),
            coupons[~is_dense[node_indices]],
            registers,
            floors,
            far_floors,
        )

    def parcels(self, block: Block) -> Outbox:
        """Serialize each node's sketch for its neighbours, with registers relative to the sketch's minimum (*base*)."""
        is_dense = self.listed == 0
        row_indices = np.cumsum(is_dense) - 1
        levels = np.zeros(len(is_dense), np.uint16)
        levels[is_dense] = 1 + 15 * np.log2(self.registers.sum(axis=1, dtype=np.uint16))
        bases = self.registers.min(axis=1)
        deltas = self.registers - bases[:, None]

        # The few registers that overflow a nibble are sent as coupons.
        overflow_indices = np.flatnonzero(deltas > 15)
        deltas.reshape(-1)[overflow_indices] = 0
        overflow_coupons = (
            overflow_indices % NUM_REGISTERS << _REGISTER_SHIFT
        ) | self.registers.take(overflow_indices)
        coupons = np.concatenate([self.coupons, overflow_coupons])
        counts = self.listed.copy()
        counts[is_dense] = np.bincount(
            overflow_indices // NUM_REGISTERS, minlength=len(bases)
        )
        offsets = _start_offsets(self.listed)
        offsets[is_dense] = len(self.coupons) + _start_offsets(counts[is_dense])

        low, high = np.hsplit(deltas, 2)
        nibbles = high * 16 | low
        for peer, edges in block.routes():
            endpoints = block.ends[edges]
            floors = self.far_floors[edges]
            lengths = counts[endpoints]
            dense_mask = is_dense[endpoints]
            coupon_indices = np.arange(lengths.sum()) + np.repeat(
                offsets[endpoints] - _start_offsets(lengths), lengths
            )

            # Raise each base to the receiver's floor. Sketches only stay similar if shifted by the same amount.
            shifts = np.zeros(len(endpoints), np.uint8)
            shifts[dense_mask] = np.clip(
                floors[dense_mask].astype(int)
                - bases[row_indices[endpoints[dense_mask]]],
                0,
                15,
            )
            sent_levels = shifts.astype(np.uint16) << 8 | levels[endpoints]
            order = _argsort_by_level(sent_levels)
            sent_rows = row_indices[endpoints[order]]
            payload = *_rebase_registers(
                bases[sent_rows], nibbles[sent_rows], shifts[order]
            ), *_filter_coupons_above(floors, lengths, coupons[coupon_indices])
            yield peer, pack(self.floors[endpoints], floors, sent_levels, *payload)

    def estimates(self) -> np.ndarray:
        """Estimate cardinality per node (Ertl, "New cardinality estimation algorithms for HyperLogLog", 2017)."""
        zero_ratio, total = np.zeros((2, len(self.registers)))
        for start in range(0, len(self.registers), _STRIP_SIZE):
            batch = self.registers[start : start + _STRIP_SIZE]
            zero_ratio[start : start + _STRIP_SIZE] = (batch == 0).sum(
                axis=1, dtype=np.uint16
            ) / NUM_REGISTERS
            # Build the float32 bit pattern of 2^-register directly.
            total[start : start + _STRIP_SIZE] = (
                ((127 - batch).astype(np.int32) << 23).view(np.float32).sum(axis=1)
            )
        total += NUM_REGISTERS * sum(
            zero_ratio ** (2**power) * 2 ** (power - 1)
            for power in range(1, LG_REGISTERS + 5)
        )
        counts = self.listed.copy()
        counts[self.listed == 0] = np.round(
            NUM_REGISTERS**2 / (2 * math.log(2) * total)
        )
        return counts


def _argsort_by_level(levels: np.ndarray) -> np.ndarray:
    """Return the indices of the dense sketches in ascending order of fill level."""
    return np.argsort(levels, kind="stable")[np.count_nonzero(levels == 0) :]


def _max_per_node(block: Block, values: np.ndarray) -> np.ndarray:
    """Return the maximum of `values` over each node's edges."""
    maxima = np.zeros(len(block.nodes), values.dtype)
    np.maximum.at(maxima, block.ends, values)
    return maxima


def _rebase_registers(
    bases: np.ndarray, nibbles: np.ndarray, shifts: np.ndarray
) -> list[np.ndarray]:
    """Re-encode `nibbles` in place against `bases + shifts`, clamping lower registers up. `shifts` must be sorted."""
    start = np.count_nonzero(shifts == 0)
    low = shifts[start:, None]
    high = shifts[start:, None] * 16
    nibbles[start:] = (
        np.maximum(nibbles[start:] & 15, low) | np.maximum(nibbles[start:] & 240, high)
    ) - (low | high)
    return [bases + shifts, nibbles]


def _filter_coupons_above(
    floors: np.ndarray, counts: np.ndarray, coupons: np.ndarray
) -> list[np.ndarray]:
    """Keep coupons ranked above their edge's floor, returning per-edge counts and the delta-encoded coupons."""
    edges = np.repeat(np.arange(len(counts)), counts)
    above_floor = _low_bits(coupons, _RANK_BITS) > floors[edges]
    return [
        downcast_unsigned(np.bincount(edges[above_floor], minlength=len(counts))),
        *_delta_encode_coupons(coupons[above_floor]),
    ]


def _decode_registers(bases: np.ndarray, nibbles: np.ndarray) -> np.ndarray:
    nibbles = nibbles.reshape(-1, NUM_REGISTERS // 2)
    registers = np.hstack([nibbles & 15, nibbles // 16])
    registers += bases[:, None]
    return registers


def _delta_encode_coupons(coupons: np.ndarray) -> list[np.ndarray]:
    """Encode coupons as ranks and byte planes of hash deltas. A sketch's coupons are sorted, so deltas are small."""
    deltas = _low_bits(
        np.diff(coupons >> _RANK_BITS, prepend=0), _COUPON_BITS - _RANK_BITS
    )
    return [
        plane.astype(np.uint8)
        for plane in (_low_bits(coupons, _RANK_BITS), deltas, deltas >> 8, deltas >> 16)
    ]


def _delta_decode_coupons(ranks: np.ndarray, *delta_bytes: np.ndarray) -> np.ndarray:
    deltas = sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(delta_bytes))
    return _low_bits(np.cumsum(deltas) << _RANK_BITS, _COUPON_BITS) | ranks


def _hash_to_coupons(nodes: np.ndarray) -> np.ndarray:
    """Hash nodes with the 128-bit MurmurHash3 used by `hll_sketch_agg`, so the registers match Spark's sketches."""
    keys = nodes.astype(np.uint64) * np.uint64(0x87C37B91114253D5)
    keys = (keys << np.uint64(31) | keys >> np.uint64(33)) * np.uint64(
        0x4CF5AD432745937F
    )
    initial_state = np.uint64(_HASH_SEED ^ keys.itemsize)
    h1 = (keys ^ initial_state) + initial_state
    h1, h2 = _mix_hashes(h1), _mix_hashes(h1 + initial_state)
    # The rank is the position of the first set bit in the top 30 bits.
    ranks = 31 - np.frexp((h1 + h2 + h2) >> np.uint64(34))[1]
    address = (h1 + h2).view(np.int64)
    extra_bits = _low_bits(address >> LG_REGISTERS, _REGISTER_SHIFT - _RANK_BITS)
    return (
        _low_bits(address, LG_REGISTERS) << _REGISTER_SHIFT
        | extra_bits << _RANK_BITS
        | ranks
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 1):
        hashes = (hashes ^ hashes >> np.uint64(33)) * np.uint64(factor)
    return hashes


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _low_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
    return values & (1 << num_bits) - 1
