"""Hamming-distance search on bit-sliced fingerprints.

A block of 64 fingerprints is stored as 64 bit planes: plane ``p`` is one word holding bit ``p`` of
each fingerprint. One XOR then compares a query bit against the whole block. The 64 distance
counters are bit-sliced in the same way, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from citerate.llm.arrays import ranges, slice_by_size

WIDTH = 64

_ALL_LANES_MASK = np.uint64(2**WIDTH - 1)
_BLOCKS_PER_BATCH = 2**14


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of pairs ``i < j < stops[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    indices = np.flatnonzero(np.arange(1, len(stops) + 1) < stops)
    first_blocks = (indices + 1) // WIDTH
    n_blocks = (stops[indices] - 1) // WIDTH - first_blocks + 1
    for batch in slice_by_size(n_blocks, _BLOCKS_PER_BATCH):
        queries = np.repeat(indices[batch], n_blocks[batch])
        blocks = ranges(first_blocks[batch], n_blocks[batch])
        offsets = blocks * WIDTH
        masks = _lane_mask_from(queries + 1 - offsets) & ~_lane_mask_from(
            stops[queries] - offsets
        )
        matched, lanes = _compare_blocks(
            fingerprints[queries], planes, blocks, masks, radius
        )
        hits, lane_indices = np.nonzero(_unpack_bits(lanes))
        yield queries[matched[hits]], offsets[matched[hits]] + lane_indices


def _compare_blocks(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the query-block pairs with a match within the radius."""
    n_bits = max(radius.bit_length(), 2)
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    bias = 2**n_bits - 1 - radius
    counters = np.zeros((n_bits, len(queries)), np.uint64)
    counters[[bit for bit in range(n_bits) if bias >> bit & 1]] = _ALL_LANES_MASK
    indices = np.arange(len(queries))
    for first_plane in range(0, WIDTH, 4):
        a, b, c, d = (
            planes[plane][blocks] ^ (-(queries >> plane & 1)).view(np.uint64)
            for plane in range(first_plane, first_plane + 4)
        )
        counters[0], carry_ab = _carry_save_add(counters[0], a, b)
        counters[0], carry_cd = _carry_save_add(counters[0], c, d)
        counters[1], carry = _carry_save_add(counters[1], carry_ab, carry_cd)
        for bit in range(2, n_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lanes = lanes & ~carry
        if not lanes.all():
            active = np.flatnonzero(lanes)
            indices, queries, blocks, lanes = (
                indices[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            counters = counters[:, active]
    return indices, lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % WIDTH))
    packed = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, WIDTH)


def _lane_mask_from(start_lanes: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES_MASK << start_lanes.clip(0, WIDTH - 1).astype(np.uint64)
    return np.where(start_lanes < WIDTH, shifted, np.uint64(0))
