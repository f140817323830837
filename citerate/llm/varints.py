"""Variable-length encoding of non-negative integers, seven bits per byte (LEB128)."""

import numpy as np

from citerate.llm.arrays import lengths_to_offsets


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints, returning the concatenated bytes and their start offsets."""
    sizes = np.ones(len(values), np.uint8)
    for n_bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << n_bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return data, offsets


def decode(encoded: bytes) -> np.ndarray:
    data = np.frombuffer(encoded, np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values
