"""Batched forward-backward inference for linear-chain CRFs."""

from typing import NamedTuple

import numpy as np

from citerate.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges

BLOCK_LENGTH = 256

# A block's transfer matrix costs O(n_labels^3) per position, so it only pays off with few labels.
_MAX_LABELS_FOR_BLOCKS = 64


class Posterior(NamedTuple):
    """Marginal label probabilities at each position, and the expected count of each transition."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    block_length: int = BLOCK_LENGTH,
) -> Posterior:
    """Run exact inference on concatenated chains of the given lengths.

    ``scores`` has a row per label and a column per position, and ``transitions[a, b]`` scores
    label ``b`` after ``a``. Chains longer than ``block_length`` are split into blocks that are
    processed as a batch, which does not affect the result.
    """
    emissions = np.exp(scores - scores.max(axis=0))
    transition_weights = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    boundary_counts = 0
    if (
        lengths.max(initial=0) > block_length
        and len(transition_weights) <= _MAX_LABELS_FOR_BLOCKS
    ):
        lengths, boundary_counts = _split_into_blocks(
            emissions, transition_weights, lengths, block_length
        )
    marginals, within_block_counts = _filter_and_smooth(
        emissions, transition_weights, lengths
    )
    return Posterior(marginals, within_block_counts + boundary_counts)


def _split_into_blocks(
    emissions: np.ndarray,
    transition_weights: np.ndarray,
    lengths: np.ndarray,
    block_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block lengths and the expected transition counts across block boundaries.

    The forward and backward messages into each block's first and last positions are multiplied
    into ``emissions`` in place, so that the block can be treated as an independent chain.
    """
    n_blocks = -(-lengths // block_length)
    chain_ids = lengths_to_segment_ids(n_blocks)
    sizes = np.minimum(
        lengths[chain_ids] - block_length * ranges(0, n_blocks), block_length
    )
    linked_blocks = np.flatnonzero(n_blocks[chain_ids] > 1)
    starts = lengths_to_offsets(sizes)[linked_blocks]
    transfers = _transfer_matrices(
        emissions, transition_weights, starts, sizes[linked_blocks]
    )

    successors = np.flatnonzero(np.diff(chain_ids[linked_blocks]) == 0) + 1
    forward, backward = np.ones((2, len(linked_blocks), len(transition_weights)))
    for i in successors:
        message = forward[i - 1] @ transfers[i - 1] @ transition_weights
        forward[i] = message / message.max()
    boundary_counts = np.zeros(transition_weights.shape)
    for i in successors[::-1]:
        suffix_weights = transition_weights * (transfers[i] @ backward[i])
        backward[i - 1] = suffix_weights.sum(axis=1) / suffix_weights.max()
        joint = (forward[i - 1] @ transfers[i - 1])[:, None] * suffix_weights
        boundary_counts += joint / joint.sum()
    emissions[:, starts] *= forward.T
    emissions[:, starts + sizes[linked_blocks] - 1] *= backward.T
    return sizes, boundary_counts


def _transfer_matrices(
    emissions: np.ndarray,
    transition_weights: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return each block's relative path weights, summed by first and last label."""
    transfers = np.eye(len(transition_weights)) * emissions.T[starts, None]
    for step in range(1, sizes.max()):
        active = np.flatnonzero(sizes > step)
        extended = (
            transfers[active]
            @ transition_weights
            * emissions.T[starts[active] + step, None]
        )
        transfers[active] = extended / extended.sum(axis=(1, 2), keepdims=True)
    return transfers


def _filter_and_smooth(
    emissions: np.ndarray, transition_weights: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Run forward filtering and backward smoothing.

    Columns are packed in time-major order with the longest chain first, so each time step is one
    matrix product over all active chains.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    order = lengths_to_offsets(lengths)[longest_first][
        ranges(0, n_active)
    ] + lengths_to_segment_ids(n_active)
    offsets = lengths_to_offsets(n_active).tolist()
    steps = [
        (slice(previous_start, previous_start + end - start), slice(start, end))
        for previous_start, start, end in zip(offsets, offsets[1:], offsets[2:])
    ]
    emissions = emissions.take(order, axis=1)

    beliefs = emissions / emissions.sum(axis=0)
    predicted = np.empty_like(beliefs)
    for previous, current in steps:
        predicted[:, current] = transition_weights.T @ beliefs[:, previous]
        joint = predicted[:, current] * emissions[:, current]
        beliefs[:, current] = joint / joint.sum(axis=0)

    pair_weights = np.zeros(transition_weights.shape)
    for previous, current in reversed(steps):
        correction = beliefs[:, current] / predicted[:, current]
        pair_weights += beliefs[:, previous] @ correction.T
        beliefs[:, previous] *= transition_weights @ correction

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return Posterior(
        beliefs.take(inverse_order, axis=1), pair_weights * transition_weights
    )
