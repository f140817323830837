"""Bit-parallel minimum edit distance between a pattern and any substring of a text (Myers, 1999).

A column of the dynamic-programming table is stored as two bit vectors that mark its positive and
negative vertical deltas, so each character of text costs a few word operations.
"""

from collections.abc import Iterable

import numpy as np

WORD_BITS = 64


def find_best_match(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance and the earliest end offset of a substring achieving it."""
    masks: dict[str, int] = {}
    for row, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg = all_rows_mask, 0
    distance, best = len(pattern), (len(pattern), 0)
    for end, char in enumerate(text, 1):
        v_pos, v_neg, h_pos, h_neg = _next_column(masks.get(char, 0), v_pos, v_neg)
        v_pos &= all_rows_mask
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        if distance < best[0]:
            best = distance, end
    return best


def min_edit_distances(
    match_masks: Iterable[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance of each pattern (at most 64 characters) in its own text.

    For each text position, ``match_masks`` yields one bit mask per pattern, marking the pattern
    characters that equal its text's character at that position.
    """
    distances = lengths.astype(np.uint64)
    min_distances = distances.copy()
    last_row = distances - 1
    v_neg = np.zeros(len(lengths), np.uint64)
    v_pos = ~v_neg
    for match_mask in match_masks:
        v_pos, v_neg, h_pos, h_neg = _next_column(match_mask, v_pos, v_neg)
        distances += h_pos >> last_row & 1
        distances -= h_neg >> last_row & 1
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances.astype(np.int64)


def _next_column(match_mask, v_pos, v_neg):
    """Return the next column's vertical and horizontal deltas. Accepts integers or word arrays."""
    x_h = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
    h_pos, h_neg = v_neg | ~(x_h | v_pos), v_pos & x_h
    x_v = match_mask | v_neg
    h_pos_shifted = h_pos << 1
    return h_neg << 1 | ~(x_v | h_pos_shifted), h_pos_shifted & x_v, h_pos, h_neg
