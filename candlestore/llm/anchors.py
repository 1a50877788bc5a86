"""Content-defined anchors: the position of the minimum n-gram hash in each sliding window of a text (winnowing).

Identical windows have their anchor at the same offset, and adjacent windows usually share one. The suffixes that
start at anchors (about one in 85 for 200-byte windows) are therefore enough to find every duplicate window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from candlestore.llm.arrays import run_offsets

_BLOCK_BITS = 16
_BLOCK_WINDOWS = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHORTEST_WINDOW = 16
LONGEST_WINDOW = 2**_BLOCK_BITS - _BLOCK_WINDOWS


class Anchors(NamedTuple):
    """Each anchor's row, position and n-gram hash, plus the start offsets of the first and last windows selecting it."""

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def gram_size(window: int) -> int:
    """Choose an n-gram size large enough to make repeats rare, but at most half the window to keep anchors sparse."""
    return max(size for size in (8, 16, 32) if 2 * size <= window)


def find_anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> Anchors:
    """Find the anchors of all windows contained in a single row of a ragged byte array. Positions index into `data`."""
    num_windows = len(data) - window + 1
    if num_windows < 1:
        return Anchors(*[np.empty(0, np.int64)] * 5)
    block_anchors = [
        _find_block_anchors(data, start, window)
        for start in range(0, num_windows, _BLOCK_WINDOWS)
    ]
    change_points, positions, hashes = map(np.concatenate, zip(*block_anchors))
    unique_idx = run_offsets(positions)[:-1]
    first_starts = np.union1d(change_points[unique_idx], offsets[offsets < num_windows])
    anchor_idx = unique_idx[
        np.searchsorted(change_points[unique_idx], first_starts, side="right") - 1
    ]
    rows = np.searchsorted(offsets, first_starts, side="right") - 1
    last_starts = np.minimum(
        np.append(first_starts[1:], num_windows) - 1, offsets[rows + 1] - window
    )
    return Anchors(
        *(
            values[first_starts <= last_starts]
            for values in (
                rows,
                positions[anchor_idx],
                hashes[anchor_idx],
                first_starts,
                last_starts,
            )
        )
    )


def _find_block_anchors(
    data: np.ndarray, start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes in a cache-sized block, with each new position and hash."""
    block = data[start : start + _BLOCK_WINDOWS + window - 1]
    ngram_size = gram_size(window)
    hashes = np.ndarray(len(block) - 7, "<u8", block, strides=1) * _HASH_MULTIPLIER
    hashed_length = 8
    while hashed_length < ngram_size:
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes[:-hashed_length] * _HASH_MULTIPLIER + hashes[hashed_length:]
        ) * _HASH_MULTIPLIER
        hashed_length *= 2
    # Pack the position into the low bits so the sliding minimum also gives the argmin, with ties resolved leftmost.
    position_mask = np.uint64(2**_BLOCK_BITS - 1)
    sliding_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window - ngram_size + 1 - span):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        span += step
    change_points = run_offsets(sliding_min)[:-1]
    positions = (sliding_min[change_points] & position_mask).astype(np.int64)
    return start + change_points, start + positions, hashes[positions].view(np.int64)
