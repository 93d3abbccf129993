"""Content-defined text segmentation using minimizers, so that identical windows can be grouped together.

A window's *anchor* (minimizer) is its fixed-length substring with the lowest hash. Identical windows have the same
anchor regardless of position. Adjacent windows usually share an anchor, and each such run forms a *segment*.
"""

import numpy as np

from orderflow.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    concat_ranges,
    find_runs,
)

# Anchor selection packs each position into these low bits of its hash, which limits the input to 16 MB per call.
_POSITION_MASK = np.uint64((1 << 24) - 1)


def find_segments(
    data: np.ndarray, bounds: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start offset in ``data``, window count, anchor hash and content hash."""
    num_windows = len(data) - window_size + 1
    if num_windows <= 0:
        return (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, np.uint64),
            np.zeros(0, np.uint64),
        )
    hashes = _substring_hashes(data, anchor_size)
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchor_offsets = (
        _sliding_minimum(packed_hashes, window_size - anchor_size + 1) & _POSITION_MASK
    ).view(np.int64)
    tail_lengths = np.minimum(np.diff(bounds), window_size - 1)
    cross_boundary_starts = concat_ranges(bounds[1:] - tail_lengths, tail_lengths)
    anchor_offsets[cross_boundary_starts[cross_boundary_starts < num_windows]] = -1
    starts, window_counts = find_runs(changes(anchor_offsets))
    is_valid = anchor_offsets[starts] >= 0
    starts = starts[is_valid]
    window_counts = window_counts[is_valid]
    return (
        starts,
        window_counts,
        mix64(hashes[anchor_offsets[starts]]),
        _range_hashes(hashes, anchor_size, starts, window_counts + window_size - 1),
    )


def _range_hashes(
    hashes: np.ndarray, width: int, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range by chaining the ``hashes`` of the ``width``-byte substrings that cover it."""
    chained = lengths.astype(np.uint64)
    last_starts = starts + lengths - width
    for offset in range(0, lengths.max(initial=0), width):
        chained = np.where(
            offset < lengths,
            mix64(chained + hashes[np.minimum(starts + offset, last_starts)]),
            chained,
        )
    return chained


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring, combining the hashes of shorter substrings by doubling."""
    width = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    hashes = mix64(hashes + GOLDEN_GAMMA)
    while step := min(width, length - width):
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while step := min(width, window_size - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
