"""Multi-pattern search using a shift table (Wu and Manber, 1994), over sequences of positive integers."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderflow.llm.kernels.arrays import GOLDEN_GAMMA, mix64, concat_ranges

_BLOCK_SIZE = 3
# Positions scanned per cursor. The scan is vectorized across many cursors.
_SCAN_LENGTH = 256


class WuManber:
    """Finds all occurrences of equal-length patterns, given as the distinct rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_SIZE, (self.length + 1) // 2)
        max_shift = self.length - self._block + 1
        self._table_bits = min(26, (8 * len(patterns) * max_shift).bit_length())
        self._shift = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for start in range(max_shift):
            self._shift[self._slots(patterns[:, start : start + self._block])] = (
                max_shift - 1 - start
            )
        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        if len(text) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        windows = sliding_window_view(text, self.length)
        starts = self._possible_starts(windows[:, -self._block :])
        keys = self._bucket_keys(windows[starts])
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = starts.repeat(counts)
        pattern_ids = self._by_key[concat_ranges(bucket_starts, counts)]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def _possible_starts(self, last_blocks: np.ndarray) -> np.ndarray:
        """Advance each cursor by the shift for its window's last block, and return the positions with zero shift."""
        cursors = np.arange(0, len(last_blocks), _SCAN_LENGTH)
        limits = np.minimum(cursors + _SCAN_LENGTH, len(last_blocks))
        candidates = []
        while len(cursors):
            shifts = self._shift[self._slots(last_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Combine the last block's bucket with a prefix hash, to avoid checking every pattern in a large bucket."""
        return self._slots(windows[:, -self._block :]) << 32 | _hash_rows(
            windows[:, : -self._block], 32
        )

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks, self._table_bits)


def _hash_rows(rows: np.ndarray, bits: int) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = hashes * GOLDEN_GAMMA + column.astype(np.uint64)
    return (mix64(hashes) >> 64 - bits).view(np.int64)
