"""Weighted shingle sets, probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling" (2018).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderflow.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    changes,
    mix64,
    owners,
    concat_ranges,
    find_runs,
)
from orderflow.llm.kernels.words import split_at_spaces

_ARRIVALS_PER_BATCH = 1 << 18

WeightedSet = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes and their weights for a batch of texts, sorted by hash within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Shingles":
        """Build shingles of ``shingle_size`` consecutive lowercased words.

        A shorter text yields one shingle, and a text without words yields none. A shingle that occurs n times has
        weight 1 + ln n, so repetition counts without dominating the rest of the text.
        """
        words = split_at_spaces(pc.utf8_lower(texts))
        padded_bounds = lengths_to_bounds(np.maximum(words.counts, shingle_size))
        padded = np.zeros(padded_bounds[-1] + shingle_size, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
        rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
        for shift in range(shingle_size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded[shift : shift + len(rolling_hashes)]
            )
        counts = np.where(
            words.counts > 0, np.diff(padded_bounds) - shingle_size + 1, 0
        )
        hashes = mix64(rolling_hashes[concat_ranges(padded_bounds[:-1], counts)])
        bounds = lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        run_starts, frequencies = find_runs(changes(hashes, owners(bounds)))
        return cls(
            hashes[run_starts],
            1 + np.log(frequencies),
            np.searchsorted(run_starts, bounds),
        )

    def sets(self) -> list[WeightedSet]:
        """Return a ``(hashes, weights)`` pair for each text."""
        return [
            (self.hashes[start:end], self.weights[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ``size``-byte signature per text. The fraction of matching bytes estimates similarity.

        Each shingle generates Poisson arrivals at a rate equal to its weight and assigns them to random registers.
        A register stores a random byte from its earliest arrival. A shingle is pruned once its arrival time passes
        the maximum across its text's registers, which takes one arrival for most shingles of a long text.
        """
        text_count = len(self.bounds) - 1
        min_times = np.full(text_count * size, np.inf)
        signature_bytes = np.zeros(text_count * size, np.uint8)
        hashes = self.hashes
        neg_inv_weights = -1 / self.weights
        text_ids = owners(self.bounds)
        last_times, draw_count = np.zeros(len(hashes)), 0
        while len(hashes):
            batch_size = max(
                1, min(draw_count // 3, _ARRIVALS_PER_BATCH // len(hashes))
            )
            random_bits = mix64(
                hashes
                + GOLDEN_GAMMA
                * np.arange(
                    draw_count + 1, draw_count + batch_size + 1, dtype=np.uint64
                )[:, None]
            )
            times = (
                np.log(((random_bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
                * neg_inv_weights
            )
            times[0] += last_times
            times = times.cumsum(axis=0) if batch_size > 1 else times
            registers = text_ids * size + (
                (random_bits & 0xFFFFFFFF) * size >> 32
            ).view(np.int64)
            np.minimum.at(min_times, registers.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times[registers])
            signature_bytes[registers.ravel()[min_indices]] = random_bits.ravel()[
                min_indices
            ].astype(np.uint8)
            active = np.flatnonzero(
                times[-1] < min_times.reshape(text_count, size).max(axis=1)[text_ids]
            )
            hashes = hashes[active]
            neg_inv_weights = neg_inv_weights[active]
            text_ids = text_ids[active]
            last_times = times[-1, active]
            draw_count += batch_size
        return signature_bytes.reshape(text_count, size)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the probability Jaccard similarity of two non-empty weighted sets.

    This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]). With equal weights
    it reduces to the standard Jaccard index. Sorting by x / y turns each inner sum into two cumulative sums.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    indices = np.minimum(
        np.searchsorted(left_hashes, right_hashes), len(left_hashes) - 1
    )
    is_shared = left_hashes[indices] == right_hashes
    x = left_weights[indices[is_shared]]
    y = right_weights[is_shared]
    ratio_order = np.argsort(x / y, kind="stable")
    x, y = x[ratio_order], y[ratio_order]
    sums = (left_weights.sum() - x.cumsum()) / x + (
        right_weights.sum() - y.sum() + y.cumsum()
    ) / y
    return round(float((1 / sums).sum()), 12)
