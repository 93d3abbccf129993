"""4-bit scalar quantization of unit vectors, for pruning distant pairs without false negatives.

Each code has a *quantization error*: the distance between the reconstructed vector and the original. By the triangle
inequality, the distance between two vectors is at least the distance between their reconstructions minus both errors.
"""

import numpy as np

from orderflow.llm.kernels.forest import l2_normalize

# The maximum distance between unit vectors, so a code with this error is never pruned.
UNKNOWN_ERROR_BOUND = 2.0

_ZERO_POINT = 7.5
# Allows for rounding error in single-precision products.
_TOLERANCE = 1e-3


def quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed 4-bit codes and the quantization error of each unit vector."""
    padded = np.pad(vectors, ((0, 0), (0, vectors.shape[1] % 2)))
    max_abs = np.abs(padded).max(axis=1, keepdims=True)
    high, low = np.hsplit(
        np.rint((padded / np.where(max_abs > 0, max_abs, 1) + 1) * _ZERO_POINT).astype(
            np.uint8
        ),
        2,
    )
    codes = high << 4 | low
    return codes, np.linalg.norm(_dequantize(codes) - padded, axis=1).astype(np.float32)


def may_reach_cosine(
    codes: np.ndarray,
    errors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a ``left`` x ``right`` mask of pairs whose exact cosine similarity could be at least ``threshold``."""
    vectors = _dequantize(codes).astype(np.float32)
    max_distance = (2 - 2 * threshold) ** 0.5 + errors[left, None] + errors[right]
    return 2 - 2 * (vectors[left] @ vectors[right].T) <= max_distance**2 + _TOLERANCE


def _dequantize(codes: np.ndarray) -> np.ndarray:
    return l2_normalize(np.hstack((codes >> 4, codes & 15)) - _ZERO_POINT)
