"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from orderflow.llm.kernels.arrays import owners


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return owners(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        distinct = self.vocabulary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(
    data: np.ndarray,
    bounds: np.ndarray,
    word_mask: np.ndarray,
    cuts: np.ndarray | None = None,
) -> Words:
    """Extract runs of bytes selected by ``word_mask`` as words, also splitting at text boundaries and ``cuts``."""
    is_start = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    split_offsets = (
        bounds[bounds < len(data)]
        if cuts is None
        else np.append(bounds[bounds < len(data)], cuts)
    )
    is_start[split_offsets] = word_mask[split_offsets]
    is_end = word_mask.copy()
    is_end[:-1] &= is_start[1:] | ~word_mask[1:]
    starts = np.flatnonzero(is_start)
    offsets = np.concatenate(([0], np.cumsum(np.flatnonzero(is_end) + 1 - starts)))
    strings = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[word_mask])
    )
    encoded = strings.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, bounds),
    )


def split_at_spaces(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, bounds = text_bytes(texts)
    return split_words(data, bounds, ~is_space(data))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return (data >= ord(first)) & (data <= ord(last))


def is_alphanumeric(lowercased: np.ndarray) -> np.ndarray:
    """Return a mask of bytes in lowercased text that are digits, letters or part of a non-ASCII character."""
    return (
        between(lowercased, "0", "9")
        | between(lowercased, "a", "z")
        | (lowercased >= 0x80)
    )
