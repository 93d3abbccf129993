"""Shard file format: token ids bit-packed at the minimum width for the vocabulary.

All numbers are little-endian. The file layout is:

    blocks            ids of ``bits`` bits each, least significant bit first; blocks are byte-aligned
    block offsets     int64 per block, plus an end offset
    document bounds   int64 per document, plus an end offset, measured in tokens
    document ids      int64 per document
    id null mask      one byte per document
    footer            magic, bit width, tokens per block, block count, document count

Reading a token range touches only the blocks that contain it, and requires NumPy but not Spark.
"""

import struct
from typing import BinaryIO

import numpy as np

from orderflow.llm.kernels.arrays import lengths_to_bounds

MAGIC = b"PACKTOK1"
_FOOTER = struct.Struct("<8sIIQQ")


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack ``token_ids`` into ``bits`` bits each. Raises ``ValueError`` if an id does not fit."""
    if len(token_ids) and int(token_ids.max()) >> bits:
        raise ValueError(f"Token id {token_ids.max()} does not fit into {bits} bits.")
    # Eight ids fill exactly ``bits`` bytes, so each has a fixed bit offset within its row.
    rows = np.pad(token_ids, (0, -len(token_ids) % 8)).astype(np.uint64).reshape(-1, 8)
    packed = np.zeros((len(rows), bits), np.uint8)
    for column in range(8):
        first_byte, shift = divmod(column * bits, 8)
        shifted = rows[:, column] << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(token_ids) * bits + 7) // 8]


def unpack(data: bytes, bit_offsets: np.ndarray, bits: int) -> np.ndarray:
    """Decode the token ids that start at ``bit_offsets`` in ``data``."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    return (
        words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64) & (1 << bits) - 1
    ).astype(np.uint32)


class ShardWriter:
    """Appends documents to a stream, keeping only their lengths, their ids and one partial block in memory."""

    def __init__(self, stream: BinaryIO, bits: int, block_tokens: int):
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._waiting = np.zeros(0, np.uint32)
        self._block_bytes: list[int] = []
        self.lengths: list[int] = []
        self.doc_ids: list[int | None] = []
        self.token_count = 0

    def add(
        self, doc_ids: list[int | None], token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append a batch of documents, given their concatenated ``token_ids``."""
        self.doc_ids += doc_ids
        self.lengths += lengths.tolist()
        self.token_count += len(token_ids)
        self._waiting = np.concatenate((self._waiting, token_ids))
        while len(self._waiting) >= self._block_tokens:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index and footer."""
        if len(self._waiting):
            self._write_block()
        index = (
            lengths_to_bounds(self._block_bytes),
            lengths_to_bounds(self.lengths),
            [doc_id or 0 for doc_id in self.doc_ids],
        )
        for section in index:
            self._stream.write(np.asarray(section, "<i8").tobytes())
        self._stream.write(bytes(doc_id is None for doc_id in self.doc_ids))
        counts = len(self._block_bytes), len(self.doc_ids)
        self._stream.write(_FOOTER.pack(MAGIC, self._bits, self._block_tokens, *counts))

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_tokens])
        self._block_bytes.append(self._stream.write(pack(block, self._bits)))


class ShardReader:
    """Provides random access to a shard in any seekable binary stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        file_size = stream.seek(0, 2)
        footer = self._read(max(0, file_size - _FOOTER.size), file_size).rjust(
            _FOOTER.size
        )
        magic, self.bits, self.block_tokens, block_count, doc_count = _FOOTER.unpack(
            footer
        )
        if magic != MAGIC:
            raise ValueError("This is no complete token shard.")
        entry_count = block_count + 2 * doc_count + 2
        index = self._read(
            file_size - _FOOTER.size - 8 * entry_count - doc_count,
            file_size - _FOOTER.size,
        )
        sections = np.split(
            np.frombuffer(index, "<i8", entry_count),
            [block_count + 1, block_count + doc_count + 2],
        )
        self._block_offsets, self.bounds, doc_ids = sections
        self.doc_ids = [
            None if is_null else doc_id
            for doc_id, is_null in zip(doc_ids.tolist(), index[8 * entry_count :])
        ]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(
                f"Tokens {start} to {end} are not among the shard's {self.bounds[-1]}."
            )
        chunks = [np.zeros(0, np.uint32)]
        for block in range(start // self.block_tokens, -(-end // self.block_tokens)):
            block_start = block * self.block_tokens
            positions = np.arange(
                max(start - block_start, 0), min(end - block_start, self.block_tokens)
            )
            chunks.append(
                unpack(
                    self._read(*self._block_offsets[block : block + 2]),
                    positions * self.bits,
                    self.bits,
                )
            )
        return np.concatenate(chunks)

    def document(self, doc_index: int) -> np.ndarray:
        """Read the token ids of the document at ``doc_index`` in the shard."""
        return self.tokens(self.bounds[doc_index], self.bounds[doc_index + 1])

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)
