"""Encode batches of texts with a tokenizer from the ``tokenizers`` library."""

from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderflow.llm.kernels.words import (
    Words,
    between,
    is_space,
    split_at_spaces,
    split_words,
    text_bytes,
)

# If a tokenizer is sensitive to anything a splitter discards, encoding this text word by word changes its token IDs.
_PROBE_TEXT = "  The cat's  paw,\tit 's 12 345 !? (x)\r\n\nE\u0301 \u0301a ΟΔΟΣ σ\x0b語 語\x0c-- -- so..., A.b end. \n"
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 200
_SEPARATOR = "`"

Splitter = Callable[[pa.Array], Words]


class Encoder:
    """Produces the same token IDs as ``Tokenizer.encode`` without special tokens, truncation or padding.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached, up to a fixed number of
    words per process. This is several times faster than encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known: dict[str, bytes] = {}

    def __reduce__(self):
        return Encoder, (self._definition,)

    @property
    def vocabulary_size(self) -> int:
        """The highest token ID plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets of each text within it."""
        if self._split is None:
            data, bounds = text_bytes(
                pa.array(map(self._ids, texts.to_pylist()), pa.large_binary())
            )
            return data.view(np.uint32), bounds // 4
        words = self._split(texts)
        data, bounds = text_bytes(
            self._word_ids(words.vocabulary.to_numpy(zero_copy_only=False)).take(
                words.codes
            )
        )
        return data.view(np.uint32), bounds[words.bounds] // 4

    def _word_ids(self, words: np.ndarray) -> pa.Array:
        encoded_words = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded_words) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            batch_words = words[batch_indices].tolist()
            for index, word, ids in zip(
                batch_indices, batch_words, self._ids_of_each(batch_words)
            ):
                encoded_words[index] = ids
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[word] = ids
        return pa.array(encoded_words, pa.large_binary())

    def _ids_of_each(self, words: list[str]) -> list[bytes]:
        """Encode words as one delimited text, falling back to per-word calls if the separator ID is ambiguous."""
        data = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        ends = (
            4 * np.flatnonzero(np.frombuffer(data, np.uint32) == self._separator_id)
        ).tolist()
        if len(ends) != len(words):
            return list(map(self._ids, words))
        return [data[start + 4 : end] for start, end in pairwise([-4, *ends])]

    def _ids(self, text: str) -> bytes:
        return array(
            "I",
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        ).tobytes()

    @cached_property
    def _separator_id(self) -> int:
        ids = array("I", self._ids(_SEPARATOR))
        return ids[0] if len(ids) == 1 else -1

    @cached_property
    def _split(self) -> Splitter | None:
        """The splitter that yields the fewest distinct words while preserving token IDs, or None."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
        )
        for splitter in (_split_into_stems, split_at_spaces):
            words = splitter(pa.array([probe]))
            if self._ids(probe) == b"".join(
                map(self._ids, words.vocabulary.take(words.codes).to_pylist())
            ):
                return splitter
        return None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _split_into_stems(texts: pa.Array) -> Words:
    """Split into words, lowercasing initial capitals and separating any period or comma that follows a letter."""
    data, bounds = text_bytes(texts)
    data, space_mask = data.copy(), is_space(data)
    # Skip capitals followed by non-ASCII: a combining accent may compose with the lowercase letter but not the capital.
    capital_offsets = (
        np.flatnonzero(between(data[1:-1], "A", "Z") & (data[2:] < 0x80)) + 1
    )
    data[capital_offsets[space_mask[capital_offsets - 1]]] += ord("a") - ord("A")
    punct_offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return split_words(
        data,
        bounds,
        ~space_mask,
        cuts=punct_offsets[between(data[punct_offsets - 1], "a", "z")],
    )
