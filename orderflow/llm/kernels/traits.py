"""Language-independent word features for the quality classifier."""

from dataclasses import dataclass
from enum import IntFlag, auto

import numpy as np
import pyarrow as pa

from orderflow.llm.kernels.arrays import GOLDEN_GAMMA, changes, mix64
from orderflow.llm.kernels.words import Words, split_at_spaces, text_bytes


class WordTrait(IntFlag):
    """Bit flags for a word's character classes, length and repetition within its text."""

    LOWER = auto()
    UPPER = auto()
    DIGIT = auto()
    SYMBOL = auto()
    SENTENCE_END = auto()
    SAME_AS_LAST = auto()
    ENDS_REPEATED_PHRASE = auto()
    OVERLONG = auto()


# Non-ASCII letters count as lowercase so that words in caseless scripts are treated as ordinary words.
_TRAIT_CHARACTERS = {
    WordTrait.LOWER: b"abcdefghijklmnopqrstuvwxyz"
    + bytes(range(0xC3, 0xE2))
    + bytes(range(0xE3, 0xF0)),
    WordTrait.UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    WordTrait.DIGIT: b"0123456789",
    WordTrait.SYMBOL: b"#$%&*+<=>@[\\]^_`{|}~",
    WordTrait.SENTENCE_END: b".!?",
}
_BYTE_TRAITS = np.array(
    [
        sum(t for t, chars in _TRAIT_CHARACTERS.items() if byte in chars)
        for byte in range(256)
    ],
    np.uint8,
)
_OVERLONG_ASCII = 40
_PHRASE_WORDS = 4


@dataclass(frozen=True)
class WordTraits:
    """The words in a batch of texts, each with its trait flags and text index."""

    words: Words
    traits: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordTraits":
        """Compute the trait flags of every word in ``texts``."""
        words = split_at_spaces(texts)
        (data, bounds), text_ids = text_bytes(words.vocabulary), words.owners()
        vocab_traits = np.bitwise_or.reduceat(_BYTE_TRAITS[data], bounds[:-1])
        vocab_traits[
            np.add.reduceat(data < 0x80, bounds[:-1]) > _OVERLONG_ASCII
        ] |= WordTrait.OVERLONG.value
        traits = vocab_traits[words.codes]
        traits[1:][
            (text_ids[1:] == text_ids[:-1]) & (words.codes[1:] == words.codes[:-1])
        ] |= WordTrait.SAME_AS_LAST.value
        traits[
            _find_repeated_phrase_ends(words.codes, text_ids)
        ] |= WordTrait.ENDS_REPEATED_PHRASE.value
        return cls(words, traits, text_ids)

    def share(
        self, required: WordTrait = WordTrait(0), excluded: WordTrait = WordTrait(0)
    ) -> np.ndarray:
        """Return the fraction of each text's words that have all ``required`` traits and no ``excluded`` traits."""
        matches = np.flatnonzero(
            self.traits & (required | excluded).value == required.value
        )
        return np.diff(np.searchsorted(matches, self.words.bounds)) / np.maximum(
            self.words.counts, 1
        )


def _find_repeated_phrase_ends(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the index of the last word of each n-gram that also occurs earlier in the same text.

    Repeats are found by sorting n-gram hashes packed with their positions.
    """
    ngram_count = max(0, len(codes) - _PHRASE_WORDS + 1)
    hashes = text_ids[:ngram_count].astype(np.uint64)
    position_bits = ngram_count.bit_length()
    for shift in range(_PHRASE_WORDS):
        hashes = hashes * GOLDEN_GAMMA + codes[shift : shift + ngram_count].astype(
            np.uint64
        )
    starts = np.flatnonzero(text_ids[:ngram_count] == text_ids[_PHRASE_WORDS - 1 :])
    sorted_keys = np.sort(
        mix64(hashes[starts]).view(np.int64) << position_bits | starts
    )
    starts = sorted_keys & (1 << position_bits) - 1
    return (
        starts[~changes(sorted_keys >> position_bits, text_ids[starts])]
        + _PHRASE_WORDS
        - 1
    )
