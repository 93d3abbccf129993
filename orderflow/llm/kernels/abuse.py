"""Score abuse lexicon matches, weighting each by its edit distance and surrounding context."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderflow.llm.kernels.arrays import changes, concat_ranges, find_runs
from orderflow.llm.kernels.automaton import FuzzyMatcher
from orderflow.llm.kernels.words import Words, is_alphanumeric, split_words, text_bytes

# English, German, French and Spanish words that introduce reported speech or the mention of a word.
REPORTING_WORDS = (
    "said says wrote writes called quoted quote word words term insult slur "
    "sagte schrieb nannte wort begriff "
    "écrit traité mot terme insulte "
    "dijo escribió llamó palabra término insulto"
).split()
# Second-person words in the same languages.
ADDRESSING_WORDS = (
    "you your yourself u ur dich dir dein deine tu toi vous tú usted eres".split()
)

_LETTERS_PER_EDIT = 5
_MIN_FUZZY_STRENGTH = 0.5
_PASSAGE_WORDS = 50


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers applied to the weight of a lexicon hit.

    ``quoted`` applies inside a quotation of at most ``quotation_words`` words. Otherwise, ``reported`` applies if one
    of the preceding ``window`` words introduces reported speech. If neither holds, ``addressed`` applies when a
    second-person word occurs within ``window`` words on either side. ``misspelt`` applies once per edit.
    """

    window: int = 6
    quotation_words: int = 60
    quoted: float = 0.05
    reported: float = 0.3
    addressed: float = 2.0
    misspelt: float = 0.8


@dataclass(frozen=True)
class Lexicon:
    """Terms with strengths from 0 to 1, and an allowlist (``ordinary``) of benign words that resemble misspelt terms.

    Strong terms allow one edit per five letters, up to ``most_edits``.
    """

    terms: Mapping[str, float]
    ordinary: Collection[str] = frozenset()
    most_edits: int = 2
    context: ContextWeights = ContextWeights()

    def resembles(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the closest term within its edit limit, or None."""
        return self._matcher.closest(word)

    def evidence(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's word count, hit counts (all, misspelt, quoted), total weight and peak passage weight."""
        words, quote_offsets, byte_bounds = split(texts)
        strength = np.zeros(len(words.vocabulary))
        edits = np.zeros(len(words.vocabulary), np.int8)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        for code, match in enumerate(map(self._matcher.closest, vocabulary)):
            if match and vocabulary[code] not in self.ordinary:
                edits[code], strength[code] = match[0], self.terms[match[1]]
        hits = np.flatnonzero((strength > 0)[words.codes])
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        codes = words.codes[hits]
        text_starts = words.bounds[text_indices]
        text_ends = words.bounds[text_indices + 1]
        context = self.context

        is_quoted = _in_quotation(
            words, quote_offsets, byte_bounds, hits, context.quotation_words
        )
        window_starts = np.maximum(hits - context.window, text_starts)
        window_ends = np.minimum(hits + context.window + 1, text_ends)
        is_reported = _has_cue_between(words, REPORTING_WORDS, window_starts, hits)
        is_addressed = _has_cue_between(
            words, ADDRESSING_WORDS, window_starts, window_ends
        )
        multipliers = np.select(
            [is_quoted, is_reported, is_addressed],
            [context.quoted, context.reported, context.addressed],
            1.0,
        )
        # Repeats decay geometrically by the term's strength, so repetition alone cannot make a weak term conclusive.
        weights = (
            strength[codes] ** _occurrence_numbers(text_indices, codes)
            * context.misspelt ** edits[codes]
            * multipliers
        )

        prefix_sums = np.concatenate(([0], np.cumsum(weights)))
        peak = np.zeros(len(texts))
        np.maximum.at(
            peak,
            text_indices,
            prefix_sums[
                np.searchsorted(hits, np.minimum(hits + _PASSAGE_WORDS, text_ends))
            ]
            - prefix_sums[:-1],
        )
        return {
            "n_words": words.counts,
            "n_hits": np.bincount(text_indices, minlength=len(texts)),
            "n_misspelt": np.bincount(
                text_indices[edits[codes] > 0], minlength=len(texts)
            ),
            "n_quoted": np.bincount(text_indices[is_quoted], minlength=len(texts)),
            "weight": np.bincount(text_indices, weights, len(texts)),
            "peak": peak.round(6),
        }

    @cached_property
    def _matcher(self) -> FuzzyMatcher:
        allowed_edits = {
            term: min(self.most_edits, len(term) // _LETTERS_PER_EDIT)
            for term in self.terms
        }
        return FuzzyMatcher(
            {
                term: allowed_edits[term] * (self.terms[term] >= _MIN_FUZZY_STRENGTH)
                for term in allowed_edits
            }
        )


def split(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Tokenize texts, returning lowercase words and the byte offsets of quotation marks and text boundaries.

    A ``*``, ``@``, ``$`` or ``!`` between two letters is part of the word, since it may be an obfuscated letter.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    data, bounds = text_bytes(
        pc.replace_substring_regex(normalized, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    )
    in_word = is_alphanumeric(data)
    symbol_offsets = (
        np.flatnonzero(
            np.logical_or.reduce([data[1:-1] == symbol for symbol in b"*@$!"])
        )
        + 1
    )
    symbol_offsets = symbol_offsets[
        ~np.isin(symbol_offsets, bounds) & ~np.isin(symbol_offsets + 1, bounds)
    ]
    in_word[symbol_offsets] = in_word[symbol_offsets - 1] & in_word[symbol_offsets + 1]
    return split_words(data, bounds, in_word), np.flatnonzero(data == ord('"')), bounds


def _occurrence_numbers(text_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the 1-based occurrence number of each hit within its (text, word) group."""
    order = np.lexsort((codes, text_indices))
    ranks = np.empty_like(text_indices)
    _, counts = find_runs(changes(text_indices[order], codes[order]))
    ranks[order] = concat_ranges(np.ones_like(counts), counts)
    return ranks


def _has_cue_between(
    words: Words, cues: list[str], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    is_cue = pc.is_in(words.vocabulary, pa.array(cues, pa.large_string())).to_numpy(
        zero_copy_only=False
    )
    cue_positions = np.flatnonzero(is_cue[words.codes])
    return np.searchsorted(cue_positions, ends) > np.searchsorted(cue_positions, starts)


def _in_quotation(
    words: Words,
    quote_offsets: np.ndarray,
    byte_bounds: np.ndarray,
    hits: np.ndarray,
    max_words: int,
) -> np.ndarray:
    """Flag hits inside a quotation of at most ``max_words`` words, pairing each text's quotation marks in order."""
    text_indices = np.searchsorted(byte_bounds, quote_offsets, "right") - 1
    index_in_text = np.arange(len(quote_offsets)) - np.searchsorted(
        text_indices, text_indices
    )
    next_word = np.searchsorted(words.starts, quote_offsets)
    open_quotes = np.flatnonzero(
        (index_in_text[:-1] % 2 == 0)
        & (np.diff(text_indices) == 0)
        & (np.diff(next_word) <= max_words)
    )
    return np.searchsorted(next_word[open_quotes], hits, "right") > np.searchsorted(
        next_word[open_quotes + 1], hits, "right"
    )
