"""Tests for suffix arrays and repeated span removal against brute-force reference implementations."""

import hashlib
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm import plans
from orderflow.llm.kernels.anchors import find_segments
from orderflow.llm.kernels.arrays import lengths_to_bounds
from orderflow.llm.kernels.suffix_array import build_suffix_arrays
from orderflow.llm.repeated_spans import remove_repeated_spans
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import documents, edge_case_rows, generate_text

SMALL_ALPHABET_DOCS = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes),
    min_size=1,
    max_size=5,
)


def joined(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_bounds(
        [len(text) for text in texts]
    )


def reference_remove_repeats(rows, window):
    """Yield the ID, size in bytes, removed spans and remaining bytes of each document."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = text.encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_removed[start : start + window] = True
            seen.add(data[start : start + window])
        runs = [
            list(offsets)
            for removed, offsets in groupby(
                range(len(data)), is_removed.tolist().__getitem__
            )
            if removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~is_removed
        ].tobytes()


@settings(deadline=None, max_examples=200)
@given(SMALL_ALPHABET_DOCS)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    data, bounds = joined(texts)
    expected = [
        sorted(range(len(text)), key=lambda start, text=text: text[start:])
        for text in texts
    ]
    assert build_suffix_arrays(data, bounds).tolist() == [
        base + offset for base, offsets in zip(bounds, expected) for offset in offsets
    ]


@settings(deadline=None)
@given(SMALL_ALPHABET_DOCS, st.integers(1, 9))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_size
):
    data, bounds = joined([*texts, *texts])
    segments = zip(*find_segments(data, bounds, 9, anchor_size))
    windows = [
        (start + offset, key)
        for start, count, key, _ in segments
        for offset in range(count)
    ]
    assert [start for start, _ in windows] == [
        offset for base, end in pairwise(bounds) for offset in range(base, end - 8)
    ]
    window_keys = {(data[start : start + 9].tobytes(), key) for start, key in windows}
    assert len(window_keys) == len(dict(window_keys))


@settings(deadline=None)
@given(SMALL_ALPHABET_DOCS, st.integers(1, 9))
def test_segment_hashes_match_iff_contents_match_regardless_of_batching(
    texts, anchor_size
):
    segment_hashes = set()
    for data, bounds in map(joined, [texts, *([text] for text in texts)]):
        segments = zip(*find_segments(data, bounds, 9, anchor_size))
        segment_hashes |= {
            (data[start : start + count + 8].tobytes(), digest)
            for start, count, _, digest in segments
        }
    assert (
        len(segment_hashes)
        == len(dict(segment_hashes))
        == len(set(dict(segment_hashes).values()))
    )


@pytest.mark.parametrize(("window", "most_segments"), [(12, 2), (25, 1000)])
def test_span_removal_matches_reference_on_repetitive_texts(
    spark, window, most_segments
):
    rng = random.Random(window)
    fragments = ["a", "ab", "é", "abaabab", "bbbbbbbbbbbbbbbb", "aabbaabbaabbaébbaab"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(60)]
    result_df = remove_repeated_spans(documents(spark, texts), window, most_segments)
    assert_rows_equal(result_df, reference_remove_repeats(enumerate(texts), window))


def test_keeps_only_first_occurrence_of_shared_passage(spark):
    passage = generate_text(40, "passage")
    long_text = generate_text(30_000, "long")
    texts = [
        f"{generate_text(20, seed)} {passage} {generate_text(20, -seed)}"
        for seed in range(1, 200)
    ]
    texts += [
        long_text,
        long_text[65_000:66_000],
        long_text[1:],
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 100,
        "z" * 101,
        "la " * 50_000,
    ]
    assert_rows_equal(
        remove_repeated_spans(documents(spark, texts)),
        reference_remove_repeats(enumerate(texts), 100),
    )


def test_edge_case_rows_do_not_self_match(odd_documents):
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _ in edge_case_rows()]
    assert_rows_equal(
        remove_repeated_spans(odd_documents),
        [(doc_id, len(data), [], data) for doc_id, data in contents],
    )


def test_removes_same_spans_from_duplicate_rows(spark):
    text_a = generate_text(60, "one")
    text_b = generate_text(60, "other")
    rows = [(1, f"{text_a}|{text_b}"), (2, f"{text_b}+{text_a}{text_b[:150]}")]
    first, second = reference_remove_repeats(rows, 100)
    assert_rows_equal(
        remove_repeated_spans(documents(spark, rows * 3)), [first, second] * 3
    )


def test_null_id_sorts_last_and_ties_on_same_id_keep_one_occurrence(spark):
    text_a = "".join(map(str, range(60)))
    text_b = "".join(map(str, range(100, 140)))
    result_df = remove_repeated_spans(
        documents(
            spark, [(None, text_a), (9, text_a), (3, f"a{text_b}"), (3, f"b{text_b}")]
        )
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "length(kept)"),
        [(None, 0), (9, 110), (3, 121), (3, 1)],
    )


def test_empty_input_returns_empty_output(no_documents):
    assert remove_repeated_spans(no_documents).isEmpty()


def test_plan_reports_removal_counts_and_checksum_of_remaining_bytes(spark, small_data):
    rows = to_tuples(
        plans.read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_remove_repeats(rows, 100)
    ]
    assert_rows_equal(plans.repeated_passages(spark, small_data), expected)
