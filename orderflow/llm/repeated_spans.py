"""Exact substring deduplication with suffix arrays, keeping first occurrences (based on Lee et al., 2022).

A suffix array of the whole corpus would not fit in one task. Instead, texts are split into segments keyed by an
*anchor*, so that identical windows fall into the same group, and a suffix array is built for each anchor's segments:

1. Skip segments with a unique anchor, as they contain no repeats. This covers most text, which is never sorted.
2. Deduplicate identical segments, keeping the earliest, so a passage in a billion documents is sorted only once.
3. Find identical windows, which are adjacent in the suffix array, and mark all but the earliest as repeats.
4. Split skewed anchors (those with too many distinct segments) by re-segmenting with longer anchors.

Only step 2 is sensitive to hash collisions: two segments are treated as identical if two 64-bit hashes match.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from orderflow.llm.documents import doc_id
from orderflow.llm.kernels.anchors import find_segments
from orderflow.llm.kernels.arrays import changes, owners, find_runs
from orderflow.llm.kernels.suffix_array import build_suffix_arrays
from orderflow.llm.kernels.words import text_bytes
from orderflow.llm.tasks import Columns, map_batches, map_groups
from orderflow.operators.joins import lookup_join
from orderflow.sources.scratch import keeps_only_result, materialize

_DOCUMENT_KEY = ["doc", "version"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_VARIANT_KEY = ["anchor", "variant"]
_WINDOWS_SCHEMA = "doc long, version long, start int, windows int"
# Batch sizes in bytes for hashing and sorting, respectively.
_SCAN_BYTES = 1 << 16
_SORT_BYTES = 1 << 20


def remove_repeated_spans(
    docs: DataFrame, window: int = 100, most_segments: int = 64
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also starts at an earlier position.

    Positions are ordered by document id, then by offset. Substrings are matched against the original input and never
    cross documents. Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start``, ``end``) and the ``kept`` bytes, which may begin or end inside a UTF-8 character.
    ``most_segments`` caps the number of segments per suffix array and does not affect the result.

    Null texts are treated as empty, and null ids sort last. Different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and get the same result.
    """
    texts = docs.select(
        doc_id(), coalesce(col("text").cast("binary"), lit(b"")).alias("content")
    ).withColumns(
        {"doc": coalesce("doc_id", lit(2**63 - 1)), "version": xxhash64("content")}
    )
    spans = _find_repeated_spans(texts.drop("doc_id"), window, most_segments)
    with_spans = lookup_join(texts, spans, _DOCUMENT_KEY, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    kept_slices = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("content")),
        lambda start, end: substring("content", start + 1, end - start),
    )
    # array_join only accepts strings. The casts preserve the bytes, even if they are not valid UTF-8.
    kept_bytes = array_join(kept_slices.cast("array<string>"), "").cast("binary")
    return with_spans.select(
        "doc_id",
        length("content").cast("long").alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
    )


@keeps_only_result
def _find_repeated_spans(
    texts: DataFrame, window: int, most_segments: int
) -> DataFrame:
    """Return the ``spans`` to remove for each document that contains repeats."""
    # "start" is always zero but must not be a literal: Spark would drop it from the grouping and reshuffle for the join.
    pieces = texts.withColumn("start", pmod(F.hash("doc"), lit(1)))
    repeats = []
    # Once the anchor is the whole window, all segments of an anchor are identical, so none is left unresolved.
    for anchor in sorted({max(1, window * 8 // 25), max(1, window * 4 // 5), window}):
        shared_segments = _find_shared_segments(pieces, window, anchor)
        duplicates, candidates = _split_duplicate_segments(shared_segments)
        repeats.append(duplicates)
        if candidates.isEmpty():
            break
        candidates = materialize(_with_content(candidates, pieces, window))
        repeats.append(
            _find_repeats_by_sorting(
                candidates.where(col("rivals") <= most_segments), window
            )
        )
        pieces = candidates.where(col("rivals") > most_segments).select(
            *_POSITION_KEY, "content"
        )
        if pieces.isEmpty():
            break
    return _merge_spans(
        _compute_covered_spans(reduce(DataFrame.unionByName, repeats), window)
    )


def _find_shared_segments(pieces: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Segmenting twice is cheaper than storing all segments."""
    anchors = map_batches(
        pieces.select("content"),
        partial(_extract_anchors, window, anchor),
        "anchor long",
    )
    shared_anchors = materialize(
        anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    schema = f"{_WINDOWS_SCHEMA}, offset int, anchor long, variant long"
    segments = map_batches(pieces, partial(_describe_segments, window, anchor), schema)
    return materialize(segments.join(shared_anchors, "anchor", "left_semi"))


def _split_duplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicates of earlier segments, and the candidates for suffix array matching.

    Candidates are first occurrences whose anchor has multiple distinct segments; ``rivals`` holds that count.
    """
    position = struct(*_POSITION_KEY, "windows", "offset")
    earliest = materialize(
        segments.groupBy(*_VARIANT_KEY).agg(F.min(position).alias("earliest"))
    )
    duplicates = (
        segments.join(earliest, _VARIANT_KEY)
        .where(position != col("earliest"))
        .select(*_POSITION_KEY, "windows")
    )
    variant_counts = (
        earliest.groupBy("anchor").agg(count("*").alias("rivals")).where("rivals > 1")
    )
    return duplicates, materialize(
        lookup_join(earliest, variant_counts, ["anchor"]).select(
            "anchor", "rivals", "earliest.*"
        )
    )


def _with_content(segments: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    """Add a ``content`` column with each segment's bytes, sliced from its source text in ``pieces``."""
    segment = struct(
        "anchor", "rivals", "offset", (col("windows") + window - 1).alias("length")
    )
    by_piece = segments.groupBy(
        *_DOCUMENT_KEY, (col("start") - col("offset")).alias("start")
    )
    return (
        pieces.dropDuplicates(_POSITION_KEY)
        .join(by_piece.agg(collect_list(segment).alias("segments")), _POSITION_KEY)
        .selectExpr(*_POSITION_KEY, "content", "inline(segments)")
        .withColumns(
            {
                "start": expr("start + offset"),
                "content": expr("substring(content, offset + 1, length)"),
            }
        )
        .drop("offset", "length")
    )


def _find_repeats_by_sorting(candidates: DataFrame, window: int) -> DataFrame:
    """Find the repeated windows in each anchor's segments. Anchors with similar segment counts are batched together."""
    find_repeats = partial(_find_repeated_windows, window)
    return materialize(
        map_groups(
            candidates,
            ["rivals", "anchor"],
            _POSITION_KEY,
            find_repeats,
            _WINDOWS_SCHEMA,
            _SORT_BYTES,
        )
    )


def _compute_covered_spans(repeats: DataFrame, window: int) -> DataFrame:
    """Return the sorted byte ``spans`` covered by each document's maximal runs of repeated windows.

    Input runs are either identical or disjoint. Boundaries shared by adjacent runs cancel out, so even periodic text,
    which has a run every few bytes, leaves only two boundaries to collect.
    """
    boundaries = repeats.selectExpr(
        *_DOCUMENT_KEY, "stack(2, start, true, start + windows, false) AS (edge, opens)"
    )
    boundary_flags = boundaries.groupBy(*_DOCUMENT_KEY, "edge").agg(
        expr("every(opens) AS opens"), expr("every(NOT opens) AS closes")
    )
    starts = sort_array(collect_list(when(col("opens"), col("edge")))).alias("start")
    ends = sort_array(
        collect_list(when(col("closes"), col("edge") + window - 1))
    ).alias("end")
    doc_boundaries = (
        boundary_flags.where("opens OR closes")
        .groupBy(*_DOCUMENT_KEY)
        .agg(starts, ends)
    )
    return doc_boundaries.select(
        *_DOCUMENT_KEY, arrays_zip("start", "end").alias("spans")
    )


def _merge_spans(df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ``spans`` in each row. Spans must be sorted and not nested."""
    spans = col("spans")
    first_spans = F.filter(
        spans, lambda span, i: coalesce(span.start > get(spans, i - 1).end, lit(True))
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    merged = zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )
    return df.select(*_DOCUMENT_KEY, merged.alias("spans"))


def _iter_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the segments of the texts, one chunk at a time. A long text is always split at the same offsets."""
    split_points = np.concatenate(
        [np.arange(start, end, _SCAN_BYTES) for start, end in zip(bounds, bounds[1:])]
    )
    starts = split_points[changes(split_points // _SCAN_BYTES)]
    for start, end in zip(starts, [*starts[1:], len(data)]):
        end = min(end + window - 1, len(data))
        inner_bounds = bounds[
            np.searchsorted(bounds, start, "right") : np.searchsorted(bounds, end)
        ]
        positions, windows, anchors, variants = find_segments(
            data[start:end], np.r_[start, inner_bounds, end] - start, window, anchor
        )
        yield positions + start, windows, anchors.view(np.int64), variants.view(
            np.int64
        )


def _extract_anchors(
    window: int, anchor: int, pieces: pa.RecordBatch
) -> Iterator[Columns]:
    for _, _, anchors, _ in _iter_segments(
        *text_bytes(pieces["content"]), window, anchor
    ):
        yield [anchors]


def _describe_segments(
    window: int, anchor: int, pieces: pa.RecordBatch
) -> Iterator[Columns]:
    data, bounds = text_bytes(pieces["content"])
    doc, version, start = (pieces[name].to_numpy() for name in _POSITION_KEY)
    for positions, windows, anchors, variants in _iter_segments(
        data, bounds, window, anchor
    ):
        row_idx = np.searchsorted(bounds, positions, "right") - 1
        offset = positions - bounds[row_idx]
        yield [
            doc[row_idx],
            version[row_idx],
            start[row_idx] + offset,
            windows,
            offset,
            anchors,
            variants,
        ]


def _find_repeated_windows(
    window: int, batch: pa.RecordBatch, anchors: np.ndarray
) -> Iterator[Columns]:
    """Yield the runs of windows that duplicate an earlier window. Each anchor's segments must be sorted by position."""
    data, bounds = text_bytes(batch["content"])
    suffixes = build_suffix_arrays(data, bounds[anchors])
    segment_idx = owners(bounds)
    suffixes = suffixes[suffixes + window <= bounds[segment_idx[suffixes] + 1]]
    substrings = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)
    is_run_start = np.ones(len(suffixes), bool)
    for offset in range(1, len(suffixes), _SCAN_BYTES):
        is_run_start[offset : offset + _SCAN_BYTES] = changes(
            substrings[suffixes[offset - 1 : offset + _SCAN_BYTES]]
        )[1:]
    run_starts, run_lengths = find_runs(is_run_start)
    repeat_offsets = np.sort(
        suffixes[
            suffixes
            != np.repeat(np.minimum.reduceat(suffixes, run_starts), run_lengths)
        ]
    )
    run_starts, windows = find_runs(
        changes(
            repeat_offsets - np.arange(len(repeat_offsets)), segment_idx[repeat_offsets]
        )
    )
    row_idx = segment_idx[repeat_offsets[run_starts]]
    doc, version, start = (batch[name].to_numpy()[row_idx] for name in _POSITION_KEY)
    yield [doc, version, start + repeat_offsets[run_starts] - bounds[row_idx], windows]
