"""Detect benchmark contamination in a corpus using word-level Wu-Manber search.

Letters A to Z are lowercased, and a word is a run of digits, letters and non-ASCII characters. Every n-gram of
``window`` words in a benchmark item is a pattern; a shorter, non-empty item is a single pattern. Words are compared
by value rather than by hash, so every match is exact.

The benchmark is broadcast in chunks of ``part_bytes`` bytes plus at most one item, and the corpus is scanned
once per chunk. Results do not depend on the chunk size, and a single chunk requires no shuffle.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from orderflow.llm.documents import digest, doc_id, sanitized_text
from orderflow.llm.kernels.arrays import (
    changes,
    unique_counts,
    build_list_array,
    concat_ranges,
)
from orderflow.llm.kernels.words import Words, is_alphanumeric, split_words, text_bytes
from orderflow.llm.kernels.wu_manber import WuManber
from orderflow.llm.tasks import make_text_udf
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordered import OrderedGroups
from orderflow.sources.scratch import materialize

PART_BYTES = 8 << 20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs_df``.

    ``hit_words`` holds the 0-based positions of words covered by any pattern match, and ``item_ids`` the distinct
    matching items; both are sorted ascending. Null document or item text has no words. Rows sharing an ``item_id``
    are searched separately and listed once. An item with a null id contributes to ``hit_words`` but is not listed.
    Duplicate documents and documents with null ids each get their own row.
    """
    key_columns = [doc_id(), xxhash64(sanitized_text()).alias("version")]
    search_exprs = _searches(benchmark_df, window, part_bytes)
    scan_dfs = (
        docs_df.select(*key_columns, search_expr.alias("found"))
        .select("*", "found.*")
        .drop("found")
        for search_expr in search_exprs
    )
    first_df = next(scan_dfs)
    remaining_dfs = [
        materialize(scan_df.where("size(hit_words) > 0")).withColumn("copies", lit(0))
        for scan_df in scan_dfs
    ]
    if not remaining_dfs:
        return first_df.drop("version")
    merge_exprs = [
        sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in first_df.columns[-2:]
    ]
    return (
        reduce(
            DataFrame.unionByName, remaining_dfs, first_df.withColumn("copies", lit(1))
        )
        .groupBy("doc_id", "version", "n_words")
        .agg(*merge_exprs, F.sum("copies").alias("copies"))
        .select("*", explode(sequence(lit(1), "copies")))
        .select("doc_id", "n_words", "hit_words", "item_ids")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows of ``docs_df`` for which ``find_contamination`` finds no match, keeping all columns."""
    search_exprs = _searches(benchmark_df, window, part_bytes)
    join_key = digest(sanitized_text()).alias("key")
    filtered_df = docs_df.where(size(next(search_exprs)["hit_words"]) == 0)
    contaminated_key_dfs = [
        materialize(docs_df.where(size(search_expr["hit_words"]) > 0).select(join_key))
        for search_expr in search_exprs
    ]
    if not contaminated_key_dfs:
        return filtered_df
    keyed_df = filtered_df.select(join_key, struct("*").alias("row"))
    return lookup_join(
        keyed_df,
        reduce(DataFrame.union, contaminated_key_dfs).distinct(),
        ["key"],
        "left_anti",
    ).select("row.*")


def _searches(
    benchmark_df: DataFrame, window: int, part_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark chunk that searches ``text`` for its patterns. Always yields at least one."""
    spark = benchmark_df.sparkSession
    id_type = benchmark_df.select("item_id").dtypes[0][1]
    items_df = benchmark_df.select(
        "item_id", sanitized_text().alias("text")
    ).withColumn("bytes", octet_length("text") + 8)
    num_chunks = (items_df.agg(F.sum("bytes")).first()[0] or 0) // part_bytes + 1
    if num_chunks > 1:
        ordered_items = OrderedGroups.of(
            items_df.withColumn("draw", xxhash64("text", "item_id")), [], ["draw"]
        )
        items_df = materialize(
            ordered_items.running_totals(bytes_so_far="bytes").rows()
        )
    return_type = (
        f"struct<n_words: long, hit_words: array<int>, item_ids: array<{id_type}>>"
    )
    for chunk_index in range(num_chunks):
        chunk_df = (
            items_df.where(f"bytes_so_far DIV {part_bytes} = {chunk_index}")
            if num_chunks > 1
            else items_df
        )
        matcher = spark.sparkContext.broadcast(
            _BenchmarkMatcher(chunk_df.select("item_id", "text").toArrow(), window)
        )
        yield make_text_udf(
            spark,
            lambda texts, matcher=matcher: matcher.value.search(texts),
            return_type,
        )(sanitized_text())


class _BenchmarkMatcher:
    """Benchmark pattern matcher. Uses one shift table per pattern length, so a short item cannot limit every shift."""

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize_words(items["text"].combine_chunks())
        item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._item_ids = item_ids.drop_null().unique().sort()
        ranks = pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()
        pattern_lengths = np.minimum(words.counts, window)
        self._searches = []
        for length in np.unique(pattern_lengths[pattern_lengths > 0]).tolist():
            item_indices = np.flatnonzero(pattern_lengths == length)
            pattern_counts = words.counts[item_indices] - length + 1
            patterns = sliding_window_view(words.codes + 1, length)[
                concat_ranges(words.bounds[item_indices], pattern_counts)
            ]
            pattern_item_pairs = np.unique(
                np.column_stack((patterns, ranks[item_indices].repeat(pattern_counts))),
                axis=0,
            )
            group_starts = np.flatnonzero(changes(*pattern_item_pairs.T[:-1]))
            self._searches.append(
                (
                    WuManber(pattern_item_pairs[group_starts, :-1]),
                    np.append(group_starts, len(pattern_item_pairs)),
                    pattern_item_pairs[:, -1],
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = _tokenize_words(texts)
        symbols = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy() + 1
        )[words.codes]
        is_hit = np.zeros(len(symbols), bool)
        text_item_pairs = [np.zeros(0, np.int64)]
        for matcher, item_offsets, item_ranks in self._searches:
            starts, pattern_ids = matcher.find(symbols)
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + matcher.length <= words.bounds[text_indices + 1]
            is_hit[starts[in_bounds, None] + np.arange(matcher.length)] = True
            text_indices, pattern_ids = np.divmod(
                unique_counts(text_indices[in_bounds] << 32 | pattern_ids[in_bounds])[
                    0
                ],
                1 << 32,
            )
            item_counts = item_offsets[pattern_ids + 1] - item_offsets[pattern_ids]
            ranks = item_ranks[concat_ranges(item_offsets[pattern_ids], item_counts)]
            text_item_pairs.append(
                (text_indices.repeat(item_counts) << 32 | ranks)[ranks >= 0]
            )
        hit_positions = np.flatnonzero(is_hit)
        hit_text_indices = np.searchsorted(words.bounds, hit_positions, "right") - 1
        item_text_indices, ranks = np.divmod(
            unique_counts(np.concatenate(text_item_pairs))[0], 1 << 32
        )
        columns = {
            "n_words": pa.array(words.counts),
            "hit_words": build_list_array(
                (hit_positions - words.bounds[hit_text_indices]).astype(np.int32),
                hit_text_indices,
                len(texts),
            ),
            "item_ids": build_list_array(
                self._item_ids.take(ranks), item_text_indices, len(texts)
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _tokenize_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(pc.ascii_lower(texts))
    return split_words(data, offsets, is_alphanumeric(data))
