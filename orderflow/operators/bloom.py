"""A distributed Bloom filter, stored as a DataFrame so it can exceed the memory of a single machine.

It is a split-block filter (Putze, Sanders and Singler, 2007): each key hashes to one row of eight 64-bit words
and sets one bit in each. The filter is built with a ``groupBy`` and probed with an equi-join on the block index.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

_WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 0.4%.
_BITS_PER_KEY = 12


def required_blocks(key_count: int) -> int:
    """Return the number of blocks (rows) needed for a filter of ``key_count`` keys."""
    return key_count * _BITS_PER_KEY // (64 * _WORDS_PER_BLOCK) + 1


def build_filter(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    """Build a Bloom filter from the keys in ``df``, skipping keys that contain a null."""
    words = [bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(_bits(keys))]
    return (
        df.where(_all_keys_non_null(keys))
        .groupBy(_block(keys, n_blocks).alias("block"))
        .agg(*words)
    )


def probe_filter(
    df: DataFrame, keys: Sequence[str], bloom: DataFrame, n_blocks: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false if the key is definitely absent. Key types must match the filter's."""
    hits = [
        col(f"word_{i}").bitwiseAND(mask) != 0 for i, mask in enumerate(_bits(keys))
    ]
    might_contain = coalesce(reduce(and_, hits, _all_keys_non_null(keys)), lit(False))
    return df.join(bloom, _block(keys, n_blocks) == bloom["block"], "left").select(
        *df.columns, might_contain.alias(output_col)
    )


def _all_keys_non_null(keys: Sequence[str]) -> Column:
    return reduce(and_, map(isnotnull, keys))


def _block(keys: Sequence[str], n_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), *keys), lit(n_blocks))


def _bits(keys: Sequence[str]) -> list[Column]:
    """Return one bitmask per word, each derived from six bits of the same hash."""
    hash_sql = f"xxhash64('bits', {', '.join(keys)})"
    return [
        expr(f"shiftleft(1L, int(shiftright({hash_sql}, {6 * word}) & 63))")
        for word in range(_WORDS_PER_BLOCK)
    ]
