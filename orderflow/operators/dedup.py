"""Deduplicate to one complete row per key.

Spark applies a ``row_number`` limit on both sides of the shuffle (``WindowGroupLimit``), so each map
task emits at most one row per key, regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``. Null keys are treated as equal."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls are oldest), or an arbitrary one if it is empty."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return top_n_per_key(df, keys, [desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by``."""
    return top_n_per_key(df, keys, [asc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )
