"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module starts from
value counts, accumulates them with a skew-aware window, and selects the values at the required positions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, first, floor, when

from orderflow.operators.joins import lookup_join
from orderflow.operators.ordered import OrderedGroups


def exact_quantiles(
    value_counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a linearly interpolated quantile column for each entry in ``probabilities``.

    ``value_counts`` has one row per group and distinct non-null ``value``, with its frequency in ``count``.
    """
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative_counts = (
        OrderedGroups.of(value_counts, keys, ["value"])
        .running_totals(reached="count")
        .rows()
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("reached") > position, col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("size") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * first(position - floor(position))

    quantiles = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        lookup_join(cumulative_counts, group_sizes, keys).groupBy(*keys).agg(*quantiles)
    )
