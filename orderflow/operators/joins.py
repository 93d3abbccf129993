"""Many-to-one join used throughout the library for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderflow.functions.basic import quoted


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The join is null-safe. Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution
    splits the skewed partitions of ``df``, which requires the join to have its own shuffles. A plain equi-join
    would share them with a ``groupBy`` on the same keys before or after it; a null-safe join never does.
    """
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )
