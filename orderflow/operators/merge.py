"""Upserts as DataFrame operators.

Every join here has the target's rows on the left and at most one row per matching key on the right,
which lets adaptive query execution (AQE) apply its skew join optimization to hot keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import concat_ws, count, desc, rank, struct, when

from orderflow.functions.basic import quoted
from orderflow.operators.joins import lookup_join
from orderflow.operators.schema import conform_to_schema

# Metadata columns of a change table: the change's sequence number and a flag for whether it deletes the key.
CHANGE_COLUMNS = "_change int, _removed boolean"


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target after ``MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED INSERT *``.

    As in SQL, null keys never match and duplicate target rows are all updated. The result has the
    target's schema; columns missing from the source keep their values. A target row must not match
    more than one source row: see ``find_ambiguous_keys``.
    """
    source_cols = {name.lower() for name in source.columns}
    source = conform_to_schema(source, target.schema)
    updates = source.select(*keys, struct("*").alias("_new"))
    updated = target.join(updates, list(keys), "left").selectExpr(
        *[
            (
                f"IF(_new IS NULL, {column}, _new.{column}) AS {column}"
                if name.lower() in source_cols
                else column
            )
            for name, column in zip(target.columns, map(quoted, target.columns))
        ]
    )
    inserted = source.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return updated.unionByName(inserted)


def find_ambiguous_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target keys that match multiple source rows, with the match count in ``source_rows``."""
    duplicate_keys = (
        source.groupBy(*keys)
        .agg(count("*").alias("source_rows"))
        .where("source_rows > 1")
    )
    return duplicate_keys.join(target.select(*keys).distinct(), list(keys), "left_semi")


def replace_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key is in the source, then insert all source rows. Key matching is null-safe.

    Unlike ``merge`` this is idempotent for null keys too, and it keeps the columns of both sides.
    """
    unmatched = lookup_join(target, source.select(*keys), keys, "left_anti")
    return unmatched.unionByName(source, allowMissingColumns=True)


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the latest change for each key in ``changes``, replacing or deleting that key's target rows."""
    ranked = changes.withColumn(
        "_rank", rank().over(Window.partitionBy(*keys).orderBy(desc("_change")))
    )
    latest = ranked.where("_rank = 1 AND NOT _removed").drop(
        "_rank", "_change", "_removed"
    )
    return lookup_join(target, changes.select(*keys), keys, "left_anti").unionByName(
        latest
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
