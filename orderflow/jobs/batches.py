"""Apply staged change batches to the clean table.

Batches are applied in ascending ``batch_no`` order. Within a batch, the row with the highest ``change_id`` per key
replaces all existing rows for that key. Line numbers are compared null-safely, so replays are idempotent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    lag,
    struct,
    try_element_at,
)

from orderflow.columns import CLEAN_KEY, CLEAN_VALUES
from orderflow.functions.money import money_total
from orderflow.jobs.monitoring import Run
from orderflow.operators.dedup import latest_per_key
from orderflow.operators.joins import lookup_join
from orderflow.operators.merge import concat_matching_names
from orderflow.operators.schema import compare_schemas, format_drifts, merge_schemas
from orderflow.sources.keyed import KeyedTable
from orderflow.sources.partitioning import Partitioning
from orderflow.sources.scratch import materialize, scratch_scope
from orderflow.sources.table import Table, Version

STAGING_ORDER = ("batch_no", "change_id")
BY_BATCH = Partitioning("batch", "batch_no", shown=True)
_APPLIED_BATCHES_KEY = "applied_batches"


def get_applied_batches(version: Version) -> list[int]:
    """Return the batch numbers applied as of the given clean table version."""
    return sorted(_get_applied_watermarks(version))


def get_pending_batches(clean_table: Table, staged_df: DataFrame) -> list[int]:
    """Return the numbers of batches with unapplied rows, in processing order.

    Includes previously applied batches that have late-arriving rows.
    """
    return sorted(_get_pending_watermarks(clean_table.current(), staged_df))


def apply_batches(
    run: Run, staged_df: DataFrame, batch_numbers: Sequence[int] | None = None
) -> list[int]:
    """Apply pending batches, optionally limited to ``batch_numbers``, and return their numbers.

    Upserts only the latest change per key, in a single table version; call once per batch to get a version for each.
    New columns are reported and added to the table. Late-arriving rows are deduplicated against the staged rows of
    later batches, so retain those batches in staging for as long as late rows can arrive.
    """
    clean_table = run.warehouse.clean
    base_version = clean_table.current()
    applied = _get_applied_watermarks(base_version)
    pending = _get_pending_watermarks(
        base_version,
        (
            staged_df
            if batch_numbers is None
            else staged_df.where(col("batch_no").isin(*batch_numbers))
        ),
    )
    if not pending:
        return []
    with scratch_scope(), run.stage(f"apply_batches {sorted(pending)}") as stage:
        if (
            (new_batches := pending.keys() - applied.keys())
            and applied
            and min(new_batches) < max(applied)
        ):
            raise ValueError(
                f"Batch {min(new_batches)} would undo batch {max(applied)}; roll back to an earlier batch first."
            )
        changes_df = staged_df.where(
            _is_within_watermarks(pending) & ~_is_within_watermarks(applied)
        )
        if late_batches := sorted(pending.keys() & applied.keys()):
            stage.warn(f"Rows were staged late for the batches {late_batches}")
            keys_df = materialize(changes_df.select(*CLEAN_KEY))
            changes_df = lookup_join(
                staged_df.where(_is_within_watermarks(applied | pending)),
                keys_df,
                CLEAN_KEY,
                "left_semi",
            )
        latest_df = latest_per_key(changes_df, CLEAN_KEY, STAGING_ORDER).drop(
            *STAGING_ORDER
        )
        if base_version.number and (
            schema_drifts := compare_schemas(
                base_version.schema,
                merge_schemas(base_version.schema, latest_df.schema),
            )
        ):
            stage.warn(format_drifts(schema_drifts))
        watermarks = {
            str(batch_no): watermark
            for batch_no, watermark in (applied | pending).items()
        }
        KeyedTable(clean_table, CLEAN_KEY).upsert(
            latest_df,
            f"apply batches {sorted(pending)}",
            {_APPLIED_BATCHES_KEY: watermarks},
        )
    return sorted(pending)


def roll_back(clean_table: Table, last_batch: int) -> Version:
    """Restore the version containing the applied batches up to ``last_batch``. Later batches become pending again."""
    target_batches = [
        batch_no
        for batch_no in get_applied_batches(clean_table.current())
        if batch_no <= last_batch
    ]
    for version in reversed(clean_table.history()):
        if get_applied_batches(version) == target_batches:
            return clean_table.restore(version.number)
    raise LookupError(
        f"No version of {clean_table.name} holds exactly the batches {target_batches}."
    )


def find_merge_conflicts(staged_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Find keys where a batch's SQL ``MERGE`` would fail because multiple source rows match a target row."""
    key_columns = list(CLEAN_KEY)
    duplicate_keys_df = (
        staged_df.groupBy("batch_no", *key_columns)
        .agg(
            count("*").alias("source_rows"),
            count_distinct(struct(*CLEAN_VALUES)).alias("source_versions"),
        )
        .where("source_rows > 1")
    )
    target_counts_df = target_df.groupBy(*key_columns).agg(
        count("*").alias("target_rows")
    )
    return duplicate_keys_df.join(target_counts_df, key_columns).select(
        "batch_no", *key_columns, "source_rows", "target_rows", "source_versions"
    )


def build_change_feed(staged_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Classify staged changes to ``target_df`` as insert, update or unchanged, with one row per batch and key.

    A key's first batch is compared with the target rows, and each later batch with the key's latest change from the
    batch before it. The target is therefore scanned once, regardless of the number of batches.
    """
    values = struct(*CLEAN_VALUES)
    latest_df = latest_per_key(staged_df, ["batch_no", *CLEAN_KEY], ["change_id"])
    previous_values = lag(values).over(
        Window.partitionBy(*CLEAN_KEY).orderBy("batch_no")
    )
    changes_df = materialize(
        latest_df.select(
            "batch_no", *CLEAN_KEY, values.alias("new"), previous_values.alias("old")
        )
    )
    first_changes_df = changes_df.where("old IS NULL").drop("old")
    matched_df = lookup_join(
        target_df.select(*CLEAN_KEY, values.alias("old")), first_changes_df, CLEAN_KEY
    )
    change_flags = {
        name: F.expr(f"any(old IS NOT NULL AND NOT old.{name} <=> new.{name})")
        for name in sorted(CLEAN_VALUES)
    }
    aggregations = {
        "changed_columns": concat_matching_names(change_flags),
        "rows_before": count("old"),
        "amount_before": money_total("old.vendas_calculado"),
        "amount_after": first("new.vendas_calculado"),
    }
    change_kind = F.expr(
        "CASE WHEN rows_before = 0 THEN 'insert' "
        "WHEN rows_before = 1 AND changed_columns = '' THEN 'unchanged' ELSE 'update' END"
    )
    return (
        changes_df.unionByName(matched_df)
        .groupBy("batch_no", *CLEAN_KEY)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .select("batch_no", *CLEAN_KEY, change_kind.alias("change_kind"), *aggregations)
    )


def write_change_feed(run: Run, staged_df: DataFrame) -> Table:
    """Write the change feed for pending batches to ``silver.change_feed``, partitioned by batch.

    Call this before ``apply_batches``. Reruns overwrite the same partitions. An applied batch's feed is
    final and excludes late-arriving rows; a warning lists the affected batches.
    """
    clean_table = run.warehouse.clean
    feed_table = run.warehouse.table("silver", "change_feed")
    with scratch_scope(), run.stage("write_change_feed") as stage:
        is_applied = col("batch_no").isin(get_applied_batches(clean_table.current()))
        if late_batches := get_pending_batches(
            clean_table, staged_df.where(is_applied)
        ):
            stage.warn(
                f"The feed lacks the rows that were staged late for the batches {late_batches}"
            )
        pending_df = staged_df.where(~is_applied)
        feed_table.section(BY_BATCH, pending_df).replace(
            build_change_feed(pending_df, clean_table.read()), "write feed"
        )
    return feed_table


def _get_applied_watermarks(version: Version) -> dict[int, int]:
    return {
        int(batch_no): watermark
        for batch_no, watermark in version.progress.get(
            _APPLIED_BATCHES_KEY, {}
        ).items()
    }


def _get_pending_watermarks(version: Version, staged_df: DataFrame) -> dict[int, int]:
    """Return the high watermark (maximum ``change_id``) of each batch whose latest change is not yet applied."""
    applied = _get_applied_watermarks(version)
    # Safe to collect: there is one row per load, and data volume affects batch size rather than batch count.
    staged_watermarks = staged_df.groupBy("batch_no").agg(F.max("change_id")).collect()
    return {
        batch_no: watermark
        for batch_no, watermark in staged_watermarks
        if batch_no not in applied or watermark > applied[batch_no]
    }


def _is_within_watermarks(watermarks: Mapping[int, int]) -> Column:
    """Check whether a staged row belongs to one of the given batches and is at or below that batch's watermark."""
    watermark_map = F.expr(
        f"map({', '.join(f'{batch_no}, {watermark}L' for batch_no, watermark in watermarks.items())})"
    )
    return (
        col("change_id")
        <= try_element_at(watermark_map.cast("map<int, long>"), "batch_no")
    ).eqNullSafe(True)
