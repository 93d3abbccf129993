"""Streaming jobs that maintain the raw, clean and mart layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderflow.columns import (
    CLEAN_KEY,
    RAW_KEY,
    RAW_SCHEMA,
    SOURCE_COLUMNS,
    get_recency_columns,
)
from orderflow.jobs.batches import STAGING_ORDER
from orderflow.jobs.incremental import IncrementalMart
from orderflow.jobs.raw import append_files
from orderflow.operators.cleaning import PRODUCTION_CLEANING, drop_null_orders
from orderflow.operators.dedup import latest_per_key
from orderflow.operators.joins import lookup_join
from orderflow.sources.keyed import KeyedTable
from orderflow.sources.landing import CsvFiles, watch_folder
from orderflow.sources.scratch import materialize
from orderflow.sources.table import Progress, Table
from orderflow.streaming.runner import for_each_batch_once


def ingest_files(landing_dir: str, raw_table: Table) -> DataStreamWriter:
    """Append the records of each CSV file that lands in ``landing_dir`` to the raw table, exactly once."""
    raw_table.create(StructType.fromDDL(f"{RAW_SCHEMA}, record_no bigint, load_no int"))
    file_stream = watch_folder(raw_table.spark, landing_dir)
    return for_each_batch_once(
        file_stream,
        raw_table,
        lambda batch_df, progress: append_files(
            raw_table, CsvFiles.from_listing(batch_df), progress
        ),
    )


def upsert_clean(raw_stream: DataFrame, clean_table: Table) -> DataStreamWriter:
    """Clean incoming raw rows and upsert them into the clean table.

    The table stores each row's arrival time, so an out-of-order row never overwrites a newer one.
    """
    order_cols = get_recency_columns(raw_stream)

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        _upsert_latest(
            clean_table,
            PRODUCTION_CLEANING.derive(batch_df, keep=order_cols),
            order_cols,
            progress,
        )

    return for_each_batch_once(drop_null_orders(raw_stream), clean_table, write_batch)


def maintain_mart(change_stream: DataFrame, mart: IncrementalMart) -> DataStreamWriter:
    """Upsert each order line's latest staged change into the mart's source, then refresh the mart incrementally."""

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        _upsert_latest(mart.source, batch_df, STAGING_ORDER)
        mart.catch_up(progress)

    measures_df = change_stream.select(
        *CLEAN_KEY,
        *STAGING_ORDER,
        *mart.groups,
        "quantidade_pedida",
        "vendas_calculado",
    )
    return for_each_batch_once(measures_df, mart.table, write_batch)


def deduplicate_records(raw_stream: DataFrame, output_table: Table) -> DataStreamWriter:
    """Append the first occurrence of each distinct source record to ``output_table``.

    Duplicates can arrive at any time, so Spark's state store would grow unbounded, and all copies of a
    heavily duplicated record would go to one task. The output table serves as the state instead: each batch
    is deduplicated, then anti-joined against the existing records for its order lines.
    """
    keyed_output = KeyedTable(output_table, RAW_KEY)

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        keyed_output.fold_if_due()
        distinct_df = materialize(batch_df.distinct())
        output_table.append(
            lookup_join(
                distinct_df,
                keyed_output.rows_of(distinct_df),
                SOURCE_COLUMNS,
                "left_anti",
            ),
            progress,
        )

    return for_each_batch_once(
        raw_stream.select(*SOURCE_COLUMNS), output_table, write_batch
    )


def _upsert_latest(
    table: Table,
    df: DataFrame,
    order_cols: Sequence[str],
    progress: Progress | None = None,
) -> None:
    """Upsert the latest row per key in ``df`` if the key is new or the row is newer than the stored one."""
    keyed_table = KeyedTable(table, CLEAN_KEY)
    updates_df = latest_per_key(df, CLEAN_KEY, order_cols)
    if table.exists():
        keyed_table.fold_if_due()
        updates_df = materialize(updates_df)
        existing_df = keyed_table.rows_of(updates_df).unionByName(
            updates_df.limit(0), allowMissingColumns=True
        )
        latest_existing_df = existing_df.groupBy(*CLEAN_KEY).agg(
            F.max(struct(*order_cols)).alias("_held")
        )
        joined_df = lookup_join(updates_df, latest_existing_df, CLEAN_KEY, "left")
        updates_df = joined_df.where(
            isnull("_held") | (struct(*order_cols) > col("_held"))
        ).drop("_held")
    keyed_table.upsert(updates_df, "merge batch", progress)
