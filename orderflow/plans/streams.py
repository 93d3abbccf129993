"""Replay full tables through the streaming jobs in batches. Each job stops after a batch and resumes for the next."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderflow.columns import CLEAN_COLUMNS
from orderflow.jobs.incremental import IncrementalMart
from orderflow.plans.layers import select_source_columns
from orderflow.plans.trial import create_sandbox_warehouse
from orderflow.session import session_setting
from orderflow.sources.dataset import CLEAN_TABLE, Dataset
from orderflow.sources.landing import write_uploads, without_listing_jobs
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming import alerts, layers
from orderflow.streaming.runner import replay, run_available_now, split_into_batches


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file into the raw table exactly once as it lands."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    for uploads in split_into_batches(Dataset(spark, data_dir).uploads(), "file_id"):
        write_uploads(uploads, warehouse.landing)
        job = layers.ingest_files(warehouse.landing, warehouse.raw)
        with without_listing_jobs(spark, warehouse.landing):
            run_available_now(spark, job, warehouse.stream_checkpoint("landing"))
    return select_source_columns(warehouse.raw.read(), "file_id", "record_no")


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table by upserting from a stream of raw rows."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    _replay_raw(
        warehouse, data_dir, lambda df: layers.upsert_clean(df, warehouse.clean)
    )
    return warehouse.clean.read().select(*CLEAN_COLUMNS, "ingest_id", "arrived_at")


def stream_status_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the sales-by-status mart from a stream of staged changes."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    lines_table = warehouse.table("silver", "current_lines")
    totals_table = warehouse.table("gold", "sales_by_status")
    mart = IncrementalMart(lines_table, totals_table, ["status_pedido"])
    change_batches = split_into_batches(Dataset(spark, data_dir).staged(), "change_id")
    replay(
        change_batches,
        lambda df: layers.maintain_mart(df, mart),
        warehouse.stream_checkpoint("changes"),
    )
    metrics_df = mart.read().withColumnRenamed("pedidos", "total_pedidos")
    return metrics_df.select(
        "status_pedido", "linhas", "total_pedidos", "vendas_total", "quantidade_total"
    )


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of raw records, regardless of how late a duplicate arrives."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    records_table = warehouse.table("bronze", "distinct_records")
    _replay_raw(
        warehouse, data_dir, lambda df: layers.deduplicate_records(df, records_table)
    )
    return records_table.read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the volume and error rate of incoming rows over seven-day sliding windows."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    windows_table = warehouse.table("logs", "quality_windows")
    # Use few partitions: the state has only one row per day, and each partition writes a checkpoint file per batch.
    with session_setting(spark, "spark.sql.shuffle.partitions", "4"):
        _replay_raw(
            warehouse, data_dir, lambda df: alerts.watch_quality(df, windows_table)
        )
    return windows_table.read()


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows that would change the quantity or price of a clean line."""
    warehouse = create_sandbox_warehouse(spark, data_dir, CLEAN_TABLE)
    lookup_table = warehouse.table("silver", "line_figures")
    alerts_table = warehouse.table("logs", "correction_alerts")
    _replay_raw(
        warehouse,
        data_dir,
        lambda df: alerts.watch_corrections(
            df, warehouse.clean, lookup_table, alerts_table
        ),
    )
    return alerts_table.read()


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open orders that received no updates for more than 30 days."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    activity_table = warehouse.table("silver", "order_activity")
    pending_table = warehouse.table("silver", "waiting_orders")
    stalled_table = warehouse.table("logs", "stalled_orders")
    _replay_raw(
        warehouse,
        data_dir,
        lambda df: alerts.watch_stalled_orders(
            df, activity_table, pending_table, stalled_table
        ),
    )
    return stalled_table.read()


def stream_dispute_after_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming dispute to its order line's latest shipment in the preceding 30 days."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    shipments_table = warehouse.table("silver", "shipments")
    disputes_table = warehouse.table("silver", "disputes")
    _replay_raw(
        warehouse,
        data_dir,
        lambda df: alerts.watch_disputes(df, shipments_table, disputes_table),
    )
    return disputes_table.read()


def _replay_raw(
    warehouse: Warehouse, data_dir: str, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    replay(
        split_into_batches(Dataset(warehouse.spark, data_dir).raw(), "ingest_id"),
        job,
        warehouse.stream_checkpoint("raw_rows"),
    )
