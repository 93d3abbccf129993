"""The write and shuffle volume of a small batch must not grow with the size of the existing history."""

import uuid

import pytest
from pyspark.sql.functions import col, explode, lit

from orderflow.columns import MONTH_COLUMNS
from orderflow.jobs.batches import apply_batches
from orderflow.jobs.incremental import BY_MONTH, IncrementalMart
from orderflow.jobs.monitoring import Run
from orderflow.operators.cleaning import PRODUCTION_CLEANING
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming import alerts, layers
from orderflow.streaming.runner import run_available_now
from tests.events import task_metrics
from tests.rows import raw_row, make_raw_df


def measure_row_counts(spark, action, log_dir):
    """Return the number of rows written and shuffled, using an event log that covers only the given action."""
    tasks = task_metrics(spark, action, log_dir)
    rows_written = sum(task["Output Metrics"]["Records Written"] for task in tasks)
    return rows_written, sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def make_raw_events(spark, orders, day):
    """Build a shipment followed by a dispute for each order, spreading the orders across four key ranges."""
    events_df = make_raw_df(
        spark,
        [
            raw_row(day=day, quantity=day),
            raw_row(day=day + 1, quantity=day, status="Disputed"),
        ],
    )
    order_numbers = explode(lit([order % 4 * 100_000 + order for order in orders]))
    return events_df.withColumn("ordernumber", order_numbers).coalesce(1)


def to_staged(raw_df):
    lines_df = PRODUCTION_CLEANING.derive(raw_df, ["ingest_id"])
    return lines_df.withColumnRenamed("ingest_id", "change_id").withColumn(
        "batch_no", col("quantidade_pedida")
    )


def make_batch_runner(warehouse, job):
    input_dir = f"{warehouse.root}/{uuid.uuid4().hex}"

    def run_batch(df):
        df.write.mode("append").parquet(input_dir)
        df = warehouse.spark.readStream.schema(df.schema).parquet(input_dir)
        run_available_now(warehouse.spark, job(df), warehouse.stream_checkpoint("test"))

    return run_batch


def tables(warehouse, count):
    return [warehouse.table("silver", f"state_{index}") for index in range(count)]


def staged_batches_and_their_mart(warehouse):
    mart = IncrementalMart(
        warehouse.clean, warehouse.table("gold", "months"), MONTH_COLUMNS, BY_MONTH
    )
    return lambda df: (apply_batches(Run(warehouse), to_staged(df)), mart.catch_up())


def streamed_upserts(warehouse):
    return make_batch_runner(
        warehouse, lambda df: layers.upsert_clean(df, warehouse.clean)
    )


def streamed_mart(warehouse):
    mart = IncrementalMart(*tables(warehouse, 2), ["status_pedido"])
    return make_batch_runner(
        warehouse, lambda df: layers.maintain_mart(to_staged(df), mart)
    )


def resent_records(warehouse):
    return make_batch_runner(
        warehouse, lambda df: layers.deduplicate_records(df, *tables(warehouse, 1))
    )


def stalled_orders(warehouse):
    run_batch = make_batch_runner(
        warehouse, lambda df: alerts.watch_stalled_orders(df, *tables(warehouse, 3))
    )
    return lambda df: run_batch(
        df.union(make_raw_df(warehouse.spark, [raw_row(None, day=100)]))
    )


def disputes(warehouse):
    return make_batch_runner(
        warehouse, lambda df: alerts.watch_disputes(df, *tables(warehouse, 2))
    )


def corrections(warehouse):
    run_batch = make_batch_runner(
        warehouse,
        lambda df: alerts.watch_corrections(df, warehouse.clean, *tables(warehouse, 2)),
    )

    def seed_and_run_batch(df):
        if not warehouse.clean.exists():
            warehouse.clean.append(PRODUCTION_CLEANING.apply(df))
        run_batch(df)

    return seed_and_run_batch


@pytest.mark.parametrize(
    "job",
    [
        staged_batches_and_their_mart,
        streamed_upserts,
        streamed_mart,
        resent_records,
        stalled_orders,
        disputes,
        corrections,
    ],
)
def test_batch_cost_is_independent_of_history_size(spark, job, tmp_path):
    costs = []
    for order_count in (200, 2000):
        run_batch = job(Warehouse.in_scratch(spark))
        run_batch(make_raw_events(spark, range(order_count), day=1))
        costs.append(
            measure_row_counts(
                spark,
                lambda run_batch=run_batch: run_batch(
                    make_raw_events(spark, range(4), day=5)
                ),
                tmp_path,
            )
        )
    assert costs[0] == costs[1]
    assert 0 < costs[0][0] < 200 and costs[0][1] < 200
