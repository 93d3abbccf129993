"""Test how streaming jobs handle late data, restarts and replayed micro-batches."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from orderflow.jobs.incremental import IncrementalMart
from orderflow.plans.streams import stream_file_ingest
from orderflow.sources.table import Table
from orderflow.streaming import alerts, layers
from orderflow.streaming.runner import replay, run_available_now, split_into_batches
from tests.comparing import assert_rows_equal, to_tuples
from tests.events import task_metrics
from tests.rows import (
    HEADER,
    START,
    clean_row,
    make_clean_df,
    csv_record,
    write_landing_file,
    raw_row,
    make_raw_df,
    make_staged_df,
    make_uploads_df,
)


@pytest.fixture
def run_with_crash(spark, warehouse, monkeypatch):
    """Return a function that crashes a job after its first publish and restarts it, so Spark replays the batch."""
    original_publish = Table.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise ConnectionError("the process was lost")

    def run(writer):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "publish", publish_then_fail)
            run_available_now(spark, writer, warehouse.stream_checkpoint("test"))
        run_available_now(spark, writer, warehouse.stream_checkpoint("test"))

    return run


@pytest.fixture
def feed(spark, tmp_path, run_with_crash):
    """Return a function that runs a job on a DataFrame as one micro-batch, with a crash and a restart."""

    def run_batch(job, batch_df):
        batch_df.write.mode("append").parquet(str(tmp_path))
        run_with_crash(
            job(spark.readStream.schema(batch_df.schema).parquet(str(tmp_path)))
        )

    return run_batch


def test_split_into_batches_includes_each_row_exactly_once(spark):
    for ids in ([5], [1, 2], [-(2**63), 0, 7, 2**63 - 1]):
        df = spark.createDataFrame([(value,) for value in ids], "id bigint")
        assert [
            value
            for batch_df in split_into_batches(df, "id")
            for (value,) in sorted(to_tuples(batch_df))
        ] == ids


def test_each_file_is_loaded_once_despite_crashes(warehouse, run_with_crash):
    write_landing_file(warehouse, "a.csv", HEADER, csv_record(1))
    run_with_crash(layers.ingest_files(warehouse.landing, warehouse.raw))
    write_landing_file(warehouse, "b.csv", "NOTE," + HEADER, "late," + csv_record(1))
    run_with_crash(layers.ingest_files(warehouse.landing, warehouse.raw))
    assert_rows_equal(
        warehouse.raw.read().select("ingest_id", "ordernumber", "note"),
        [(1, 1, None), (2, 1, "late")],
    )


def test_ingest_tasks_return_no_per_file_metadata_to_driver(spark, tmp_path):
    """Each batch has 200 files per core, so returning their file statuses would grow a task result to 100 kB."""
    file_count = 600 * spark.sparkContext.defaultParallelism
    make_uploads_df(spark, [f"{HEADER}\n{csv_record()}"] * file_count).write.parquet(
        f"{tmp_path}/landing_files.parquet"
    )

    def ingest():
        assert stream_file_ingest(spark, str(tmp_path)).count() == file_count

    assert (
        max(task["Result Size"] for task in task_metrics(spark, ingest, tmp_path))
        < 60_000
    )


def test_late_row_does_not_overwrite_newer_row(spark, warehouse):
    batches = [
        make_raw_df(spark, [raw_row(1, None, quantity=day, day=day)])
        for day in (2, 3, 1)
    ]
    replay(
        batches,
        lambda stream: layers.upsert_clean(stream, warehouse.clean),
        warehouse.stream_checkpoint("test"),
    )
    assert to_tuples(warehouse.clean.read().select("quantidade_pedida")) == [(3,)]
    assert len(warehouse.clean.history()) == 3


def test_stream_compaction_does_not_trigger_mart_rebuild(spark, warehouse, monkeypatch):
    monkeypatch.setattr("orderflow.sources.keyed.LEAST_LOOSE_FOLDERS", 2)
    mart = IncrementalMart(
        warehouse.clean, warehouse.table("gold", "statuses"), ["status_pedido"]
    )
    batches = [
        make_staged_df(spark, [(batch_id, clean_row(batch_id % 2, quantity=batch_id))])
        for batch_id in range(1, 5)
    ]
    replay(
        batches,
        lambda stream: layers.maintain_mart(stream, mart),
        warehouse.stream_checkpoint("test"),
    )
    assert "fold" in [version.action for version in warehouse.clean.history()]
    assert [version.action for version in mart.table.history()].count("rebuild") == 1
    assert to_tuples(mart.read()) == [("ENVIADO", 70.0, 7, 2, 2)]


def test_corrected_line_is_removed_from_previous_status_group(spark, warehouse, feed):
    mart = IncrementalMart(
        warehouse.clean, warehouse.table("gold", "statuses"), ["status_pedido"]
    )
    for batch_id, status in [(2, "EM ESPERA"), (3, None), (1, "CANCELADO")]:
        feed(
            lambda stream: layers.maintain_mart(stream, mart),
            make_staged_df(spark, [(batch_id, clean_row(status=status))]),
        )
    assert to_tuples(mart.read()) == [(None, 20.0, 2, 1, 1)]


def test_deduplication_state_survives_batch_replay(spark, warehouse, feed):
    output = warehouse.table("bronze", "records")
    first_batch = [raw_row(order, price=0.0) for order in range(40)]
    second_batch = [raw_row(order, price=-0.0, day=900) for order in range(41)]
    for rows in (first_batch, second_batch):
        feed(
            lambda stream: layers.deduplicate_records(stream, output),
            make_raw_df(spark, rows),
        )
    assert_rows_equal(
        output.read().select("ordernumber"), [(order,) for order in range(41)]
    )


def test_late_invalid_row_triggers_alert_in_all_seven_sliding_windows(
    spark, warehouse, feed
):
    windows = warehouse.table("logs", "windows")
    for rows in ([raw_row(day=0), raw_row(day=400)], [raw_row(None, day=0)]):
        feed(
            lambda stream: alerts.watch_quality(stream, windows),
            make_raw_df(spark, rows),
        )
    assert_rows_equal(
        windows.read().select("row_count", "faulty", "alert"),
        [(2, 1, True), (1, 0, False)] * 7,
    )


def test_correction_is_reported_exactly_once(spark, warehouse, feed):
    warehouse.clean.append(
        make_clean_df(
            spark, [clean_row(quantity=1), clean_row(quantity=None, price=5.0)]
        )
    )
    line_state = warehouse.table("silver", "figures")
    corrections = warehouse.table("logs", "corrections")
    rows = [raw_row(quantity=None), raw_row(quantity=3), raw_row(2, quantity=3)]
    feed(
        lambda stream: alerts.watch_corrections(
            stream, warehouse.clean, line_state, corrections
        ),
        make_raw_df(spark, rows),
    )
    assert to_tuples(corrections.read()) == [(2, 1, 1, 3, 10.0, True, False)]


def test_stalled_order_alert_fires_on_event_time_and_is_retracted_by_late_row(
    spark, warehouse, feed
):
    activity, waiting, stalled = (
        warehouse.table("silver", name) for name in ("activity", "waiting", "stalled")
    )

    def ingest_and_get_alerts(*rows):
        feed(
            lambda stream: alerts.watch_stalled_orders(
                stream, activity, waiting, stalled
            ),
            make_raw_df(spark, rows),
        )
        return to_tuples(stalled.read())

    assert ingest_and_get_alerts(raw_row(status="on hold"), raw_row(None, day=30)) == []
    assert ingest_and_get_alerts(raw_row(None, day=31)) == [(1, START, "ON HOLD", None)]
    assert ingest_and_get_alerts(raw_row(day=50)) == [
        (1, START, "ON HOLD", START + timedelta(days=50))
    ]
    assert ingest_and_get_alerts(raw_row(status="On Hold", day=25)) == []


def test_inactive_order_alerts_survive_partition_block_size_change(
    spark, warehouse, feed, monkeypatch
):
    activity, waiting, stalled = (
        warehouse.table("silver", name) for name in ("activity", "waiting", "stalled")
    )
    for block_size, rows in [
        (1000, [raw_row(1, status="On Hold"), raw_row(50, day=40)]),
        (10, [raw_row(50, day=41)]),
    ]:
        monkeypatch.setattr(
            "orderflow.sources.partitioning.DEFAULT_ORDERS_PER_BLOCK", block_size
        )
        feed(
            lambda stream: alerts.watch_stalled_orders(
                stream, activity, waiting, stalled
            ),
            make_raw_df(spark, rows),
        )
        assert to_tuples(stalled.read()) == [(1, START, "ON HOLD", None)]


def test_late_arriving_shipment_matches_existing_dispute(spark, warehouse, feed):
    shipments = warehouse.table("silver", "shipments")
    disputes = warehouse.table("silver", "disputes")

    def ingest_and_get_shipped_at(*rows):
        feed(
            lambda stream: alerts.watch_disputes(stream, shipments, disputes),
            make_raw_df(spark, rows),
        )
        return to_tuples(disputes.read().select("shipped_at"))

    assert ingest_and_get_shipped_at(
        raw_row(status="Disputed", day=30), raw_row(day=-1), raw_row(day=31)
    ) == [(None,)]
    assert ingest_and_get_shipped_at(raw_row(day=0)) == [(START,)]
    assert ingest_and_get_shipped_at(raw_row(day=30)) == [(START + timedelta(days=30),)]
