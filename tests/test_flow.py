"""Test the clean and mart layers, their monitoring, and the end-to-end flow across all three layers."""

import logging
from dataclasses import replace

import pytest
from orderflow.jobs.flow import run_flow, find_unfinished_run
from orderflow.jobs.maintenance import compact
from orderflow.jobs.marts import get_mart_tables
from orderflow.operators.cleaning import NOTEBOOK_COLUMNS
from orderflow.plans import layers, layers_sql, streams
from orderflow.reports.runs import summarize_runs
from orderflow.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql, to_tuples
from tests.rows import (
    RUN_LOG_SCHEMA,
    HEADER,
    clean_row,
    make_clean_df,
    csv_record,
    write_landing_file,
)


def count(from_clause, data_dir):
    return to_tuples(run_sql(f"SELECT count(*) FROM {from_clause}", data_dir))[0][0]


def test_flow_loads_and_merges_exactly_once_despite_crash_after_each_publish(
    spark, warehouse, die_after_publishing
):
    warehouse.clean.append(make_clean_df(spark, [clean_row(9)]))
    write_landing_file(warehouse, "a.csv", HEADER, csv_record(1, 1), csv_record(1, ""))
    for table_name in ("sales_raw", "sales_clean", "vendas_ano"):
        with die_after_publishing(table_name):
            run_flow(Warehouse(spark, warehouse.root, warehouse.prefix))
    assert find_unfinished_run(warehouse) == run_flow(warehouse)
    assert find_unfinished_run(warehouse) is None
    assert (
        warehouse.metrics.read()
        .where("error = 'ConnectionError: the process was lost'")
        .count()
        == 3
    )
    assert warehouse.raw.read().count() == 2
    assert_rows_equal(
        warehouse.clean.read(), [clean_row(9), clean_row(1, 1), clean_row(1, None)]
    )
    assert to_tuples(get_mart_tables(warehouse)[0].read()) == [(2023, 60.0, 6, 3)]


def test_incremental_runs_load_and_clean_only_new_rows(warehouse):
    write_landing_file(warehouse, "a.csv", HEADER, csv_record(1, 1), csv_record(2, ""))
    run_flow(warehouse, only_new=True)
    write_landing_file(warehouse, "b.csv", HEADER, csv_record(1, 1, quantity=5))
    for new_row_count in (1, 0):
        run_id = run_flow(warehouse, only_new=True)
        assert (
            warehouse.metrics.read()
            .where(f"run_id = '{run_id}' AND stage = 'read_raw'")
            .first()
            .rows_in
            == new_row_count
        )
    assert warehouse.raw.read().count() == 3
    assert_rows_equal(
        warehouse.clean.read().select("numero_pedido", "quantidade_pedida"),
        [(1, 5), (2, 2)],
    )


def test_subsequent_run_reads_only_new_files(warehouse, configure):
    """The file size limit makes Spark fail if it rereads the older, larger file."""
    write_landing_file(warehouse, "old.csv", HEADER, *map(csv_record, range(50)))
    run_flow(warehouse, stop_after="gold")
    configure("spark.sql.sources.binaryFile.maxLength", "500")
    write_landing_file(warehouse, "new [1].csv", HEADER, csv_record(50))
    run_flow(warehouse, stop_after="bronze")
    assert warehouse.raw.read().count() == 51


def test_warehouse_root_can_contain_glob_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "sales[eu]"), "globbed_").create()
    for order in (1, 2):
        write_landing_file(warehouse, f"{order}.csv", HEADER, csv_record(order))
        run_flow(warehouse, only_new=True)
    assert to_tuples(spark.table("globbed_gold.vendas_ano")) == [(2023, 40.0, 4, 2)]


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (layers.files_to_marts, layers_sql.MARTS_FROM_LANDED_FILES),
        (streams.stream_file_ingest, layers_sql.LOADED_RECORDS),
    ],
    ids=["batch", "stream"],
)
def test_plans_do_not_require_local_paths(
    spark, odd_data, tmp_path, monkeypatch, plan, statement
):
    """Use a shared directory that only Hadoop can resolve, as on a cluster, with a space in its name."""
    mount = plan.__name__.replace("_", "")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        "orderflow.sources.scratch.shared_folder",
        lambda _: f"viewfs://{mount}/shared/my scratch",
    )
    assert_matches_sql(plan(spark, odd_data), statement, odd_data)


def test_metrics_record_row_counts_per_stage(spark, odd_data):
    raw_count = count("raw_order_lines", odd_data)
    non_null_count = count("raw_order_lines WHERE ordernumber NOTNULL", odd_data)
    clean_count, merged_count = (
        count(f"({sql})", odd_data)
        for sql in (layers_sql.CLEAN_LINES, layers_sql.MERGED_LINES)
    )
    expected = [
        ("read_raw", raw_count, raw_count),
        ("drop_null_orders", raw_count, non_null_count),
        ("deduplicate", non_null_count, clean_count),
    ]
    expected += [("merge", clean_count, merged_count)]
    marts_sql = layers_sql.production_marts_sql(layers_sql.MERGED_LINES)
    expected += to_tuples(
        run_sql(
            f"SELECT mart, {merged_count}, count(*) FROM ({marts_sql}) GROUP BY 1",
            odd_data,
        )
    )
    stages = to_tuples(layers.run_metrics(spark, odd_data))
    assert_rows_equal([stage[:3] for stage in stages], expected)
    assert all(outcome == "ok" and seconds >= 0 for *_, outcome, seconds in stages)


def test_setup_reports_table_and_row_counts_per_layer(spark, odd_data):
    tables = {
        "bronze": "raw_order_lines",
        "silver": "stored_order_lines",
        "logs": "audit_entries",
    }
    expected = [
        ("gold", 0, 0),
        *[(layer, 1, count(table, odd_data)) for layer, table in tables.items()],
    ]
    assert_rows_equal(
        layers.layer_setup(spark, odd_data)
        .where("layer_comment <> ''")
        .drop("layer_comment"),
        expected,
    )


def test_column_statistics_are_exact_except_distinct_counts(spark, medium_data):
    statistics = layers.table_statistics(spark, medium_data).collect()
    assert len(statistics) == 11
    for actual in statistics:
        column = actual.column_name
        numeric_expr = {
            "status_pedido": "NULL",
            "data_pedido": "data_pedido - DATE '1970-01-01'",
        }.get(column, column)
        aggregates_sql = f"count(*), count(*) - count({column}), min({numeric_expr}), max({numeric_expr}), count(DISTINCT {column})"
        *expected, distinct_count = to_tuples(
            run_sql(f"SELECT {aggregates_sql} FROM stored_order_lines", medium_data)
        )[0]
        assert [
            actual.row_count,
            actual.null_count,
            actual.min_value,
            actual.max_value,
        ] == expected
        assert actual.distinct_estimate == pytest.approx(
            distinct_count, rel=0.15, abs=2
        )
        assert actual.size_bytes > 0


def test_preview_returns_three_stored_rows(spark, small_data):
    preview = to_tuples(layers.preview_rows(spark, small_data))
    assert len(preview) == 3
    assert set(preview) <= set(
        to_tuples(run_sql("FROM stored_order_lines", small_data))
    )
