"""Tests for catalog tables, table versioning and scratch storage."""

from contextlib import suppress
from functools import partial
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from orderflow.columns import CLEAN_KEY
from orderflow.operators.schema import SchemaDriftError
from orderflow.sources import scratch
from orderflow.sources.catalog import Contents
from orderflow.sources.keyed import KeyedTable
from orderflow.sources.literal import literal_df
from orderflow.sources.partitioning import Partitioning, order_block_partitioning
from orderflow.sources.table import Table
from orderflow.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal
from tests.rows import clean_row, make_clean_df, local_path


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    table.append(literal_df(spark, [(1,)], "a int"))
    return table


def test_append_evolves_schema_without_rewriting_files(spark, table):
    before = table.current()
    after = table.append(literal_df(spark, [("x", 2)], "`new, odd.name` string, A int"))
    assert table.read().columns == ["a", "new, odd.name"]
    assert_rows_equal(table.read(), [(1, None), (2, "x")])
    assert set(before.folders) < set(after.folders)


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(SchemaDriftError, match="a retyped"):
        table.append(literal_df(spark, [(2,)], "a bigint"))
    assert_rows_equal(table.read(), [(1,)])


def test_replace_requires_opt_in_to_overwrite_schema(spark, table):
    replacement_df = literal_df(spark, [("x",)], "b string")
    with pytest.raises(SchemaDriftError):
        table.replace(replacement_df)
    table.replace(replacement_df, new_schema=True)
    assert_rows_equal(spark.table(table.name), [("x",)])


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().withColumn("a", col("a") + 1))
    assert_rows_equal(table.read(), [(2,)])


def test_failed_write_leaves_rows_and_progress_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("int(1 / (id - 99)) AS a"), {"done": True}
        )
    assert_rows_equal(spark.table(table.name), [(1,)])
    assert table.current().progress == {}


def test_publish_rejects_stale_base_version(spark, table):
    base_version = table.current()
    table.append(literal_df(spark, [(2,)], "a int"))
    with pytest.raises(FileExistsError):
        table.publish(base_version, "replace", Contents(base_version.schema, []))
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_restore_rolls_back_rows_schema_and_progress(spark, table):
    table.append(literal_df(spark, [(2, 2)], "a int, b int"), {"batch": 2})
    assert table.restore(1).progress == {}
    assert_rows_equal(table.read(), [(1,)])
    assert_rows_equal(table.read_version(2), [(1, None), (2, 2)])
    assert [version.action for version in table.history()] == [
        "append",
        "append",
        "restore version 1",
    ]


def test_catalog_reads_reflect_every_write(spark, table):
    expected = [(1,)]
    for value, write in enumerate(
        [table.replace, table.append, table.append, table.append, table.replace]
    ):
        assert_rows_equal(spark.table(table.name).select("a"), expected)
        write(literal_df(spark, [(value,)], "a int"))
        expected = [*expected, (value,)] if write == table.append else [(value,)]
    assert_rows_equal(spark.table(table.name), expected)


def test_obsolete_folders_exclude_retained_versions_and_adopted_data(
    warehouse, odd_data
):
    audit = warehouse.audit.adopt(f"{odd_data}/audit_entries.parquet")
    second_version = audit.replace(audit.read())
    third_version = audit.replace(audit.read())
    assert audit.obsolete_folders(versions_to_keep=1) == second_version.folders
    audit.restore(second_version.number)
    assert audit.obsolete_folders(versions_to_keep=1) == third_version.folders
    assert audit.obsolete_folders(versions_to_keep=2) == []


def test_missing_catalog_entry_is_rebuilt_from_storage(spark, warehouse, table):
    spark.sql(f"DROP VIEW {table.name}")
    (reopened_table,) = (
        Warehouse(spark, warehouse.root, warehouse.prefix).create().tables()
    )
    assert_rows_equal(reopened_table.read(), [(1,)])


@pytest.mark.parametrize("change", ["append", "replace", "upsert"])
def test_write_is_atomic_when_any_catalog_statement_fails(
    spark, warehouse, monkeypatch, change
):
    table, original_sql = warehouse.clean, spark.sql
    writers = {
        "append": Table.append,
        "replace": partial(Table.replace, new_schema=True),
        "upsert": upsert,
    }
    table.append(make_clean_df(spark, [clean_row(-1)]))
    for fail_at in count():
        statement_counter, before_df = count(), table.read_version(
            table.current().number
        )

        def failing_sql(query, fail_at=fail_at, statement_counter=statement_counter):
            if next(statement_counter) == fail_at:
                raise ConnectionError("the metastore is gone")
            return original_sql(query)

        batch_df = make_clean_df(spark, [clean_row(fail_at)]).withColumn(
            f"new_{fail_at}", lit(1)
        )
        with monkeypatch.context() as patch, suppress(ConnectionError):
            patch.setattr(spark, "sql", failing_sql)
            writers[change](table, batch_df)
            break
        snapshots = [
            collect_order_numbers(before_df),
            collect_order_numbers(table.read_version(table.current().number)),
        ]
        assert collect_order_numbers(spark.table(table.name)) in snapshots
        assert collect_order_numbers(table.read()) == snapshots[1]
    assert fail_at > 4
    assert spark.sql(f"SHOW TABLES IN {warehouse.namespace('silver')}").count() == 1
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.namespace('silver')}_files").count() <= 4
    )


def collect_order_numbers(df):
    return sorted(
        order_number for (order_number,) in df.select("numero_pedido").collect()
    )


def upsert(table, rows, **options):
    return KeyedTable(table, CLEAN_KEY).upsert(rows, "upsert", **options)


def test_upserts_are_consistent_across_catalog_reads_time_travel_and_compaction(
    spark, warehouse
):
    table = warehouse.clean
    table.append(
        make_clean_df(
            spark,
            [
                clean_row(1, None),
                clean_row(1, None),
                clean_row(2),
                clean_row(3),
                clean_row(3),
            ],
        )
    )
    upsert(
        table,
        make_clean_df(
            spark, [clean_row(1, None, quantity=5), clean_row(4), clean_row(5)]
        ),
    )
    upsert(table, make_clean_df(spark, [clean_row(4, quantity=6)] * 2))
    upsert(
        table,
        make_clean_df(spark, [clean_row(6)]),
        removing=make_clean_df(spark, map(clean_row, (2, 5, 6))),
    )
    expected = [
        clean_row(1, None, quantity=5),
        *[clean_row(3), clean_row(4, quantity=6)] * 2,
        clean_row(6),
    ]
    assert_rows_equal(spark.table(table.name), expected)
    assert_rows_equal(table.read_version(4), expected)
    assert not KeyedTable(table, CLEAN_KEY).fold().changes
    assert_rows_equal(spark.table(table.name), expected)


def test_rows_appended_after_upsert_of_same_key_are_visible(spark, warehouse):
    for quantity in (1, 2):
        upsert(warehouse.clean, make_clean_df(spark, [clean_row(quantity=quantity)]))
    warehouse.clean.append(make_clean_df(spark, [clean_row(quantity=3)]))
    assert_rows_equal(warehouse.clean.read().select("quantidade_pedida"), [(2,), (3,)])


def test_current_version_is_found_after_old_metadata_is_pruned(spark, table):
    table.append(literal_df(spark, [(2,)], "a int"))
    local_path(f"{table.location}/_versions/00000001.json").unlink()
    assert (
        [version.number for version in table.history()]
        == [table.current().number]
        == [2]
    )


def test_replace_rejects_name_conflict_with_table_outside_warehouse(spark, warehouse):
    target_table = warehouse.table("gold", "taken")
    spark.range(3).write.saveAsTable(target_table.name)
    with pytest.raises(ValueError, match="belongs to a table outside"):
        target_table.replace(spark.range(1))
    assert spark.table(target_table.name).count() == 3


def test_append_preserves_rows_of_adopted_file(spark, warehouse, odd_data):
    path = f"{odd_data}/audit_entries.parquet"
    entries_df = spark.read.parquet(path)
    warehouse.audit.adopt(path, for_appending=True).append(entries_df)
    assert warehouse.audit.adopt(path).read().count() == 2 * entries_df.count()
    with pytest.raises(ValueError, match="lone file"):
        warehouse.table("logs", "in_place").adopt(path).append(entries_df)


def test_only_partitions_with_changed_orders_are_rewritten(spark, warehouse):
    partitioning = order_block_partitioning(spark, CLEAN_KEY)
    lines_df = make_clean_df(spark, [clean_row(1), clean_row(2), clean_row(500_000)])
    first_version = warehouse.clean.section(partitioning, lines_df).replace(
        lines_df, "create"
    )
    updates_df = make_clean_df(spark, [clean_row(500_001)])
    section = warehouse.clean.section(partitioning, updates_df)
    assert_rows_equal(section.rows, [clean_row(500_000)])
    second_version = section.replace(updates_df, "change")
    assert len(set(first_version.folders) & set(second_version.folders)) == 1
    assert_rows_equal(
        warehouse.clean.read(), [clean_row(1), clean_row(2), clean_row(500_001)]
    )


def test_partition_pruning_keeps_folders_with_different_partitioning(spark, warehouse):
    lines_df = make_clean_df(spark, [clean_row(1), clean_row(500_000)])
    warehouse.clean.append(
        lines_df, partitioning=order_block_partitioning(spark, CLEAN_KEY)
    )
    assert (
        warehouse.clean.section(
            Partitioning("year", "ano"), lines_df.limit(0)
        ).rows.count()
        == 2
    )


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_path = local_path(scratch.materialize(spark.range(3)).inputFiles()[0])
        assert scoped_path.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert not scoped_path.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
