"""Table maintenance between full loads: staged batches, rollback, backfill, repairs, compaction and archiving."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderflow.columns import CLEAN_KEY, MONTH_COLUMNS
from orderflow.functions.basic import is_finite
from orderflow.jobs import batches, maintenance, quarantine, withholding
from orderflow.jobs.clean import load_clean
from orderflow.jobs.incremental import BY_MONTH, IncrementalMart
from orderflow.jobs.monitoring import Run
from orderflow.operators.cleaning import PRODUCTION_CLEANING
from orderflow.operators.joins import lookup_join
from orderflow.operators.merge import merge
from orderflow.operators.schema import conform_to_schema
from orderflow.plans.trial import create_sandbox_warehouse
from orderflow.reports.clean_quality import compare_months
from orderflow.sources.dataset import CLEAN_TABLE, RAW_TABLE, Dataset


def batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches into the clean table in two runs, stopping after the first batch and then resuming."""
    warehouse = create_sandbox_warehouse(spark, data_dir, CLEAN_TABLE)
    staged_df = Dataset(spark, data_dir).staged()
    with Run(warehouse) as run:
        batches.apply_batches(
            run, staged_df, batches.get_pending_batches(warehouse.clean, staged_df)[:1]
        )
    with Run(warehouse) as run:
        batches.apply_batches(run, staged_df)
    return conform_to_schema(
        warehouse.clean.read(), staged_df.drop(*batches.STAGING_ORDER).schema
    )


def merge_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target keys matched by multiple source rows in the same staged batch."""
    dataset = Dataset(spark, data_dir)
    return batches.find_merge_conflicts(dataset.staged(), dataset.clean())


def merge_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the next clean load would change monthly row counts and revenue, without writing anything."""
    dataset = Dataset(spark, data_dir)
    clean_df = dataset.clean()
    return compare_months(
        clean_df, merge(clean_df, PRODUCTION_CLEANING.apply(dataset.raw()), CLEAN_KEY)
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a change feed of the rows each staged batch inserts, updates or leaves unchanged."""
    with Run(create_sandbox_warehouse(spark, data_dir, CLEAN_TABLE)) as run:
        return batches.write_change_feed(run, Dataset(spark, data_dir).staged()).read()


def table_rollback(
    spark: SparkSession, data_dir: str, last_good_batch: int = 3
) -> DataFrame:
    """Merge each staged batch as a separate table version, then roll back to the state after ``last_good_batch``."""
    warehouse = create_sandbox_warehouse(spark, data_dir, CLEAN_TABLE)
    staged_df = Dataset(spark, data_dir).staged().drop("canal")
    with Run(warehouse) as run:
        for batch_no in batches.get_pending_batches(warehouse.clean, staged_df):
            batches.apply_batches(run, staged_df, [batch_no])
    batches.roll_back(warehouse.clean, last_good_batch)
    return warehouse.clean.read()


def incremental_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a monthly mart as staged batches are merged, and return its snapshot after each batch."""
    warehouse = create_sandbox_warehouse(spark, data_dir, CLEAN_TABLE)
    staged_df = Dataset(spark, data_dir).staged()
    mart = IncrementalMart(
        warehouse.clean,
        warehouse.table("gold", "sales_by_month"),
        MONTH_COLUMNS,
        BY_MONTH,
    )

    def read_snapshot(batch_no: int | None, version: int) -> DataFrame:
        return mart.read(version).select(
            lit(batch_no).cast("int").alias("batch_no"), "*"
        )

    snapshots = [read_snapshot(None, mart.catch_up().number)]
    with Run(warehouse) as run:
        for batch_no in batches.get_pending_batches(warehouse.clean, staged_df):
            batches.apply_batches(run, staged_df, [batch_no])
            snapshots.append(read_snapshot(batch_no, mart.catch_up().number))
    return reduce(DataFrame.unionByName, snapshots).where("batch_no IS NOT NULL")


def year_backfill(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Backfill one year of the clean table from the raw table, and return the full clean table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_TABLE, CLEAN_TABLE)
    with Run(warehouse) as run:
        maintenance.backfill_year(run, year)
    return warehouse.clean.read()


def clean_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the clean table, and report how much they overstated each month's totals."""
    with Run(create_sandbox_warehouse(spark, data_dir, CLEAN_TABLE)) as run:
        return maintenance.remove_exact_duplicates(run)


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table into one partition per arrival month, and return a summary of each partition."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_TABLE)
    with Run(warehouse) as run:
        maintenance.compact(run, warehouse.raw)
    return maintenance.summarize_arrival_months(warehouse.raw)


def raw_archive(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """Archive superseded and null-key raw rows older than ``days``, and return the union of both tables."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_TABLE)
    with Run(warehouse) as run:
        tables = {
            "raw": warehouse.raw,
            "archive": maintenance.archive_superseded(run, days),
        }
    return DataFrame.unionByName(
        *[
            table.read().withColumn("kept_in", lit(name))
            for name, table in tables.items()
        ]
    )


def delivery_withdrawal(
    spark: SparkSession, data_dir: str, highest_price: float = 1000
) -> DataFrame:
    """Retract deliveries with a price above ``highest_price`` from the clean table, and return the changed lines."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_TABLE)
    invalid_df = warehouse.raw.read().where(
        is_finite("priceeach") & (col("priceeach") > highest_price)
    )
    with Run(warehouse) as run:
        load_clean(run)
        before_df = warehouse.clean.read_version(warehouse.clean.current().number)
        changed_df = withholding.withdraw(run, invalid_df)
    for name, snapshot_df in {
        "amount_before": before_df,
        "amount_after": warehouse.clean.read(),
    }.items():
        changed_df = lookup_join(
            changed_df,
            snapshot_df.selectExpr(*CLEAN_KEY, f"vendas_calculado AS {name}"),
            CLEAN_KEY,
            "left",
        )
    action_expr = "IF(restored_ingest_id IS NULL, 'deleted', 'restored') AS action"
    return changed_df.selectExpr(
        *CLEAN_KEY, action_expr, *changed_df.columns[len(CLEAN_KEY) :]
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the dates and statuses of quarantined raw rows, and release those that then pass validation."""
    with Run(create_sandbox_warehouse(spark, data_dir, RAW_TABLE)) as run:
        quarantine.quarantine_raw_rows(run)
        revalidated_df = quarantine.replay_quarantine(run)
    outcome_exprs = (
        "coalesce(reasons, '') AS reasons_after",
        "reasons IS NULL AS released",
    )
    return revalidated_df.selectExpr(
        "ingest_id", "orderdate", "status", "reasons_before", *outcome_exprs
    )
