"""Plans for the raw, clean and mart layers, individually and end to end. Each reads back and returns its output."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    when,
    year,
)

from orderflow.columns import SOURCE_COLUMNS
from orderflow.functions.basic import quoted, sql_string_literal
from orderflow.jobs.clean import load_clean
from orderflow.jobs.flow import run_flow
from orderflow.jobs.marts import read_marts, refresh_marts
from orderflow.jobs.monitoring import Run
from orderflow.jobs.raw import extra_columns, load_expected_files, load_landing_folder
from orderflow.jobs.rules import NOTEBOOK, NOTEBOOK_RECOMPUTED, PRODUCTION, Rules
from orderflow.jobs.statistics import (
    collect_statistics,
    column_statistics,
    layer_contents,
)
from orderflow.jobs.withholding import date_faults, hold_back
from orderflow.operators.cleaning import UnreadableDateError
from orderflow.plans.trial import create_sandbox_warehouse
from orderflow.sources.dataset import (
    AUDIT_TABLE,
    CLEAN_TABLE,
    RAW_TABLE,
    UPLOADS_TABLE,
    Dataset,
)
from orderflow.sources.landing import CsvFiles
from orderflow.sources.scratch import materialize
from orderflow.sources.warehouse import Warehouse

# Columns that only some source files include.
_OPTIONAL_COLUMNS = ("channel", "note")
# Maps each inferred type to the output column that holds its values.
_VALUE_COLUMNS = {
    "bigint": "whole_value",
    "double": "double_value",
    "date": "date_value",
    "string": "text_value",
}


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into a new raw table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, UPLOADS_TABLE)
    with Run(warehouse) as run:
        load_landing_folder(run)
    return select_source_columns(warehouse.raw.read(), "file_id", "record_no")


def raw_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed CSV files to the existing raw table, evolving its schema to include new columns."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_TABLE, UPLOADS_TABLE)
    with Run(warehouse) as run:
        load_landing_folder(run)
    return select_source_columns(warehouse.raw.read(), "file_id", "arrived_at")


def inferred_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files, inferring types for undeclared columns, and unpivot those columns' non-null values."""
    warehouse = create_sandbox_warehouse(spark, data_dir, UPLOADS_TABLE)
    with Run(warehouse) as run:
        load_landing_folder(run, infer_types=True)
    raw_df = warehouse.raw.read()
    extra_cols = extra_columns(
        CsvFiles.from_uploads(Dataset(spark, data_dir).uploads())
    )

    def build_cell(name: str, value: Column, dtype: str) -> Column:
        value_type = "bigint" if dtype == "int" else dtype
        value_cols = [
            (value if col_type == value_type else lit(None))
            .cast(col_type)
            .alias(col_name)
            for col_type, col_name in _VALUE_COLUMNS.items()
        ]
        metadata_cols = lit(name).alias("column_name"), lit(dtype).alias("column_type")
        return when(value.isNotNull(), struct(*metadata_cols, *value_cols))

    cells = [
        build_cell(name, col(quoted(column)), dict(raw_df.dtypes)[column])
        for name, column in extra_cols.items()
    ]
    null_cell = build_cell("", lit(None), "string")
    return raw_df.select(
        "file_id", "record_no", inline(array_compact(array(null_cell, *cells)))
    )


def schema_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files with the expected header, and return the audit row written for each file."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    with Run(warehouse) as run:
        load_expected_files(
            run, CsvFiles.from_uploads(Dataset(spark, data_dir).uploads())
        )
    return warehouse.audit.read().select(
        "file_id", "job_name", "message", "loaded_rows", "data", "detalhes"
    )


def clean_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the clean table from the raw table."""
    return _load_clean(create_sandbox_warehouse(spark, data_dir, RAW_TABLE), PRODUCTION)


def clean_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table and merge it into the existing clean table."""
    return _load_clean(
        create_sandbox_warehouse(spark, data_dir, RAW_TABLE, CLEAN_TABLE), PRODUCTION
    )


def clean_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the clean table, append the landed files to the raw table, then clean and merge only the new batch."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_TABLE, UPLOADS_TABLE)
    with Run(warehouse) as run:
        load_clean(run)
        load_landing_folder(run)
        load_clean(run, only_new=True)
    return warehouse.clean.read()


def strict_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean table with strict date parsing; on failure, quarantine deliveries with invalid dates and retry."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_TABLE)
    rules = replace(
        PRODUCTION, cleaning=replace(PRODUCTION.cleaning, lineage=["file_id"])
    ).with_strict_dates()
    date_errors_df = materialize(date_faults(warehouse.raw.read()))
    with Run(warehouse) as run:
        try:
            load_clean(run, rules)
        except UnreadableDateError:
            hold_back(run, date_errors_df.where("bad_rows > 0"), "unreadable date")
            load_clean(run, rules)
    return date_errors_df.join(
        warehouse.clean.read().groupBy("file_id").count(), "file_id", "left"
    ).selectExpr(
        "file_id",
        "IF(bad_rows > 0, 'held', 'loaded') AS outcome",
        "row_count",
        "bad_rows",
        "first_bad_text",
        "zeroifnull(count) AS clean_rows",
    )


def notebook_clean_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the clean table from the raw table using the notebook rules."""
    return _load_clean(create_sandbox_warehouse(spark, data_dir, RAW_TABLE), NOTEBOOK)


def notebook_clean_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into the existing clean table using the notebook rules, with a schema check, audit row and statistics."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_TABLE, AUDIT_TABLE)
    warehouse.clean.adopt(
        Dataset(spark, data_dir).path(CLEAN_TABLE), NOTEBOOK.cleaning.columns
    )
    return _load_clean(warehouse, NOTEBOOK)


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the production marts: sales by year, sales by status and months ranked by order count."""
    return _refresh_marts(
        create_sandbox_warehouse(spark, data_dir, CLEAN_TABLE), PRODUCTION
    )


def notebook_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the notebook marts: sales by month, orders by status and orders by year."""
    return _refresh_marts(
        create_sandbox_warehouse(spark, data_dir, CLEAN_TABLE), NOTEBOOK
    )


def files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production pipeline on an empty warehouse, from the landed files to the marts."""
    warehouse = create_sandbox_warehouse(spark, data_dir, UPLOADS_TABLE)
    run_flow(warehouse)
    return read_marts(warehouse)


def notebook_files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notebook pipeline on an empty warehouse, recomputing revenue from prices with six decimal places."""
    warehouse = create_sandbox_warehouse(spark, data_dir, UPLOADS_TABLE)
    run_flow(warehouse, NOTEBOOK_RECOMPUTED)
    return read_marts(warehouse, NOTEBOOK)


def catalog_table_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clean table and the marts from raw rows in a regular catalog table, referencing tables only by name."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    exports_schema = warehouse.namespace("exports")
    target_table = f"{warehouse.namespace('silver')}.order_lines"
    spark.sql(
        f"CREATE SCHEMA {exports_schema} LOCATION {sql_string_literal(f'{warehouse.root}/exports')}"
    )
    raw_df = (
        Dataset(spark, data_dir)
        .raw()
        .withColumnsRenamed({name: name.upper() for name in SOURCE_COLUMNS})
    )
    raw_df.withColumn("SEASON", year("arrived_at")).write.saveAsTable(
        f"{exports_schema}.lines", partitionBy="SEASON"
    )
    with Run(warehouse) as run:
        load_clean(run, source=f"{exports_schema}.lines", target=target_table)
        refresh_marts(run, source=target_table)
    return read_marts(warehouse)


def next_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production pipeline on populated layers, stopping and resuming after both the append and the merge."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, UPLOADS_TABLE, RAW_TABLE, CLEAN_TABLE
    )
    run_flow(warehouse, stop_after="bronze")
    run_flow(warehouse, stop_after="silver")
    run_flow(warehouse)
    return read_marts(warehouse)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw table, refresh the marts, and return the row counts, outcome and duration of each stage."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_TABLE, CLEAN_TABLE)
    with Run(warehouse) as run:
        load_clean(run)
        refresh_marts(run)
    return warehouse.metrics.read().select(
        "stage", "rows_in", "rows_out", "outcome", "seconds"
    )


def layer_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four layers, register the raw, clean and audit tables, and list the contents of each layer."""
    return layer_contents(
        create_sandbox_warehouse(spark, data_dir, RAW_TABLE, CLEAN_TABLE, AUDIT_TABLE)
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for the clean table and return its column statistics from the catalog."""
    clean_table = create_sandbox_warehouse(spark, data_dir, CLEAN_TABLE).clean
    collect_statistics(clean_table, columns=True)
    return column_statistics(clean_table)


def preview_rows(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return up to ``count`` arbitrary rows from the clean table."""
    return Dataset(spark, data_dir).clean().limit(count)


def select_source_columns(raw: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, then the source and optional columns, filling missing optional columns with null."""
    optional_cols = [
        name if name in raw.columns else lit(None).cast("string").alias(name)
        for name in _OPTIONAL_COLUMNS
    ]
    return raw.select(*leading_cols, *SOURCE_COLUMNS, *optional_cols)


def _load_clean(warehouse: Warehouse, rules: Rules) -> DataFrame:
    with Run(warehouse) as run:
        load_clean(run, rules)
    return warehouse.clean.read()


def _refresh_marts(warehouse: Warehouse, rules: Rules) -> DataFrame:
    with Run(warehouse) as run:
        refresh_marts(run, rules)
    return read_marts(warehouse, rules)
