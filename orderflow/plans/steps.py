"""Individual steps of the layer jobs, run on full tables to inspect one rule or mart in isolation."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.columns import SOURCE_COLUMNS
from orderflow.operators import cleaning, marts
from orderflow.sources.dataset import Dataset


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's order date and derive its quarter, month and year."""
    parsed_df = cleaning.derive_calendar(
        cleaning.parse_dates(Dataset(spark, data_dir).raw())
    )
    return parsed_df.select("ingest_id", "orderdate", "qtr_id", "month_id", "year_id")


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a null order number."""
    return cleaning.drop_null_orders(Dataset(spark, data_dir).raw())


def dedup_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by order line, keeping the latest."""
    return cleaning.deduplicate(drop_null_keys(spark, data_dir))


def dedup_date_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by order date and line number, keeping the latest."""
    return cleaning.deduplicate(
        cleaning.parse_dates(drop_null_keys(spark, data_dir)), cleaning.DATE_AND_LINE
    )


def map_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each raw row's status, leaving unknown values unchanged."""
    return cleaning.translate_statuses(Dataset(spark, data_dir).raw()).select(
        "ingest_id", "status"
    )


def map_status_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each raw row's status, converting unknown values to uppercase."""
    return cleaning.translate_statuses(
        Dataset(spark, data_dir).raw(), upper_unknown=True
    ).select("ingest_id", "status")


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity times price for each raw row, rounded to cents."""
    return cleaning.add_amount(Dataset(spark, data_dir).raw()).select(
        "ingest_id", "vendas_calculado"
    )


def line_amount_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity times price for each raw row, without rounding."""
    return cleaning.add_amount(Dataset(spark, data_dir).raw(), rounded=False).select(
        "ingest_id", "vendas_calculado"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to match the clean layer."""
    return cleaning.rename_columns(
        Dataset(spark, data_dir).raw().select("ingest_id", *SOURCE_COLUMNS)
    )


def positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean lines with positive reported and computed amounts, in the notebook's column order."""
    return cleaning.keep_positive_amounts(Dataset(spark, data_dir).clean()).select(
        *cleaning.NOTEBOOK_COLUMNS
    )


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and row count by year, latest year first."""
    return marts.SALES_BY_YEAR.build(Dataset(spark, data_dir).clean())


def sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and row count by status, most frequent status first."""
    return marts.SALES_BY_STATUS.build(Dataset(spark, data_dir).clean())


def busiest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, revenue, units and line count by month, sorted by descending order count."""
    return marts.BUSIEST_MONTHS.build(Dataset(spark, data_dir).clean())


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units by month."""
    return marts.SALES_BY_MONTH.build(Dataset(spark, data_dir).clean())


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, revenue and units by status."""
    return marts.ORDERS_BY_STATUS.build(Dataset(spark, data_dir).clean())


def orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, revenue, units and line count by year."""
    return marts.ORDERS_BY_YEAR.build(Dataset(spark, data_dir).clean())
