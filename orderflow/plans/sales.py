"""Plans for sales metrics from the clean table and order line history from the raw table."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.jobs import sketches
from orderflow.plans.trial import create_sandbox_warehouse
from orderflow.reports import lifecycle, orders, revenue
from orderflow.sources.dataset import Dataset


def top_orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten orders by revenue for each month."""
    return orders.top_orders(Dataset(spark, data_dir).clean())


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its totals, dates and main status."""
    return orders.totals(Dataset(spark, data_dir).clean())


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles for each quarter."""
    return orders.value_percentiles(Dataset(spark, data_dir).clean())


def order_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by revenue and assign each an ABC class."""
    return orders.abc_classes(Dataset(spark, data_dir).clean())


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to month, quarter, year and grand totals, with and without a status breakdown."""
    return revenue.rollup(Dataset(spark, data_dir).clean())


def status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by status and net of cancellations."""
    return revenue.status_mix(Dataset(spark, data_dir).clean())


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, year-to-date totals and growth."""
    return revenue.growth_by_month(Dataset(spark, data_dir).clean())


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue and order counts with 7-day and 28-day trailing windows."""
    return revenue.daily_trend(Dataset(spark, data_dir).clean())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of line amounts by year and status."""
    return revenue.line_amount_quantiles(Dataset(spark, data_dir).clean())


def approx_orders_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly order sketches and use them to estimate the distinct order count for each period."""
    sketch_table = create_sandbox_warehouse(spark, data_dir).table(
        "gold", "order_sketches"
    )
    sketches.store_order_sketches(Dataset(spark, data_dir).clean(), sketch_table)
    return sketches.estimate_orders_by_period(sketch_table)


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table with every order line version and its validity period."""
    history_table = create_sandbox_warehouse(spark, data_dir).table(
        "silver", "order_line_history"
    )
    history_table.replace(lifecycle.line_history(Dataset(spark, data_dir).raw()))
    return history_table.read()


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each order line status transition and the time elapsed before it."""
    return lifecycle.status_moves(Dataset(spark, data_dir).raw())


def open_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines and units in process, on hold or disputed at the end of each day."""
    return lifecycle.daily_backlog(Dataset(spark, data_dir).raw())


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue at each month-end close with revenue restated for late-arriving rows and corrections."""
    return lifecycle.restatements(Dataset(spark, data_dir).raw())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between each line's order date and its first arrival."""
    return lifecycle.arrival_lags(Dataset(spark, data_dir).raw())
