"""Compare monetary plans against DuckDB on tables where many amounts overflow the decimal range."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orderflow.plans import (
    quality,
    quality_sql,
    sales,
    sales_sql,
    steps,
    steps_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparing import TABLES, assert_matches_sql

MONEY_COLUMNS = {"priceeach", "sales", "preco_unitario", "vendas", "vendas_calculado"}
# Replacements for selected regular amounts. Sums of these powers of two do not depend on summation order.
OVERSIZED_AMOUNTS = {25.0: 2.0**71, -20.0: -(2.0**70), 14.0: 2.0**72}

SQL_BY_TRANSFORM = {
    steps.line_amount: steps_sql.LINE_AMOUNTS,
    steps.sales_by_year: steps_sql.SALES_BY_YEAR,
    quality.amount_reconciliation: quality_sql.AMOUNT_MISMATCHES,
    quality.layer_reconciliation: quality_sql.LAYER_MISMATCHES,
    quality.reported_amount_factors: quality_sql.AMOUNT_FACTORS,
    sales.top_orders_per_month: sales_sql.TOP_ORDERS,
    sales.order_abc_classes: sales_sql.ABC_CLASSES,
    sales.sales_rollup: sales_sql.SALES_ROLLUP,
    sales.status_mix_by_month: sales_sql.STATUS_MIX,
    sales.monthly_growth: sales_sql.MONTHLY_GROWTH,
    sales.daily_revenue_trend: sales_sql.DAILY_TREND,
    sales.revenue_restatement: sales_sql.RESTATEMENTS,
    upkeep.merge_change_feed: upkeep_sql.CHANGE_FEED,
    upkeep.merge_impact_preview: upkeep_sql.MERGE_IMPACT,
    upkeep.clean_table_repair: upkeep_sql.DEDUP_COUNTS,
}


@pytest.fixture(scope="module")
def outsize_data(odd_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("outsize")
    for name in TABLES:
        table = pq.read_table(f"{odd_data}/{name}.parquet")
        for column in MONEY_COLUMNS.intersection(table.column_names):
            amounts = table[column]
            for original, oversized in OVERSIZED_AMOUNTS.items():
                amounts = pc.if_else(pc.equal(amounts, original), oversized, amounts)
            table = table.set_column(table.column_names.index(column), column, amounts)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, outsize_data):
    """Run the comparisons concurrently, since no single plan saturates Spark."""

    def compare(plan):
        assert_matches_sql(
            plan(spark, outsize_data), SQL_BY_TRANSFORM[plan], outsize_data
        )

    with ThreadPoolExecutor(4) as pool:
        yield {plan: pool.submit(compare, plan) for plan in SQL_BY_TRANSFORM}


@pytest.mark.parametrize("plan", SQL_BY_TRANSFORM, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql_with_oversized_amounts(comparisons, plan):
    comparisons[plan].result()
