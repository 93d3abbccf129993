"""Compare every plan that has a SQL equivalent against DuckDB, on both regular and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderflow.plans import (
    layers,
    layers_sql,
    operations,
    operations_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_TRANSFORM = {
    layers.raw_load: layers_sql.LOADED_RECORDS,
    layers.raw_append_load: layers_sql.APPENDED_RAW_TABLE,
    layers.inferred_raw_load: layers_sql.INFERRED_VALUES,
    layers.strict_date_load: layers_sql.STRICT_LOAD_OUTCOMES,
    layers.catalog_table_to_marts: layers_sql.MARTS_FROM_RAW_ROWS,
    layers.clean_first_load: layers_sql.CLEAN_LINES,
    layers.clean_merge_load: layers_sql.MERGED_LINES,
    layers.clean_incremental_load: layers_sql.LINES_AFTER_NEW_LOAD,
    layers.notebook_clean_first_load: layers_sql.NOTEBOOK_CLEAN_LINES,
    layers.notebook_clean_merge_load: layers_sql.NOTEBOOK_MERGED_LINES,
    layers.mart_refresh: layers_sql.MARTS,
    layers.notebook_mart_refresh: layers_sql.NOTEBOOK_MARTS,
    layers.files_to_marts: layers_sql.MARTS_FROM_LANDED_FILES,
    layers.notebook_files_to_marts: layers_sql.NOTEBOOK_MARTS_FROM_LANDED_FILES,
    layers.next_run_with_restart: layers_sql.MARTS_AFTER_NEXT_RUN,
    steps.parse_order_date: steps_sql.PARSED_DATES,
    steps.drop_null_keys: steps_sql.ROWS_WITH_ORDER,
    steps.dedup_order_line: steps_sql.LATEST_BY_ORDER_LINE,
    steps.dedup_date_line: steps_sql.LATEST_BY_DATE_AND_LINE,
    steps.map_status: steps_sql.TRANSLATED_STATUSES,
    steps.map_status_upper: steps_sql.TRANSLATED_UPPER_STATUSES,
    steps.line_amount: steps_sql.LINE_AMOUNTS,
    steps.line_amount_unrounded: steps_sql.UNROUNDED_LINE_AMOUNTS,
    steps.rename_columns: steps_sql.RENAMED_ROWS,
    steps.positive_amounts: steps_sql.POSITIVE_LINES,
    steps.sales_by_year: steps_sql.SALES_BY_YEAR,
    steps.sales_by_status: steps_sql.SALES_BY_STATUS,
    steps.busiest_months: steps_sql.BUSIEST_MONTHS,
    steps.sales_by_month: steps_sql.SALES_BY_MONTH,
    steps.orders_by_status: steps_sql.ORDERS_BY_STATUS,
    steps.orders_by_year: steps_sql.ORDERS_BY_YEAR,
    upkeep.batch_upsert: upkeep_sql.LINES_AFTER_ALL_BATCHES,
    upkeep.merge_conflict_check: upkeep_sql.MERGE_CONFLICTS,
    upkeep.merge_impact_preview: upkeep_sql.MERGE_IMPACT,
    upkeep.merge_change_feed: upkeep_sql.CHANGE_FEED,
    upkeep.table_rollback: upkeep_sql.LINES_AFTER_THIRD_BATCH,
    upkeep.incremental_mart_update: upkeep_sql.MONTHS_AFTER_EACH_BATCH,
    upkeep.raw_archive: upkeep_sql.RAW_AND_ARCHIVED_ROWS,
    upkeep.delivery_withdrawal: upkeep_sql.WITHDRAWN_LINES,
    upkeep.quarantine_replay: upkeep_sql.REPLAYED_ROWS,
    upkeep.year_backfill: upkeep_sql.BACKFILLED_LINES,
    upkeep.clean_table_repair: upkeep_sql.DEDUP_COUNTS,
    quality.csv_schema_inference: quality_sql.INFERRED_TYPES,
    quality.schema_drift_report: quality_sql.SCHEMA_DRIFT,
    quality.resent_file_detection: quality_sql.DUPLICATE_FILES,
    quality.csv_record_quarantine: quality_sql.MALFORMED_RECORDS,
    quality.raw_row_quarantine: quality_sql.INVALID_RAW_ROWS,
    quality.amount_reconciliation: quality_sql.AMOUNT_MISMATCHES,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS,
    quality.dedup_rule_comparison: quality_sql.DEDUP_RULE_DIFFERENCES,
    quality.calendar_field_audit: quality_sql.DATE_ERRORS,
    quality.date_repair_suggestions: quality_sql.DATE_REPAIRS,
    quality.status_vocabulary_report: quality_sql.STATUS_SPELLINGS,
    quality.overlapping_deliveries: quality_sql.OVERLAPPING_DELIVERIES,
    quality.delivery_groups: quality_sql.DELIVERY_GROUPS,
    quality.delivery_scorecard: quality_sql.DELIVERY_EFFECTS,
    quality.layer_reconciliation: quality_sql.LAYER_MISMATCHES,
    quality.line_number_gaps: quality_sql.MISSING_LINE_NUMBERS,
    quality.duplicate_orders: quality_sql.DUPLICATE_ORDERS,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS,
    quality.reported_amount_factors: quality_sql.AMOUNT_FACTORS,
    sales.top_orders_per_month: sales_sql.TOP_ORDERS,
    sales.order_totals: sales_sql.ORDER_TOTALS,
    sales.order_value_percentiles: sales_sql.ORDER_VALUE_PERCENTILES,
    sales.order_abc_classes: sales_sql.ABC_CLASSES,
    sales.sales_rollup: sales_sql.SALES_ROLLUP,
    sales.status_mix_by_month: sales_sql.STATUS_MIX,
    sales.monthly_growth: sales_sql.MONTHLY_GROWTH,
    sales.daily_revenue_trend: sales_sql.DAILY_TREND,
    sales.order_line_history: sales_sql.LINE_HISTORY,
    sales.status_transitions: sales_sql.STATUS_TRANSITIONS,
    sales.open_backlog_by_day: sales_sql.DAILY_BACKLOG,
    sales.revenue_restatement: sales_sql.RESTATEMENTS,
    sales.late_arrival_profile: sales_sql.ARRIVAL_LAGS,
    operations.run_log_load: operations_sql.LOG_ENTRIES,
    operations.run_outcomes: operations_sql.RUN_OUTCOMES,
    operations.error_message_groups: operations_sql.RECURRING_PROBLEMS,
    operations.slow_run_model: operations_sql.SLOW_RUNS,
    operations.drift_incidents: operations_sql.BLOCKED_PERIODS,
    streams.stream_file_ingest: layers_sql.LOADED_RECORDS,
    streams.stream_clean_upsert: streams_sql.CLEAN_LINES_WITH_ARRIVAL,
    streams.stream_status_mart: streams_sql.STATUS_TOTALS,
    streams.stream_drop_resent_rows: streams_sql.DISTINCT_RECORDS,
    streams.stream_quality_windows: streams_sql.QUALITY_WINDOWS,
    streams.stream_correction_alerts: streams_sql.CORRECTIONS,
    streams.stream_stalled_orders: streams_sql.STALLED_ORDERS,
    streams.stream_dispute_after_shipment: streams_sql.DISPUTES_WITH_SHIPMENTS,
}


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def comparisons(request, spark):
    """Run the selected plans concurrently, since no single plan saturates Spark. Split hot keys for ``odd_data``."""
    data_dir = request.getfixturevalue(request.param)
    selected_plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(plan):
        assert_matches_sql(plan(spark, data_dir), SQL_BY_TRANSFORM[plan], data_dir)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "odd_data":
            patch.setattr("orderflow.operators.ordered.FEW_ROWS", 0)
        yield {
            plan: pool.submit(compare, plan) for plan in dict.fromkeys(selected_plans)
        }


@pytest.mark.parametrize("plan", SQL_BY_TRANSFORM, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(comparisons, plan):
    comparisons[plan].result()
