"""Test data quality reports for files, raw rows and clean lines against hand-computed results."""

import math
from datetime import date

from orderflow.jobs.batches import build_change_feed, find_merge_conflicts
from orderflow.plans.upkeep import merge_impact_preview
from orderflow.reports import clean_quality, files, raw_quality
from orderflow.sources.dataset import CLEAN_TABLE, RAW_TABLE
from orderflow.sources.landing import CsvFiles
from tests.comparing import assert_rows_equal
from tests.rows import (
    HEADER,
    clean_row,
    make_clean_df,
    timestamp_at_day,
    raw_row,
    make_raw_df,
    sale,
    make_staged_df,
    make_uploads_df,
)

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def create_csv_files(spark, *contents):
    return CsvFiles.from_uploads(make_uploads_df(spark, contents))


def test_single_out_of_range_value_widens_inferred_type(spark):
    content = '\ufeff"a",B,c,d,e,f\n2147483647,2147483648,1,2024-02-29,2023-02-29\n-1,1,1e3,,2023-02-28,,surplus'
    columns = [
        ("a", "int", 2),
        ("B", "bigint", 2),
        ("c", "double", 2),
        ("d", "date", 1),
        ("e", "string", 2),
    ]
    expected = [
        (1, position, *column)
        for position, column in enumerate([*columns, ("f", "string", 0)], 1)
    ]
    assert_rows_equal(
        files.infer_column_types(create_csv_files(spark, content, "", None)), expected
    )


def test_schema_drift_reports_moves_for_swapped_but_not_missing_columns(spark):
    swapped = HEADER.replace(
        "ORDERNUMBER,QUANTITYORDERED", "QUANTITYORDERED,ORDERNUMBER"
    )
    renamed = HEADER.replace("SALES", " sales")
    drift_df = files.detect_schema_drift(
        create_csv_files(spark, HEADER, renamed, f"{swapped}\n2 pcs,1\n2.0,1\n,1")
    )
    expected = [
        (2, "sales", "missing", 0),
        (2, " sales", "added", 0),
        (3, "quantityordered", "retyped", 2),
    ]
    assert_rows_equal(
        drift_df,
        [*expected, (3, "quantityordered", "moved", 0), (3, "ordernumber", "moved", 0)],
    )


def test_duplicate_files_require_same_multiset_of_records(spark):
    result_df = files.find_duplicate_files(
        create_csv_files(
            spark, "h\na\nb", "\ufeffh\r\n\r\nb\r\na\r\n", "h\na\na\nb", "H\na\nb", "h"
        )
    )
    assert_rows_equal(
        result_df,
        [(1, 1, False, 2), (2, 1, True, 2), (3, 3, False, 3), (4, 4, False, 2)],
    )


def test_amount_check_tolerates_exactly_one_cent_difference(spark):
    cases = [(23, 100.0, 2597.39), (2, 10.0, 20.01), (2, 10.0, 19.985)]
    cases += [(1, 2e21, 5.0), (1, 2e21, 2e21), (1, 1.0, math.inf)]
    raw_df = make_raw_df(
        spark,
        [
            raw_row(quantity=quantity, price=price, sales=sales)
            for quantity, price, sales in cases
        ],
    )
    expected = [
        (1, 1, 1, 2597.39, 2300.0, 297.39),
        (3, 1, 1, 19.985, 20.0, -0.02),
        (4, 1, 1, 5.0, 2e21, -2e21),
    ]
    assert_rows_equal(raw_quality.amount_mismatches(raw_df), expected)


def test_duplicate_key_report_compares_status_case_sensitively(spark):
    rows = [
        raw_row(1, None),
        raw_row(1, None, day=3, file=2),
        raw_row(1, None, status="SHIPPED", day=1),
    ]
    raw_df = make_raw_df(spark, [*rows, raw_row(1, 1), raw_row(None), raw_row(None)])
    assert_rows_equal(
        raw_quality.repeated_keys(raw_df),
        [(1, None, 3, 2, 2, timestamp_at_day(0), timestamp_at_day(3))],
    )


def test_dedup_by_date_drops_distinct_orders_and_keeps_stale_rows(spark):
    rows = [
        raw_row(1),
        raw_row(2),
        raw_row(3, dated="2023-02-01"),
        raw_row(3, dated="junk", day=1),
    ]
    expected = [(2023, 1, 2, 1, 1, 0), (2023, 2, 0, 1, 0, 1), (None, None, 1, 1, 0, 0)]
    assert_rows_equal(
        raw_quality.compare_dedup_rules(make_raw_df(spark, rows)), expected
    )


def test_calendar_fields_are_validated_only_for_parseable_dates(spark):
    dates = [
        "3/31/2023 23:59",
        "04/01/2023 0:00",
        "2024-03-01",
        "2023-02-29",
        " 2023-03-01",
        "",
        None,
    ]
    raw_df = make_raw_df(
        spark, [(*raw_row(dated=text, day=31)[:-3], 1, 3, 2023) for text in dates]
    )
    format_counts = [
        ("month_first", 2, 0, 1, 1, 1),
        ("iso", 1, 1, 0, 0, 1),
        ("unreadable", 2, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        raw_quality.calendar_faults(raw_df),
        [(FEBRUARY, *row) for row in (*format_counts, ("missing", 2, 0, 0, 0, 0))],
    )


def test_date_repair_parses_text_then_falls_back_to_unique_order_date(spark):
    rows = [
        (*raw_row(1, dated="01.02.23")[:-3], 1, 2, 2023),
        raw_row(1, dated="01.02.23"),
        raw_row(1),
    ]
    rows += [raw_row(2, dated=None), raw_row(2), raw_row(2, dated="2023-03-01")]
    expected = [
        (1, 1, "01.02.23", FEBRUARY, "text"),
        (2, 1, "01.02.23", date(2023, 1, 15), "order"),
    ]
    assert_rows_equal(
        raw_quality.date_repairs(make_raw_df(spark, rows)),
        [*expected, (4, 2, None, None, None)],
    )


def test_reconciliation_reports_first_applicable_finding_per_key(spark):
    expected_df = make_clean_df(
        spark, [clean_row(1, None), clean_row(2), clean_row(4), clean_row(5)]
    )
    stored_rows = [
        clean_row(1, None),
        *[clean_row(3), clean_row(4)] * 2,
        clean_row(5, status=None, reported=1.0),
    ]
    findings = [
        (2, 1, "not_loaded", 0, None),
        (3, 1, "not_in_raw", 2, None),
        (4, 1, "repeated", 2, None),
    ]
    result_df = clean_quality.reconcile(expected_df, make_clean_df(spark, stored_rows))
    assert_rows_equal(
        result_df, [*findings, (5, 1, "differs", 1, "status_pedido,vendas")]
    )


def test_merge_preview_moves_corrected_line_revenue_to_new_month(spark, tmp_path):
    make_clean_df(spark, [clean_row(1), clean_row(1), sale(2, 2e21)]).write.parquet(
        f"{tmp_path}/{CLEAN_TABLE}.parquet"
    )
    make_raw_df(spark, [raw_row(1, quantity=3, dated="2023-02-01")]).write.parquet(
        f"{tmp_path}/{RAW_TABLE}.parquet"
    )
    assert_rows_equal(
        merge_impact_preview(spark, str(tmp_path)),
        [(2023, 1, 3, 1, 2e21, 2e21), (2023, 2, 0, 2, 0.0, 60.0)],
    )


def test_merge_conflict_requires_multiple_rows_in_one_batch_matching_target(spark):
    changes = [(1, clean_row(1))] * 2 + [
        (1, clean_row(1, status=None)),
        (1, clean_row(2)),
        (2, clean_row(2)),
    ]
    changes += [(1, clean_row(3, None)), (1, clean_row(4))] * 2
    target_df = make_clean_df(
        spark, [clean_row(1), clean_row(1), clean_row(2), clean_row(3, None)]
    )
    assert_rows_equal(
        find_merge_conflicts(make_staged_df(spark, changes), target_df),
        [(1, 1, 1, 3, 2, 2)],
    )


def test_change_feed_reports_oversized_amount_before_update(spark):
    change_feed_df = build_change_feed(
        make_staged_df(spark, [(1, sale(1, 2.0))]),
        make_clean_df(spark, [sale(1, 2e21)]),
    )
    assert_rows_equal(
        change_feed_df.select("amount_before", "amount_after"), [(2e21, 2.0)]
    )


def test_line_number_gaps_are_counted_from_one(spark):
    lines_by_order = {1: [3, 3, 4, 6, 2**40], 2: [1, 2, 0, -5], 3: [None]}
    lines_df = make_clean_df(
        spark,
        [
            clean_row(order, line)
            for order, line_numbers in lines_by_order.items()
            for line in line_numbers
        ],
    )
    assert_rows_equal(
        clean_quality.missing_line_numbers(lines_df),
        [(1, 1, 2, 2), (1, 5, 5, 1), (1, 7, 2**40 - 1, 2**40 - 7)],
    )


def test_duplicate_orders_require_identical_sets_of_at_least_two_lines(spark):
    lines_by_order = {7: [1, None], 5: [None, 1, 1], 6: [1, None, 2], 8: [1], 9: [1, 1]}
    lines = [
        clean_row(order, line, status=str(order))
        for order, line_numbers in lines_by_order.items()
        for line in line_numbers
    ]
    assert_rows_equal(
        clean_quality.orders_keyed_twice(make_clean_df(spark, lines)),
        [(5, 5, 2, 2), (7, 5, 2, 2)],
    )


def test_price_is_outlier_at_six_deviations_from_median_but_not_five(spark):
    exponents = [-5, -1, 0, 0, 0, 1, 6]
    lines = [
        clean_row(order, price=2.0**exponent)
        for order, exponent in enumerate(exponents)
    ]
    lines += [
        clean_row(9, price=price, dated=FEBRUARY) for price in (1.0, 1.0, 500.0)
    ] + [clean_row(9, price=0.0)]
    assert_rows_equal(
        clean_quality.unusual_prices(make_clean_df(spark, lines)),
        [(6, 1, 2023, 1, 64.0, 6 * 0.6745)],
    )


def test_amount_factors_round_half_up_and_include_oversized_amounts(spark):
    lines = [
        sale(1, 2.0, reported=1.79),
        sale(1, 10.0, 2, reported=9.04),
        sale(2, 2e21, reported=3e21),
    ]
    lines += [sale(3, 0.01, reported=1e30), sale(4, -1.0)]
    expected = [
        (2023, 90, 2, 1, -1.17, 0.5),
        (2023, 150, 1, 1, 1e21, 0.25),
        (2023, None, 1, 1, 1e30, 0.25),
    ]
    assert_rows_equal(
        clean_quality.amount_factors(make_clean_df(spark, lines)), expected
    )
