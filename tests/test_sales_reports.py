"""Test sales reports against hand-computed results."""

from datetime import date

from orderflow.operators.marts import SALES_BY_YEAR
from orderflow.reports import orders, revenue
from tests.comparing import assert_rows_equal, to_tuples
from tests.rows import make_clean_df, sale

JANUARY, FEBRUARY, APRIL = (date(2023, month, 1) for month in (1, 2, 4))


def test_top_orders_are_ranked_by_line_totals_within_each_month(spark):
    lines = [
        sale(3, 4.0),
        sale(3, 6.0, None),
        sale(2, 10.0),
        sale(1, 9.99),
        sale(1, 50.0, 2, dated=FEBRUARY),
    ]
    lines += [
        sale(4, None, dated=FEBRUARY),
        sale(5, -1.0, dated=FEBRUARY),
        sale(6, None, dated=None),
    ]
    expected = [(2023, 1, 1, 2, 10.0, 1, 1), (2023, 1, 2, 3, 10.0, 2, 1)]
    expected += [
        (2023, 2, 1, 1, 50.0, 1, 1),
        (2023, 2, 2, 5, -1.0, 1, 1),
        (None, None, 1, 6, None, 1, 1),
    ]
    assert_rows_equal(orders.top_orders(make_clean_df(spark, lines), count=2), expected)


def test_main_order_status_is_most_frequent_with_ties_broken_by_code_point(spark):
    lines = [sale(1, 0.1, None, status=None, dated=None)] * 2 + [
        sale(1, 0.1, status="a", dated=APRIL)
    ]
    lines += [
        sale(1, None, 2, status="B", dated=JANUARY),
        sale(2, None, status=None, dated=None),
    ]
    expected = [
        (1, 2, 0.3, 4, JANUARY, APRIL, 2, "B"),
        (2, 1, None, 1, None, None, 0, None),
    ]
    assert_rows_equal(orders.totals(make_clean_df(spark, lines)), expected)


def test_percentiles_are_interpolated_between_order_values(spark):
    lines = [
        sale(1, -10.0),
        sale(2, 0.0),
        sale(3, 5.0),
        sale(3, 5.0, 2),
        sale(4, 110.0),
        sale(5, None),
    ]
    assert_rows_equal(
        orders.value_percentiles(make_clean_df(spark, lines)),
        [(2023, 1, 4, 27.5, -2.5, 5.0, 80.0, 107.0)],
    )


def test_order_starting_at_exactly_80_or_95_percent_gets_next_abc_class(spark):
    lines = [
        sale(order, amount)
        for order, amount in enumerate([0.05, 0.4, 0.4, 0.15, 0.0, -3.0])
    ]
    expected = [
        (1, 0.4, 1, 0.4, "A"),
        (2, 0.4, 2, 0.8, "A"),
        (3, 0.15, 3, 0.95, "B"),
        (0, 0.05, 4, 1.0, "C"),
    ]
    assert_rows_equal(orders.abc_classes(make_clean_df(spark, lines)), expected)


def test_rollup_counts_distinct_orders_and_separates_null_groups_from_totals(spark):
    lines = [sale(1, 1.0, status=None), sale(1, 2.0, 2, status=None, dated=FEBRUARY)]
    lines += [sale(2, 4.0, status=None, dated=None)]
    levels = [
        ("month", 2023, 1, 1, 1.0, 1, 1),
        ("month", 2023, 1, 2, 2.0, 1, 1),
        ("quarter", 2023, 1, None, 3.0, 2, 1),
    ]
    levels += [
        ("year", 2023, None, None, 3.0, 2, 1),
        ("all", None, None, None, 7.0, 3, 2),
    ]
    levels += [
        (level, None, None, None, 4.0, 1, 1) for level in ("month", "quarter", "year")
    ]
    expected = [
        (level, by_status, *period, None, amount, row_count, row_count, order_count)
        for level, *period, amount, row_count, order_count in levels
        for by_status in (False, True)
    ]
    assert_rows_equal(revenue.rollup(make_clean_df(spark, lines)), expected)


def test_net_revenue_excludes_only_exact_cancelled_status(spark):
    lines = [sale(1, 1.0), sale(1, 2.0, 2, status="CANCELADO")]
    lines += [sale(2, 4.0, status="cancelado"), sale(2, 8.0, status=None)]
    expected = (2023, 1, 1.0, 2.0, 0.0, 0.0, 0.0, 0.0, 12.0, 13.0, 0.5)
    assert to_tuples(revenue.status_mix(make_clean_df(spark, lines))) == [expected]


def test_growth_is_null_when_comparison_month_is_missing_or_empty(spark):
    may = date(2023, 5, 1)
    next_february = date(2024, 2, 1)
    amounts = {
        JANUARY: 10.0,
        FEBRUARY: 15.0,
        APRIL: None,
        may: 5.0,
        next_february: 3.0,
        None: 99.0,
    }
    expected = [
        (JANUARY, 10.0, 10.0, None, None),
        (FEBRUARY, 15.0, 25.0, 0.5, None),
        (APRIL, 0.0, 25.0, None, None),
    ]
    expected += [(may, 5.0, 30.0, None, None), (next_february, 3.0, 3.0, None, -0.8)]
    lines_df = make_clean_df(
        spark, [sale(1, amount, dated=day) for day, amount in amounts.items()]
    )
    assert_rows_equal(revenue.growth_by_month(lines_df), expected)


def test_trailing_windows_span_year_boundary_and_count_distinct_orders(spark):
    lines = [
        sale(1, 1.0, dated=date(2023, 12, 31)),
        *[sale(order, 2.0, 2, dated=date(2024, 1, 2)) for order in (1, 2)],
    ]
    trend = {
        day: metrics
        for day, *metrics in to_tuples(revenue.daily_trend(make_clean_df(spark, lines)))
    }
    expected = {
        2: [4, 5, 5, 2, 2],
        6: [0, 5, 5, 0, 2],
        7: [0, 4, 5, 0, 2],
        27: [0, 0, 5, 0, 2],
        28: [0, 0, 4, 0, 2],
    }
    assert {day: trend[date(2024, 1, day)] for day in expected} == expected
    assert len(trend) == 365 + 366 and trend[date(2024, 1, 30)] == [0] * 5


def test_all_reports_include_amounts_over_21_digits(spark):
    lines_df = make_clean_df(
        spark,
        [sale(1, 5.25), sale(2, 2e21), sale(3, 8e21), sale(4, 3e22, dated=FEBRUARY)],
    )
    assert SALES_BY_YEAR.build(lines_df).first().vendas_total == 4e22
    assert_rows_equal(
        orders.top_orders(lines_df, count=1).select("numero_pedido", "vendas_total"),
        [(3, 8e21), (4, 3e22)],
    )
    assert_rows_equal(
        orders.totals(lines_df).select("vendas_total"), zip([5.25, 2e21, 8e21, 3e22])
    )
    assert orders.value_percentiles(lines_df).first().mean_value == 1e22
    classes_df = orders.abc_classes(lines_df).select(
        "numero_pedido", "cumulative_share"
    )
    assert_rows_equal(classes_df, [(4, 0.75), (3, 0.95), (2, 1.0), (1, 1.0)])
    assert (
        revenue.rollup(lines_df).where("period_level = 'all'").first().vendas_total
        == 4e22
    )
    assert_rows_equal(
        revenue.status_mix(lines_df).select("net_revenue"), zip([1e22, 3e22])
    )
    assert_rows_equal(
        revenue.growth_by_month(lines_df).select("year_to_date", "month_growth"),
        [(1e22, None), (4e22, 2.0)],
    )
    assert (
        revenue.daily_trend(lines_df)
        .where("order_day = '2023-02-01'")
        .first()
        .revenue_28d
        == 4e22
    )
