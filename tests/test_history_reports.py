"""Test the order line lifecycle and job run reports against hand-computed results."""

from datetime import date, datetime

from orderflow.reports import lifecycle, runs
from orderflow.sources.literal import literal_df
from tests.comparing import assert_rows_equal
from tests.rows import (
    AUDIT_SCHEMA,
    RUN_LOG_SCHEMA,
    timestamp_at_day,
    raw_row,
    make_raw_df,
)

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


def timestamp_at_second(second):
    return datetime(2023, 1, 1, 0, 0, second)


def test_line_history_skips_consecutive_duplicates_but_versions_reverted_values(spark):
    rows = [
        raw_row(day=5, quantity=3),
        raw_row(day=5),
        raw_row(day=0),
        raw_row(day=2, status="SHIPPED"),
    ]
    versions_df = lifecycle.line_history(make_raw_df(spark, [*rows, raw_row(1, None)]))
    expected = [
        (1, 2, timestamp_at_day(0), timestamp_at_day(5)),
        (2, 3, timestamp_at_day(5), timestamp_at_day(5)),
        (3, 2, timestamp_at_day(5), None),
    ]
    assert_rows_equal(
        versions_df.select("version_no", "quantityordered", "valid_from", "valid_to"),
        expected,
    )


def test_delivery_effects_use_arrival_time_not_load_order(spark):
    later_rows = [
        raw_row(day=1, file=2),
        raw_row(day=1, file=2, price=None),
        raw_row(None, day=1, file=2),
    ]
    raw_df = make_raw_df(spark, [*later_rows, raw_row(), raw_row()])
    assert_rows_equal(
        lifecycle.delivery_effects(raw_df), [(1, 2, 1, 0, 1, 0), (2, 3, 0, 1, 1, 1)]
    )


def test_status_duration_spans_first_row_to_next_transition(spark):
    rows = [
        raw_row(status="On Hold"),
        raw_row(status="on hold", day=1),
        raw_row(status=None, day=2),
        raw_row(day=3),
    ]
    raw_df = make_raw_df(spark, [*rows, raw_row(1, 2, status="On Hold"), raw_row(1, 2)])
    assert_rows_equal(
        lifecycle.status_moves(raw_df), [("ON HOLD", "SHIPPED", 2, 1, 36.0, 72.0)]
    )


def test_backlog_carries_forward_over_days_without_events(spark):
    rows = [
        raw_row(status="Disputed"),
        raw_row(status="on hold", quantity=5),
        raw_row(status=None, day=3),
    ]
    backlog_df = lifecycle.daily_backlog(
        make_raw_df(spark, [*rows, raw_row(2, status="On Hold", quantity=None, day=2)])
    )
    daily_totals = [(1, 5), (1, 5), (2, 5), (1, 0)]
    expected = [
        (date(2023, 1, day), "ON HOLD", *totals)
        for day, totals in enumerate(daily_totals, 1)
    ]
    assert_rows_equal(backlog_df.where("open_lines <> 0 OR open_units <> 0"), expected)
    assert backlog_df.count() == 12


def test_month_closes_at_midnight_and_is_restated_by_late_arriving_rows(spark):
    on_time_rows = [raw_row(order, day=30.999) for order in (1, 2, 3)]
    late_rows = [
        raw_row(1, quantity=3, day=31),
        raw_row(2, dated="2023-02-01", day=31),
        raw_row(4, quantity=1, day=31),
    ]
    raw_df = make_raw_df(
        spark,
        [
            *on_time_rows,
            *late_rows,
            raw_row(5, price=1e21, dated="2023-03-01", day=200),
        ],
    )
    expected = [
        (JANUARY, 60.0, 60.0, 1, 1, 1),
        (FEBRUARY, 20.0, 20.0, 0, 0, 0),
        (MARCH, 0.0, 2e21, 1, 0, 0),
    ]
    assert_rows_equal(lifecycle.restatements(raw_df), expected)


def test_arrival_lags_at_bucket_boundaries(spark):
    rows = [
        raw_row(lag, dated=str(timestamp_at_day(-lag).date()))
        for lag in (-1, 0, 1, 2, 7, 8, 30, 31)
    ]
    raw_df = make_raw_df(
        spark,
        [*rows, raw_row(0, day=40), raw_row(50, dated=None), raw_row(51, dated="")],
    )
    bucket_counts = {"future": 1, "0-1": 2, "2-7": 2, "8-30": 2, "31+": 1, "unknown": 2}
    assert_rows_equal(
        lifecycle.arrival_lags(raw_df),
        [
            (JANUARY, bucket, count, count / 10)
            for bucket, count in bucket_counts.items()
        ],
    )


def test_continuation_lines_attach_to_previous_log_entry(spark):
    invalid_date_line = "[2023-02-30 00:00:00] [INFO] x"
    lines = [
        "orphan",
        f"[{timestamp_at_second(1)}] \x1b[31m[ERROR]\x1b[0m  failed ",
        "trace",
        None,
        "",
        invalid_date_line,
    ]
    log_rows = [
        (1, line_no, text)
        for line_no, text in enumerate(
            [*lines, f"[{timestamp_at_second(2)}] [INFO] done"], 1
        )
    ] * 2
    expected = [
        (
            1,
            2,
            timestamp_at_second(1),
            "ERROR",
            " failed ",
            f"trace\n\n{invalid_date_line}",
        ),
        (1, 7, timestamp_at_second(2), "INFO", "done", None),
    ]
    assert_rows_equal(
        runs.parse_log_entries(literal_df(spark, log_rows, RUN_LOG_SCHEMA)), expected
    )


def test_recurring_problems_group_messages_ignoring_numbers_and_case(spark):
    entries = [
        (1, "ERROR", "Ação 1.50"),
        (1, "ERROR", "AÇÃO 22.7"),
        (2, "WARNING", "ação 3.0"),
        (2, "INFO", "ação"),
    ]
    log_rows = [
        (run_id, line_no, f"[{timestamp_at_second(line_no)}] [{level}] {text}")
        for line_no, (run_id, level, text) in enumerate(entries)
    ]
    expected = [
        ("ERROR", "ação #.#", 2, 1, timestamp_at_second(0), timestamp_at_second(1)),
        ("WARNING", "ação #.#", 1, 1, timestamp_at_second(2), timestamp_at_second(2)),
    ]
    assert_rows_equal(
        runs.find_recurring_problems(literal_df(spark, log_rows * 2, RUN_LOG_SCHEMA)),
        expected,
    )


def test_rejection_sorts_before_success_with_same_timestamp(spark):
    rejected = "schema alterado"
    applied = "dados atualizados"
    events = [
        (1, applied),
        (1, rejected),
        (2, rejected),
        (2, rejected),
        (3, rejected),
        (9, applied),
        (10, rejected),
    ]
    audit_df = literal_df(
        spark,
        [
            (str(timestamp_at_second(second)), "", message, "job")
            for second, message in events
        ],
        AUDIT_SCHEMA,
    )
    expected = [
        ("job", timestamp_at_second(1), 1, timestamp_at_second(1), 0),
        ("job", timestamp_at_second(2), 2, timestamp_at_second(9), 7),
        ("job", timestamp_at_second(10), 1, None, None),
    ]
    assert_rows_equal(runs.find_blocked_periods(audit_df), expected)
