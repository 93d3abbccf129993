"""Test column expressions on edge cases."""

from datetime import date, datetime

import pytest

from orderflow.functions import dates, money, status
from orderflow.functions.fingerprints import group_fingerprint, row_fingerprint
from orderflow.sources.literal import literal_df
from tests.comparing import to_tuples


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and builds a dict mapping each input to its result."""

    def apply(expression, inputs, schema="x string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return dict(
            zip(
                inputs,
                [
                    result
                    for (result,) in to_tuples(
                        literal_df(spark, rows, schema).select(expression)
                    )
                ],
            )
        )

    return apply


def test_parse_order_date_accepts_both_formats(evaluate):
    expected = {
        "1/5/2023 0:00": date(2023, 1, 5),
        "01/05/2023 09:07": date(2023, 1, 5),
        "2/29/2024 23:59": date(2024, 2, 29),
        "3/12/2023 2:30": date(2023, 3, 12),
        "2023-01-05": date(2023, 1, 5),
        "0001-01-01": date(1, 1, 1),
    }
    assert evaluate(dates.parse_order_date("x"), expected) == expected


def test_parse_order_date_returns_null_for_invalid_input(evaluate):
    invalid_dates = [
        None,
        "",
        "1/5/2023",
        "13/5/2023 0:00",
        "2/29/2023 0:00",
        "1/5/23 0:00",
        "1/5/2023 24:00",
        "1/5/2023 0:60",
    ]
    invalid_dates += [
        "1/5/2023 0:00:00",
        "1/5/2023 0:00 ",
        "2023-1-5",
        "2023-01-05\n",
        "2023-01-05 00:00",
    ]
    invalid_dates += ["0000-01-01", "2023"]
    assert set(evaluate(dates.parse_order_date("x"), invalid_dates).values()) == {None}


def test_log_timestamps_ignore_dst_gap(evaluate):
    expected = {
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-03-12 02:30:60": None,
        "2023-02-30 00:00:00": None,
    }
    assert evaluate(dates.parse_log_time("x"), expected) == expected
    interval = (datetime(2023, 3, 12, 1), datetime(2023, 3, 12, 4))
    assert evaluate(
        dates.seconds_between("a", "b"), [interval], "a timestamp_ntz, b timestamp_ntz"
    ) == {interval: 3 * 3600}


def test_line_amount_rounds_half_away_from_zero(evaluate):
    expected = {
        (1, 1.005): 1.01,
        (-1, 1.005): -1.01,
        (3, 2.675): 8.03,
        (0, 7.0): 0.0,
        (2_147_483_647, 1000.0): 2_147_483_647_000.0,
        (2, 1e30): 2e30,
        (None, 1.0): None,
        (1, None): None,
        (1, float("inf")): None,
        (1, float("nan")): None,
    }
    assert (
        evaluate(money.line_amount("q", "p"), expected, "q int, p double") == expected
    )


def test_money_total_avoids_floating_point_precision_loss(spark):
    amounts_df = literal_df(
        spark, [(1e17,), (0.01,), (-1e17,), (None,), (float("nan"),)], "x double"
    )
    assert amounts_df.agg(money.money_total("x")).first()[0] == 0.01


def test_translate_status_is_case_insensitive_and_does_not_trim(evaluate):
    unchanged = {text: text for text in ("Shipped ", "ação", "", None)}
    expected = {"shipped": "ENVIADO", "On Hold": "EM ESPERA", **unchanged}
    assert evaluate(status.translate_status("x"), expected) == expected
    assert evaluate(
        status.translate_status("x", upper_unknown=True), ["ação", None]
    ) == {"ação": "AÇÃO", None: None}


def test_nearest_status_measures_edit_distance_in_code_points(evaluate):
    expected = {
        " shiped ": "SHIPPED",
        "Resloved": "RESOLVED",
        "shipped📦📦": "SHIPPED",
        "shipped📦📦📦": None,
        None: None,
    }
    assert evaluate(status.nearest_status("x"), expected) == expected


def test_row_fingerprint_distinguishes_null_position_but_not_signed_zero(spark):
    pairs_df = literal_df(
        spark, [(1.0, None), (None, 1.0), (0.0, 0.0), (-0.0, 0.0)], "a double, b double"
    )
    null_in_b, null_in_a, zero, negative_zero = to_tuples(
        pairs_df.select(row_fingerprint("a", "b"))
    )
    assert null_in_b != null_in_a
    assert zero == negative_zero


def test_group_fingerprint_ignores_row_order_but_counts_duplicates(spark):
    rows = [(word, letter) for word in ("aab", "aba", "abb") for letter in word]
    fingerprints = dict(
        to_tuples(
            literal_df(spark, rows, "g string, x string")
            .groupBy("g")
            .agg(group_fingerprint("x"))
        )
    )
    assert fingerprints["aab"] == fingerprints["aba"] != fingerprints["abb"]


def test_infer_order_date_requires_matching_year_and_month(evaluate):
    expected = {
        ("15/1/2023 0:00", 2023, 1): date(2023, 1, 15),
        ("05.03.23", 2023, 3): date(2023, 3, 5),
        ("5/3/2023", 2023, 5): date(2023, 5, 3),
        ("5/3/2023", 2023, 4): None,
        ("5/3/2023", 2024, 5): None,
        ("2/30/2023", 2023, 2): None,
        ("n/a", 2023, 1): None,
    }
    assert (
        evaluate(
            dates.infer_order_date("x", "y", "m"), expected, "x string, y int, m int"
        )
        == expected
    )
