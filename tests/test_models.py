"""Test the models against brute-force implementations and on held-out data."""

import random
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from orderflow.models.anomalies import rank_anomalous_orders
from orderflow.models.cancellation import score_cancellations
from orderflow.models.demand import forecast_units
from orderflow.models.run_time import flag_slow_runs
from orderflow.models.segments import segment_orders
from orderflow.models.status_chain import compute_outcome_probabilities
from orderflow.plans import predictions
from orderflow.plans.common_sql import KNOWN_STATUSES
from orderflow.sources.dataset import Dataset
from orderflow.sources.literal import literal_df
from tests.comparing import assert_rows_equal, run_sql, to_tuples
from tests.rows import clean_row, make_clean_df, raw_row, make_raw_df

NEW_YEAR = date(2023, 1, 1)
FORECAST_DATES = (date(2021, 1, 1), date(2023, 10, 1), date(2023, 12, 31))


def test_same_size_runs_are_compared_to_their_geometric_mean(spark):
    runs = [
        (1, "Gold", 7, 1.0),
        (2, "Gold", 7, 100.0),
        (3, "Bronze", 5, 2.0),
        (4, None, 5, 2.0),
        (5, "Gold", 0, 2.0),
    ]
    flagged_df = flag_slow_runs(
        literal_df(
            spark, runs, "run_id int, layer string, record_count bigint, seconds double"
        )
    )
    expected = [(1, 10.0, False), (2, 10.0, True), (3, 2.0, False)]
    assert_rows_equal(
        flagged_df.select("run_id", "expected_seconds", "is_slow"), expected
    )


def test_outcome_probabilities_match_fixed_point_iteration(spark, odd_data):
    status_history_sql = f"""
        SELECT list(upper(status) ORDER BY arrived_at, ingest_id) FROM raw_order_lines
        WHERE upper(status) IN ({KNOWN_STATUSES}) AND ordernumber NOTNULL AND orderlinenumber NOTNULL
        GROUP BY ordernumber, orderlinenumber"""
    transitions = [
        transition
        for (history,) in to_tuples(run_sql(status_history_sql, odd_data))
        for transition in zip(history, [*history[1:], None])
    ]
    successors = {
        status: [dst for src, dst in transitions if src == status != dst]
        for status, _ in transitions
    }
    probabilities = {(start, end): 0.0 for start in successors for end in successors}
    for _ in range(600):
        probabilities = {
            (start, end): fmean(
                probabilities[successor, end] if successor else start == end
                for successor in successors[start]
            )
            for start, end in probabilities
        }
    expected = [(*pair, probability) for pair, probability in probabilities.items()]
    assert_rows_equal(predictions.status_outcome_chances(spark, odd_data), expected)


def test_unreachable_outcome_has_zero_probability(spark):
    raw_df = make_raw_df(
        spark,
        [
            raw_row(status="On Hold"),
            raw_row(status="Backorder"),
            raw_row(status="shipped"),
        ],
    )
    probabilities = {
        (start, end): probability
        for start, end, probability in to_tuples(compute_outcome_probabilities(raw_df))
    }
    assert (
        probabilities
        == {(start, end): float(end == "SHIPPED") for start, end in probabilities}
        and len(probabilities) == 4
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


@pytest.mark.parametrize("dataset", ["small_data", "medium_data", "odd_data"])
def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, request, dataset):
    orders = np.array(
        to_tuples(predictions.order_segments(spark, request.getfixturevalue(dataset)))
    )
    log_features = np.log(orders[:, 1:4])
    segments = orders[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(100):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    distances = squared_distances(points, compute_centroids(points, segments))
    assert set(segments) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert distances[np.arange(len(points)), segments].sum() <= 1.15 * min(costs)


def test_identical_orders_share_segment_and_unpriced_lines_are_excluded(spark):
    lines = [
        clean_row(1),
        clean_row(2),
        clean_row(2, price=float("nan")),
        clean_row(3, quantity=0),
    ]
    assert_rows_equal(
        segment_orders(make_clean_df(spark, lines)),
        [(1, 1, 2.0, 10.0, 0), (2, 1, 2.0, 10.0, 0)],
    )


def test_cancellation_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, medium_data
):
    _, cancelled, risk = map(
        np.array, zip(*to_tuples(predictions.cancellation_risk(spark, medium_data)))
    )
    roc_auc = (np.sign(risk[cancelled][:, None] - risk[~cancelled]).mean() + 1) / 2
    assert roc_auc >= 0.62
    assert abs(risk.mean() - cancelled.mean()) <= 0.05


def test_cancellation_risk_has_no_label_leakage(spark, small_data):
    clean_df = Dataset(spark, small_data).clean()
    scored_df = score_cancellations(clean_df, NEW_YEAR)
    is_scored = col("numero_pedido").isin(
        [order for order, _, _ in to_tuples(scored_df)]
    )
    relabeled_df = clean_df.withColumn(
        "status_pedido", when(is_scored, "CANCELADO").otherwise(col("status_pedido"))
    )
    assert_rows_equal(
        score_cancellations(relabeled_df, NEW_YEAR).drop("cancelled"),
        scored_df.drop("cancelled"),
    )


def test_cancellation_risk_defaults_to_half_without_training_data(spark):
    lines = [
        clean_row(1, 1, status="CANCELADO"),
        clean_row(1, 2),
        clean_row(2, status="CANCELADO"),
    ]
    lines += [clean_row(3, dated=None)]
    assert_rows_equal(
        score_cancellations(make_clean_df(spark, lines), NEW_YEAR),
        [(1, False, 0.5), (2, True, 0.5)],
    )


@pytest.mark.parametrize("dataset", ["small_data", "medium_data"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    daily_units_sql = """
        SELECT data_pedido, sum(quantidade_pedida)::BIGINT
        FROM stored_order_lines WHERE quantidade_pedida > 0 GROUP BY 1"""
    units_by_day = dict(to_tuples(run_sql(daily_units_sql, data_dir)))
    days, actual, forecast = map(
        np.array, zip(*to_tuples(predictions.demand_forecast(spark, data_dir)))
    )
    baseline = np.array(
        [units_by_day.get(day - timedelta(days=364), 0) for day in days]
    )
    assert len(set(days)) == 92
    assert list(actual) == [units_by_day.get(day, 0) for day in days]
    assert ((forecast - actual) ** 2).mean() < ((baseline - actual) ** 2).mean()


def test_forecast_has_no_lookahead_bias(spark, small_data):
    clean_df = Dataset(spark, small_data).clean()
    history_df = clean_df.where(col("data_pedido") < FORECAST_DATES[1])
    assert_rows_equal(
        *[
            forecast_units(df, *FORECAST_DATES).drop("actual_units")
            for df in (clean_df, history_df)
        ]
    )


@pytest.mark.parametrize("days", [[], [date(2023, 9, 30)], [date(2021, 1, 1)]])
def test_forecast_is_bounded_with_sparse_history(spark, days):
    forecast = to_tuples(
        forecast_units(
            make_clean_df(spark, [clean_row(dated=day, quantity=10) for day in days]),
            *FORECAST_DATES,
        )
    )
    assert len(forecast) == 92
    assert all(0 <= units <= 10 for _, _, units in forecast)


def test_injected_anomalies_rank_first_with_expected_reasons(spark, cut_small_tables):
    rng = random.Random(0)

    def make_line(order, line_no, quantity_factor=1, price_factor=1, sales_factor=1):
        quantity = rng.randint(5, 15) * quantity_factor
        price = rng.uniform(40, 60) * price_factor
        return raw_row(
            order,
            line_no,
            quantity=quantity,
            price=price,
            sales=quantity * price * sales_factor,
        )

    rows = [
        make_line(order, line_no)
        for order in range(1000)
        for line_no in range(rng.randint(1, 4))
    ]
    rows += [
        make_line(-1, 1, quantity_factor=100),
        make_line(-2, 1, price_factor=100),
        make_line(-3, 1, sales_factor=20),
    ]
    rows += [raw_row(-4, quantity=None, price=float("nan"), sales=None), raw_row(None)]
    ranked = sorted(
        rank_anomalous_orders(make_raw_df(spark, rows)).collect(),
        key=lambda order: order.sort_rank,
    )
    reasons = {order.ordernumber: order.main_reason for order in ranked[:4]}
    assert reasons == {
        -1: "quantity",
        -2: "price",
        -3: "amount_gap",
        -4: "invalid_figures",
    }
    assert [order.sort_rank for order in ranked] == list(range(1, 1005))
    assert all(
        first.score >= second.score >= 0 for first, second in zip(ranked, ranked[1:])
    )
