"""Detect anomalous orders and rank them for manual review."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    covar_pop,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from orderflow.columns import RAW_KEY
from orderflow.functions.basic import is_positive
from orderflow.operators.cleaning import drop_null_orders
from orderflow.operators.ordered import OrderedGroups
from orderflow.sources.scratch import materialize

FEATURE_COLUMNS = (
    "line_count",
    "quantity",
    "price",
    "price_spread",
    "amount_gap",
    "corrections",
    "invalid_figures",
)
# Winsorize features at these quantiles when estimating the baseline, so outliers cannot inflate its variance.
_WINSOR_QUANTILES = (0.01, 0.99)
# Minimum standard deviation per feature, so a near-constant feature cannot dominate the score.
_MIN_SPREAD = 0.1


def build_order_features(raw: DataFrame) -> DataFrame:
    """Return one row per order with its ``FEATURE_COLUMNS``: log sizes, log ratios and fractions of its lines.

    Each line has equal weight regardless of duplicates. A feature is null if it has no valid input values.
    """
    numeric_cols = ("quantityordered", "priceeach", "sales")
    log_quantity, log_price, log_sales = (
        when(is_positive(name), log(name)) for name in numeric_cols
    )
    line_stats = (
        drop_null_orders(raw)
        .groupBy(*RAW_KEY)
        .agg(
            F.max(log_quantity).alias("quantity"),
            F.max(log_price).alias("high_price"),
            F.min(log_price).alias("low_price"),
            F.max(F.abs(log_sales - log_quantity - log_price)).alias("gap"),
            expr(
                "min(quantityordered) < max(quantityordered) OR min(priceeach) < max(priceeach) AS corrected"
            ),
            bool_or(isnull(log_quantity + log_price + log_sales)).alias("invalid"),
        )
    )
    return line_stats.groupBy("ordernumber").agg(
        expr("ln(count(*)) AS line_count"),
        expr("avg(quantity) AS quantity"),
        expr("avg(high_price) AS price"),
        expr("max(high_price) - min(low_price) AS price_spread"),
        expr("max(gap) AS amount_gap"),
        expr("count_if(corrected) / count(*) AS corrections"),
        expr("count_if(invalid) / count(*) AS invalid_figures"),
    )


def rank_anomalous_orders(raw: DataFrame) -> DataFrame:
    """Return each order's anomaly ``score``, ``sort_rank`` (most anomalous first) and ``main_reason``.

    The score is a robust Mahalanobis distance, so it also detects rare combinations of typical values,
    such as bulk quantities at luxury prices. The main reason is the feature with the largest absolute z-score.
    """
    orders = materialize(build_order_features(raw))
    means, covariance = _estimate_mean_and_covariance(orders)
    centred_df = orders.withColumns(
        {
            name: zeroifnull(col(name) - float(mean))
            for name, mean in zip(FEATURE_COLUMNS, means)
        }
    )
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))
    distance = sqrt(sum(F.pow(_project_onto(axis), 2) for axis in whitening_matrix))
    top_feature = greatest(
        *[
            struct(
                (F.abs(name) / float(std)).alias("deviations"), lit(name).alias("trait")
            )
            for name, std in zip(FEATURE_COLUMNS, np.sqrt(covariance.diagonal()))
        ]
    )
    scored_df = centred_df.select(
        "ordernumber",
        F.round(distance, 6).alias("score"),
        top_feature["trait"].alias("main_reason"),
    )
    by_score_desc = OrderedGroups.of(
        scored_df.withColumn("negated", -col("score")), [], ["negated", "ordernumber"]
    )
    ranked_df = by_score_desc.running_totals(sort_rank=lit(1)).rows()
    return ranked_df.select("ordernumber", "score", "sort_rank", "main_reason")


def _project_onto(axis: np.ndarray) -> Column:
    return sum(
        col(name) * float(weight)
        for name, weight in zip(FEATURE_COLUMNS, axis)
        if weight
    )


def _estimate_mean_and_covariance(orders: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and covariance of the winsorized features, imputing nulls with the median."""
    low, high = _WINSOR_QUANTILES
    quantiles = [
        values or [0.0] * 3
        for values in orders.approxQuantile(
            list(FEATURE_COLUMNS), [low, 0.5, high], 0.001
        )
    ]
    winsorized_df = orders.withColumns(
        {
            name: greatest(
                least(coalesce(name, lit(median)), lit(upper_bound)), lit(lower_bound)
            )
            for name, (lower_bound, median, upper_bound) in zip(
                FEATURE_COLUMNS, quantiles
            )
        }
    )
    pairs = combinations_with_replacement(FEATURE_COLUMNS, 2)
    means, covariances = winsorized_df.agg(
        array(*[zeroifnull(avg(name)) for name in FEATURE_COLUMNS]),
        array(*[zeroifnull(covar_pop(*pair)) for pair in pairs]),
    ).first()
    upper = np.zeros((len(FEATURE_COLUMNS), len(FEATURE_COLUMNS)))
    upper[np.triu_indices(len(FEATURE_COLUMNS))] = covariances
    return np.array(means), upper + np.triu(upper, 1).T + _MIN_SPREAD**2 * np.eye(
        len(FEATURE_COLUMNS)
    )
