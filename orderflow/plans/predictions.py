"""Plans for predictive models built on order history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderflow.models.anomalies import rank_anomalous_orders
from orderflow.models.cancellation import score_cancellations
from orderflow.models.demand import forecast_units
from orderflow.models.segments import segment_orders
from orderflow.models.status_chain import compute_outcome_probabilities
from orderflow.sources.dataset import Dataset


def status_outcome_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each final status given an order line's current status."""
    return compute_outcome_probabilities(Dataset(spark, data_dir).raw())


def order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to one of four segments by purchasing pattern."""
    return segment_orders(Dataset(spark, data_dir).clean())


def cancellation_risk(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 1, 1)
) -> DataFrame:
    """Train on orders before ``train_before`` and predict the cancellation probability of each later order."""
    return score_cancellations(Dataset(spark, data_dir).clean(), train_before)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_from: date = date(2021, 1, 1),
    forecast_from: date = date(2023, 10, 1),
    forecast_to: date = date(2023, 12, 31),
) -> DataFrame:
    """Forecast daily units from prior history, for one quarter by default, and return forecasts with actuals."""
    return forecast_units(
        Dataset(spark, data_dir).clean(), history_from, forecast_from, forecast_to
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders from most to least anomalous and report each order's most anomalous feature."""
    return rank_anomalous_orders(Dataset(spark, data_dir).raw())
