"""Forecast daily demand from trend, weekday and month."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, datediff, dayofweek, expr, lit

from orderflow.models.features import with_feature_vector
from orderflow.sources.scratch import materialize


def forecast_units(
    lines: DataFrame, history_from: date, forecast_from: date, forecast_to: date
) -> DataFrame:
    """Return forecast and actual units ordered for each day from ``forecast_from`` to ``forecast_to``.

    The model is a Poisson regression with multiplicative trend and seasonality. It is trained only on the days from
    ``history_from`` (inclusive) to ``forecast_from`` (exclusive).
    """
    day = col("order_day")
    demand_df = lines.selectExpr(
        "data_pedido AS order_day", "quantidade_pedida AS units"
    )
    demand_df = demand_df.where(
        day.between(history_from, forecast_to) & (col("units") > 0)
    )
    calendar = lines.sparkSession.range(
        (forecast_to - history_from).days + 1, numPartitions=1
    ).select(
        date_add(lit(history_from), col("id").cast("int")).alias("order_day"),
        lit(0).alias("units"),
    )
    features = [
        datediff(day, lit(forecast_from)) / 365.25,
        *[dayofweek(day) == weekday for weekday in range(1, 8)],
        *[F.month(day) == month for month in range(1, 13)],
    ]
    daily_totals = (
        demand_df.unionByName(calendar)
        .groupBy(day)
        .agg(F.sum("units").alias("actual_units"))
    )
    features_df = materialize(with_feature_vector(daily_totals, features))
    train_df = features_df.where(day < forecast_from)
    future_df = features_df.where(day >= forecast_from)
    mean_units, days_with_orders = train_df.agg(
        avg("actual_units"), expr("count_if(actual_units > 0)")
    ).first()
    if not days_with_orders:
        return future_df.select(day, "actual_units", lit(0.0).alias("forecast_units"))
    # With fewer days of orders, a stronger L2 penalty shrinks the forecast towards the historical mean.
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=1 / days_with_orders, maxIter=100, tol=1e-4
    )
    model = regression.fit(
        train_df.withColumn("label", col("actual_units") / mean_units)
    )
    forecast = F.round(col("prediction") * mean_units, 3)
    return model.transform(future_df).select(
        day, "actual_units", forecast.alias("forecast_units")
    )
