"""Predict order cancellation probability from historical orders."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    month,
)

from orderflow.functions.status import TRANSLATIONS
from orderflow.models.features import (
    filter_priced_lines,
    standardize_features,
    with_feature_vector,
)
from orderflow.sources.scratch import materialize

# Divided by the training set size, so regularization is strong for small datasets and weak for large ones.
_L2_PENALTY = 10.0
# Clip standardized features to this many standard deviations, so a mistyped price cannot dominate.
_CLIP_LIMIT = 3.0


def score_cancellations(lines: DataFrame, train_before: date) -> DataFrame:
    """Fit a logistic regression on orders dated before ``train_before`` and predict ``risk`` for the rest.

    An order is labelled ``cancelled`` if more than half its lines are. Status is used only for the label.
    """
    orders = materialize(
        filter_priced_lines(lines.where("data_pedido IS NOT NULL"))
        .groupBy("numero_pedido")
        .agg(
            (
                2 * count_if(col("status_pedido") == TRANSLATIONS["CANCELLED"])
                > count("*")
            ).alias("cancelled"),
            F.min("data_pedido").alias("order_date"),
            log(count("*")).alias("size"),
            avg(log("quantidade_pedida")).alias("quantity"),
            avg(log("preco_unitario")).alias("price"),
            expr("count_if(vendas > vendas_calculado + 0.01) / count(*) AS surcharged"),
            expr("count_if(vendas < vendas_calculado - 0.01) / count(*) AS discounted"),
        )
    )
    is_train = col("order_date") < train_before
    train_df = orders.where(is_train).withColumn("label", expr("double(cancelled)"))
    inference_df = orders.where(~is_train)
    order_count, cancelled_count = train_df.agg(
        count("*"), count_if("cancelled")
    ).first()
    if cancelled_count in (0, order_count):
        # With fewer than two classes, fall back to the Laplace-smoothed base rate (0.5 for an empty training set).
        base_rate = (cancelled_count + 1) / (order_count + 2)
        return inference_df.select(
            "numero_pedido", "cancelled", lit(base_rate).alias("risk")
        )
    features = _build_features(train_df)
    model = LogisticRegression(regParam=_L2_PENALTY / order_count, tol=1e-5).fit(
        with_feature_vector(train_df, features)
    )
    scores = model.transform(with_feature_vector(inference_df, features))
    return scores.select(
        "numero_pedido",
        "cancelled",
        F.round(vector_to_array(scores.probability)[1], 6).alias("risk"),
    )


def _build_features(train_df: DataFrame) -> list[Column]:
    """Build linear, seasonal and quadratic features; the last capture risk in both very small and very large orders."""
    scaled = standardize_features(
        train_df, [col(name) for name in ("size", "quantity", "price")]
    )
    size, quantity, price = (
        greatest(least(feature, lit(_CLIP_LIMIT)), lit(-_CLIP_LIMIT))
        for feature in scaled
    )
    quadratic = [size * size, quantity * quantity, price * price, quantity * price]
    return [
        size,
        quantity,
        price,
        *quadratic,
        col("surcharged"),
        col("discounted"),
        month("order_date") == 12,
    ]
