"""Identify buying patterns by clustering orders on line count, mean quantity and mean price."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, log

from orderflow.models.features import (
    filter_priced_lines,
    standardize_features,
    with_feature_vector,
)
from orderflow.sources.scratch import materialize

_MEASURES = ("linhas", "mean_quantity", "mean_price")


def segment_orders(lines: DataFrame, k: int = 4, n_init: int = 4) -> DataFrame:
    """Return each order's three measures and its ``segment``, assigned by k-means on their standardized logarithms.

    K-means can converge to a poor local optimum, so ``n_init`` fits run in parallel and the lowest-cost one is used.
    """
    orders = materialize(
        filter_priced_lines(lines)
        .groupBy("numero_pedido")
        .agg(
            count("*").alias("linhas"),
            avg("quantidade_pedida").alias("mean_quantity"),
            avg("preco_unitario").alias("mean_price"),
        )
    )
    log_features = [log(name) for name in _MEASURES]
    if not any(
        orders.agg(
            *[F.min(feature) < F.max(feature) for feature in log_features]
        ).first()
    ):
        return orders.withColumn("segment", lit(0))
    features_df = with_feature_vector(
        orders, standardize_features(orders, log_features)
    )

    @inheritable_thread_target(lines.sparkSession)
    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=k,
            seed=seed,
            initSteps=k - 1,
            maxIter=100,
            tol=0.005,
            predictionCol="segment",
        )
        return k_means.fit(features_df)

    with ThreadPoolExecutor(n_init) as pool:
        best_model = min(
            pool.map(fit, range(n_init)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(features_df).drop("features")
