"""Shared feature preparation for the order models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop, struct, when

from orderflow.functions.basic import is_positive


def filter_priced_lines(lines: DataFrame) -> DataFrame:
    """Keep clean lines with a finite, positive quantity and price, so both can be log-transformed."""
    return lines.where(is_positive("quantidade_pedida") & is_positive("preco_unitario"))


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over ``df``. Constant features become 0."""
    stds = [
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in features
    ]
    moments = df.agg(*map(struct, map(avg, features), stds)).first()
    return [
        (feature - mean) / std if std else lit(0.0)
        for feature, (mean, std) in zip(features, moments)
    ]


def with_feature_vector(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the ``features`` vector column expected by MLlib estimators."""
    return df.withColumn(
        "features",
        array_to_vector(array(*[feature.cast("double") for feature in features])),
    )
