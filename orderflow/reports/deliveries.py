"""Near-duplicate delivery detection. Each delivery is compared as its set of distinct records with an order number."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderflow.columns import SOURCE_COLUMNS
from orderflow.functions.fingerprints import row_fingerprint
from orderflow.operators.cleaning import drop_null_orders
from orderflow.operators.joins import lookup_join
from orderflow.operators.similarity import SimilarSets
from orderflow.sources.scratch import materialize

OVERLAP_THRESHOLD = Fraction(1, 2)


def overlapping_pairs(
    raw: DataFrame, threshold: Fraction = OVERLAP_THRESHOLD
) -> DataFrame:
    """Return all pairs of deliveries whose records have a Jaccard similarity of at least ``threshold``."""
    return (
        _build_delivery_sets(raw, threshold)
        .pairs()
        .toDF("file_a", "file_b", "shared_records", "similarity")
    )


def overlap_groups(
    raw: DataFrame, threshold: Fraction = OVERLAP_THRESHOLD
) -> DataFrame:
    """Group all deliveries into connected components of overlapping pairs, each labelled by its lowest ``file_id``."""
    roots_df = (
        _build_delivery_sets(raw, threshold)
        .groups()
        .withColumnRenamed("set_id", "file_id")
    )
    deliveries_df = raw.select("file_id").distinct().join(roots_df, "file_id", "left")
    membership_df = materialize(
        deliveries_df.selectExpr("file_id", "coalesce(root, file_id) AS group_id")
    )
    group_sizes_df = membership_df.groupBy("group_id").agg(
        count("*").alias("group_size")
    )
    return lookup_join(membership_df, group_sizes_df, ["group_id"])


def _build_delivery_sets(raw: DataFrame, threshold: Fraction) -> SimilarSets:
    fingerprints_df = drop_null_orders(raw).select(
        "file_id", row_fingerprint(*SOURCE_COLUMNS)
    )
    return SimilarSets.of(fingerprints_df.toDF("set_id", "member"), threshold)
