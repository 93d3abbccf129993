"""Stratified sampling with exact sample sizes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, row_number, shiftright, xxhash64

from orderflow.operators.joins import lookup_join
from orderflow.sources.scratch import materialize

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    stratum: str,
    row_id: str,
    sample_size: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``sample_size(n)`` rows from each stratum of size n, adding ``stratum_rows`` and ``sample_rows``.

    Rows with the lowest hashes of the unique ``row_id`` are selected, so the sample does not depend on row order
    or task retries. To avoid sorting a whole stratum, a histogram of the hashes determines how many rows
    each bucket contributes, and only the rows of contributing buckets are ranked, within each bucket.
    """
    row_hash = xxhash64(lit(seed), row_id)
    df = df.withColumns(
        {"_lot": row_hash, "_bucket": shiftright(row_hash, 64 - _BUCKET_BITS)}
    )
    stratum_window = Window.partitionBy(stratum)
    histogram = df.groupBy(stratum, "_bucket").count()
    cutoff_buckets = materialize(
        histogram.withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "_before",
            F.sum("count").over(stratum_window.orderBy("_bucket")) - col("count"),
        )
        .withColumn(
            "sample_rows",
            least("stratum_rows", sample_size(col("stratum_rows"))).cast("bigint"),
        )
        .where("sample_rows - _before BETWEEN 1 AND count")
        .selectExpr(
            stratum,
            "stratum_rows",
            "sample_rows",
            "_bucket AS _last_bucket",
            "sample_rows - _before AS _rest",
        )
    )
    candidates = lookup_join(df, cutoff_buckets, [stratum]).where(
        "_bucket <= _last_bucket"
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(stratum, "_bucket").orderBy("_lot", row_id)
    )
    sampled = candidates.withColumn("_place", rank_in_bucket).where(
        "_bucket < _last_bucket OR _place <= _rest"
    )
    return sampled.drop("_lot", "_bucket", "_last_bucket", "_rest", "_place")
