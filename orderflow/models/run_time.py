"""Estimate each layer's expected run duration from its input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    exp,
    log,
    regr_slope,
    when,
    zeroifnull,
)

from orderflow.sources.scratch import materialize


def flag_slow_runs(runs: DataFrame, slow_factor: float = 3.0) -> DataFrame:
    """Fit duration as a power law of record count per layer, and flag runs over ``slow_factor`` times the estimate.

    ``runs`` is the output of ``reports.runs.summarize_runs``. Runs without a layer, a positive record count or a
    positive duration are excluded.
    """
    valid_runs = runs.where("layer IS NOT NULL AND record_count > 0 AND seconds > 0")
    stats = materialize(valid_runs.select("run_id", "layer", "record_count", "seconds"))
    log_size = log("record_count")
    log_time = log("seconds")
    slope = zeroifnull(
        when(F.min(log_size) < F.max(log_size), regr_slope(log_time, log_size))
    )
    fits = stats.groupBy("layer").agg(
        slope.alias("slope"), (avg(log_time) - slope * avg(log_size)).alias("intercept")
    )
    expected = exp(col("intercept") + col("slope") * log_size)
    # Safe to broadcast: one row of coefficients for each of the three layers.
    return stats.join(broadcast(fits), "layer").select(
        *stats.columns,
        expected.alias("expected_seconds"),
        (col("seconds") > slow_factor * expected).alias("is_slow")
    )
