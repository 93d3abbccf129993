"""Persisted sketches of the clean table that answer approximate queries without rescanning it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
)

from orderflow.columns import CLEAN_KEY
from orderflow.functions.dates import month_start
from orderflow.operators.bloom import required_blocks, build_filter, probe_filter
from orderflow.sources.table import Table

# 2^14 registers: at most 16 KB per month, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def store_order_sketches(lines_df: DataFrame, sketch_table: Table) -> None:
    """Store each month's line count and a HyperLogLog sketch of its orders, skipping lines with a null date."""
    by_month = lines_df.where("data_pedido IS NOT NULL").groupBy(
        month_start("data_pedido").alias("month_start")
    )
    order_sketch = hll_sketch_agg("numero_pedido", _SKETCH_PRECISION)
    sketch_table.replace(
        by_month.agg(count("*").alias("linhas"), order_sketch.alias("orders"))
    )


def estimate_orders_by_period(sketch_table: Table) -> DataFrame:
    """Roll up the sketches to exact line counts and estimated distinct orders by month, quarter, year and overall."""
    period_starts = {
        level: trunc("month_start", level) for level in ("month", "quarter", "year")
    }
    period_starts["all"] = lit(None).cast("date")
    periods = [
        struct(lit(level).alias("period_level"), start.alias("period_start"))
        for level, start in period_starts.items()
    ]
    return (
        sketch_table.read()
        .select(inline(array(*periods)), "linhas", "orders")
        .groupBy("period_level", "period_start")
        .agg(
            F.sum("linhas").alias("linhas"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("orders_estimate"),
        )
    )


def store_key_filter(lines_df: DataFrame, filter_table: Table) -> None:
    """Store a Bloom filter of the order line keys, sized by the input row count."""
    num_blocks = required_blocks(lines_df.count())
    filter_table.replace(
        build_filter(lines_df, CLEAN_KEY, num_blocks), {"blocks": num_blocks}
    )


def flag_maybe_stored(staged_df: DataFrame, filter_table: Table) -> DataFrame:
    """Add a ``maybe_stored`` flag. Rows where it is false are definitely new and can be appended without a merge."""
    version = filter_table.current()
    bloom_df = filter_table.read_version(version.number)
    return probe_filter(
        staged_df, CLEAN_KEY, bloom_df, version.progress["blocks"], "maybe_stored"
    )
