"""Data quality checks on the clean table: stale lines, missing lines, duplicate orders and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    first,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from orderflow.columns import CLEAN_KEY, CLEAN_VALUES, MONTH_COLUMNS
from orderflow.functions.basic import is_positive
from orderflow.functions.fingerprints import group_fingerprint
from orderflow.functions.money import (
    cents_or_zero,
    to_exact_amount,
    subtract_amounts,
    round_amount,
    to_cents,
    to_double,
    total,
)
from orderflow.operators.joins import lookup_join
from orderflow.operators.merge import concat_matching_names
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.quantiles import exact_quantiles
from orderflow.sources.scratch import materialize

# The median absolute deviation of a standard normal distribution.
_MAD_SCALE_FACTOR = 0.6745


def reconcile(expected_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the keys where the stored ``lines`` differ from ``expected_df``, which must have one row per key."""
    # Struct equality is null-safe per field, so the aggregation and the join can share one shuffle.
    key = struct(*CLEAN_KEY).alias("key")
    rounded_amount = coalesce(
        to_cents(to_exact_amount("vendas_calculado")), "vendas_calculado"
    )
    source_df, target_df = (
        df.withColumn("vendas_calculado", rounded_amount).select(
            key, struct(*CLEAN_VALUES).alias(name)
        )
        for df, name in ((expected_df, "wanted"), (lines, "held"))
    )
    target_df = target_df.groupBy("key").agg(
        count("*").alias("held_rows"), first("held").alias("held")
    )
    mismatch_type = expr(
        "CASE WHEN held IS NULL THEN 'not_loaded' WHEN wanted IS NULL THEN 'not_in_raw' "
        "WHEN held_rows > 1 THEN 'repeated' WHEN held <> wanted THEN 'differs' END"
    )
    changed_columns = concat_matching_names(
        {
            name: expr(f"NOT held.{name} <=> wanted.{name}")
            for name in sorted(CLEAN_VALUES)
        }
    )
    mismatches_df = (
        source_df.join(target_df, "key", "full")
        .withColumn("finding", mismatch_type)
        .where("finding IS NOT NULL")
    )
    return mismatches_df.select(
        "key.*",
        "finding",
        zeroifnull("held_rows").alias("stored_rows"),
        when(col("finding") == "differs", changed_columns).alias("changed_columns"),
    )


def compare_months(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare monthly row counts and revenue of two clean table snapshots, such as two versions or a dry-run merge."""
    snapshots = {"before": before_df, "after": after_df}
    monthly_totals = [
        lines.groupBy(*MONTH_COLUMNS).agg(
            count("*").alias(f"rows_{label}"),
            total(to_exact_amount("vendas_calculado")).alias(label),
        )
        for label, lines in snapshots.items()
    ]
    return (
        DataFrame.unionByName(*monthly_totals, allowMissingColumns=True)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            *[
                zeroifnull(F.sum(f"rows_{label}")).alias(f"rows_{label}")
                for label in snapshots
            ],
            *[
                cents_or_zero(total(label)).alias(f"revenue_{label}")
                for label in snapshots
            ],
        )
    )


def missing_line_numbers(lines: DataFrame) -> DataFrame:
    """Find contiguous ranges of missing line numbers between 1 and each order's highest line number."""
    line_numbers_df = materialize(
        lines.where("numero_linha_pedido > 0").select(*CLEAN_KEY).distinct()
    )
    ordered_groups = OrderedGroups.of(
        line_numbers_df, ["numero_pedido"], ["numero_linha_pedido"]
    )
    return (
        ordered_groups.previous("before", "numero_linha_pedido")
        .rows()
        .selectExpr(
            "numero_pedido",
            "zeroifnull(before) + 1 AS gap_from",
            "numero_linha_pedido - 1 AS gap_to",
        )
        .where("gap_from <= gap_to")
        .withColumn("missing_lines", expr("gap_to - gap_from + 1"))
    )


def orders_keyed_twice(lines: DataFrame) -> DataFrame:
    """Find duplicate orders of two or more lines, matching on line numbers, dates, quantities and prices."""
    fingerprint_columns = (
        "numero_linha_pedido",
        "data_pedido",
        "quantidade_pedida",
        "preco_unitario",
    )
    orders_df = materialize(
        lines.select("numero_pedido", *fingerprint_columns)
        .distinct()
        .groupBy("numero_pedido")
        .agg(
            group_fingerprint(*fingerprint_columns).alias("content"),
            count("*").alias("linhas"),
        )
        .where("linhas > 1")
    )
    groups_df = orders_df.groupBy("content").agg(
        F.min("numero_pedido").alias("first_order"), count("*").alias("group_size")
    )
    duplicates_df = lookup_join(
        orders_df, groups_df.where("group_size > 1"), ["content"]
    )
    return duplicates_df.select("numero_pedido", "first_order", "group_size", "linhas")


def unusual_prices(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find lines whose log price has an absolute modified z-score above ``threshold`` within their month.

    The median and median absolute deviation (MAD) are computed exactly from each month's price frequencies.
    """
    log_prices_df = lines.where(is_positive("preco_unitario")).withColumn(
        "value", log("preco_unitario")
    )
    price_counts_df = materialize(
        log_prices_df.groupBy(*MONTH_COLUMNS, "value").count()
    )
    medians_df = materialize(
        exact_quantiles(price_counts_df, MONTH_COLUMNS, {"centre": 0.5})
    )
    deviations_df = materialize(
        lookup_join(price_counts_df, medians_df, MONTH_COLUMNS)
        .groupBy(*MONTH_COLUMNS, "centre", expr("abs(value - centre) AS value"))
        .agg(F.sum("count").alias("count"))
    )
    mad_df = materialize(
        exact_quantiles(deviations_df, [*MONTH_COLUMNS, "centre"], {"spread": 0.5})
    )
    z_score = try_divide(_MAD_SCALE_FACTOR * (col("value") - col("centre")), "spread")
    scored_df = lookup_join(log_prices_df, mad_df, MONTH_COLUMNS).select(
        *CLEAN_KEY, *MONTH_COLUMNS, "preco_unitario", z_score.alias("score")
    )
    return scored_df.where(F.abs("score") > threshold)


def amount_factors(lines: DataFrame) -> DataFrame:
    """Return the yearly distribution of reported-to-computed amount ratios, rounded to whole percentages.

    Percentages that overflow a 64-bit integer are null.
    """
    amounts_df = lines.withColumns(
        {
            "reported": round_amount(to_exact_amount("vendas")),
            "computed": round_amount(to_exact_amount("vendas_calculado")),
        }
    )
    reported = to_double("reported")
    computed = to_double("computed")
    approx_percent = (reported / computed * 100 + 0.5).try_cast("bigint")
    # Adding half the divisor before integer division gives exact half-up rounding.
    exact_percent = expr(
        "(200 * reported.fits + computed.fits) div (2 * computed.fits)"
    )
    both_exact = expr("reported.fits > 0 AND computed.fits > 0")
    percent = when(both_exact & approx_percent.isNotNull(), exact_percent).otherwise(
        approx_percent
    )
    factors_df = materialize(
        amounts_df.where((reported > 0) & (computed > 0))
        .groupBy("ano", percent.alias("factor_percent"))
        .agg(
            count("*").alias("linhas"),
            count_distinct("numero_pedido").alias("pedidos"),
            to_cents(total(subtract_amounts("reported", "computed"))).alias(
                "gap_total"
            ),
        )
    )
    with_year_totals_df = lookup_join(
        factors_df,
        factors_df.groupBy("ano").agg(F.sum("linhas").alias("year_lines")),
        ["ano"],
    )
    return with_year_totals_df.withColumn(
        "line_share", expr("linhas / year_lines")
    ).drop("year_lines")
