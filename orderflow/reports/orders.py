"""Order-level totals, rankings and distributions, aggregated from clean order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from orderflow.columns import MONTH_COLUMNS
from orderflow.functions.money import (
    to_exact_amount,
    from_parts,
    subtract_amounts,
    money_total,
    round_amount,
    multiply_amount,
    to_cents,
    to_double,
    total,
)
from orderflow.operators.dedup import top_n_per_key
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.quantiles import exact_quantiles
from orderflow.sources.scratch import materialize


def top_orders(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` orders by revenue per month, breaking ties by lowest order number."""
    orders = lines.groupBy(*MONTH_COLUMNS, "numero_pedido").agg(
        money_total("vendas_calculado").alias("vendas_total"),
        F.sum("quantidade_pedida").alias("quantidade_total"),
        F.count("numero_linha_pedido").alias("linhas"),
    )
    ranked = top_n_per_key(
        orders,
        MONTH_COLUMNS,
        [desc("vendas_total"), asc("numero_pedido")],
        count,
        "sort_rank",
    )
    return ranked.select(
        *MONTH_COLUMNS,
        "sort_rank",
        "numero_pedido",
        "vendas_total",
        "quantidade_total",
        "linhas"
    )


def totals(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order. Differing first and last dates or multiple statuses flag inconsistent lines."""
    by_status = lines.groupBy("numero_pedido", "status_pedido").agg(
        F.count("*").alias("rows"),
        F.count("numero_linha_pedido").alias("linhas"),
        total(to_exact_amount("vendas_calculado")).alias("amount"),
        F.sum("quantidade_pedida").alias("units"),
        F.min("data_pedido").alias("first_date"),
        F.max("data_pedido").alias("last_date"),
    )
    most_frequent_first = when(
        isnotnull("status_pedido"), struct(-col("rows"), "status_pedido")
    )
    return by_status.groupBy("numero_pedido").agg(
        F.sum("linhas").alias("linhas"),
        to_cents(total("amount")).alias("vendas_total"),
        F.sum("units").alias("quantidade_total"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("status_pedido").alias("status_count"),
        min_by("status_pedido", most_frequent_first).alias("main_status"),
    )


def value_percentiles(lines: DataFrame) -> DataFrame:
    """Return the count, mean and exact percentiles of order values per quarter."""
    quarter_cols = ("ano", "trimestre")
    order_values = lines.groupBy(*quarter_cols, "numero_pedido").agg(
        money_total("vendas_calculado").alias("value")
    )
    counts = materialize(
        order_values.where("value IS NOT NULL").groupBy(*quarter_cols, "value").count()
    )
    mean = to_double(total(multiply_amount(to_exact_amount("value"), "count"))) / F.sum(
        "count"
    )
    means = counts.groupBy(*quarter_cols).agg(
        F.sum("count").alias("pedidos"), mean.alias("mean_value")
    )
    percentiles = exact_quantiles(
        counts, quarter_cols, {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return lookup_join(means, percentiles, quarter_cols)


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank orders with positive revenue and assign ABC classes by the revenue share of all higher-ranked orders."""
    orders = lines.groupBy("numero_pedido").agg(
        round_amount(total(to_exact_amount("vendas_calculado"))).alias("amount")
    )
    orders = orders.select(
        "numero_pedido", "amount.*", to_double("amount").alias("vendas_total")
    )
    orders = materialize(orders.where("vendas_total > 0"))
    decimal_sum, overflow_sum = orders.agg(F.sum("fits"), F.sum("outsize")).first()
    grand_total = from_parts(
        lit(decimal_sum).cast("decimal(34,2)"), lit(overflow_sum).cast("double")
    )
    with_sort_keys = orders.withColumns(
        {"negated": -col("vendas_total"), "negated_cents": -col("fits")}
    )
    by_revenue_desc = OrderedGroups.of(
        with_sort_keys, [], ["negated", "negated_cents", "numero_pedido"]
    )
    ranked = by_revenue_desc.running_totals(
        sort_rank=lit(1), fits_so_far="fits", outsize_so_far="outsize"
    ).rows()
    running_total = from_parts("fits_so_far", "outsize_so_far")
    prior_total = from_parts(
        expr("fits_so_far - fits"), expr("outsize_so_far - outsize")
    )

    def is_prior_share_below(percent: int) -> Column:
        return (
            to_double(
                subtract_amounts(
                    multiply_amount(prior_total, lit(100)),
                    multiply_amount(grand_total, lit(percent)),
                )
            )
            < 0
        )

    return ranked.select(
        "numero_pedido",
        "vendas_total",
        "sort_rank",
        (to_double(running_total) / to_double(grand_total)).alias("cumulative_share"),
        when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )
