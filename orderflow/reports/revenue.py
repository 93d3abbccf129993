"""Revenue by period and status, from clean lines. Duplicate and cancelled rows are included, as in the marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    grouping,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
    year,
    zeroifnull,
)

from orderflow.columns import MONTH_COLUMNS
from orderflow.functions.basic import is_finite
from orderflow.functions.dates import month_start
from orderflow.functions.money import (
    cents_or_zero,
    to_exact_amount,
    from_parts,
    subtract_amounts,
    round_amount,
    to_cents,
    to_double,
    total,
)
from orderflow.functions.status import TRANSLATIONS
from orderflow.sources.scratch import materialize

_PERIODS = {
    "month": ("ano", "trimestre", "mes"),
    "quarter": ("ano", "trimestre"),
    "year": ("ano",),
    "all": (),
}
_SHORT_WINDOW_DAYS = 7
_LONG_WINDOW_DAYS = 28


def rollup(lines: DataFrame) -> DataFrame:
    """Return totals and exact order counts by month, quarter, year and overall, each with and without status."""
    group_cols = (*_PERIODS["month"], "status_pedido")
    # Pre-aggregate by order, since each input row is replicated across the eight grouping sets.
    per_order = lines.groupBy(*group_cols, "numero_pedido").agg(
        total(to_exact_amount("vendas_calculado")).alias("amount"),
        F.sum("quantidade_pedida").alias("units"),
        count("*").alias("rows"),
    )
    grouping_sets = [
        [*period, *status]
        for period in _PERIODS.values()
        for status in (["status_pedido"], [])
    ]
    level_exprs = [
        when(grouping(period[-1]) == 0, level)
        for level, period in _PERIODS.items()
        if period
    ]
    totals = per_order.groupingSets(grouping_sets, *group_cols).agg(
        coalesce(*level_exprs, lit("all")).alias("period_level"),
        (grouping("status_pedido") == 0).alias("by_status"),
        to_cents(total("amount")).alias("vendas_total"),
        F.sum("units").alias("quantidade_total"),
        F.sum("rows").alias("linhas"),
        count_distinct("numero_pedido").alias("pedidos"),
    )
    return totals.select(
        "period_level",
        "by_status",
        *group_cols,
        "vendas_total",
        "quantidade_total",
        "linhas",
        "pedidos",
    )


def status_mix(lines: DataFrame) -> DataFrame:
    """Pivot monthly revenue by status, adding revenue net of cancellations and the share of cancelled orders."""
    status = col("status_pedido")
    is_cancelled = status.eqNullSafe(TRANSLATIONS["CANCELLED"])
    filters = {
        name.lower().replace(" ", "_"): status == name for name in TRANSLATIONS.values()
    }
    filters["outros"] = status.isNull() | ~status.isin(*TRANSLATIONS.values())
    filters["net_revenue"] = ~is_cancelled
    amounts = lines.groupBy(*MONTH_COLUMNS, status).agg(
        total(to_exact_amount("vendas_calculado")).alias("amount")
    )
    orders = lines.groupBy(*MONTH_COLUMNS, "numero_pedido").agg(
        F.max(is_cancelled.cast("int")).alias("was_cancelled")
    )
    cancellation_rates = orders.groupBy(*MONTH_COLUMNS).agg(
        avg("was_cancelled").alias("share")
    )
    return (
        amounts.unionByName(cancellation_rates, allowMissingColumns=True)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            *[
                cents_or_zero(total(when(condition, col("amount")))).alias(name)
                for name, condition in filters.items()
            ],
            F.max("share").alias("cancelled_order_share"),
        )
    )


def growth_by_month(lines: DataFrame) -> DataFrame:
    """Return monthly revenue with its year-to-date total and month-over-month and year-over-year growth."""
    monthly_totals = (
        lines.where("data_pedido IS NOT NULL")
        .groupBy(month_start("data_pedido").alias("month"))
        .agg(round_amount(total(to_exact_amount("vendas_calculado"))).alias("amount"))
        .withColumn(
            "amount",
            from_parts(zeroifnull("amount.fits"), zeroifnull("amount.outsize")),
        )
    )

    def sum_revenue(months_ago: int) -> Column:
        return total(when(col("age") == months_ago, col("amount")))

    def compute_growth(months_ago: int) -> Column:
        return try_divide(
            to_double(subtract_amounts(sum_revenue(0), sum_revenue(months_ago))),
            to_double(sum_revenue(months_ago)),
        )

    # Explode each total to its own month and the two months that use it as a baseline (1 and 12 months later).
    with_growth = (
        monthly_totals.withColumn("age", explode(lit([0, 1, 12])))
        .groupBy(add_months("month", "age").alias("month_start"))
        .agg(
            sum_revenue(0).alias("own"),
            compute_growth(1).alias("month_growth"),
            compute_growth(12).alias("year_growth"),
        )
        .where("own.fits IS NOT NULL")
    )
    ytd_window = Window.partitionBy(year("month_start")).orderBy("month_start")
    ytd_total = from_parts(
        F.sum("own.fits").over(ytd_window), F.sum("own.outsize").over(ytd_window)
    )
    amount_cols = [
        to_cents("own").alias("vendas_total"),
        to_cents(ytd_total).alias("year_to_date"),
    ]
    return with_growth.select(
        "month_start", *amount_cols, "month_growth", "year_growth"
    )


def daily_trend(lines: DataFrame) -> DataFrame:
    """Return daily revenue and order counts, with rolling 7- and 28-day revenue and 28-day distinct orders.

    Covers every day of each year with sales. Each (order, date) pair counts until the order's next date, for at
    most 28 days. No window counts an order twice, so exact distinct counts reduce to sums over a small table.
    """
    order_days = (
        lines.where("data_pedido IS NOT NULL")
        .groupBy("numero_pedido", "data_pedido")
        .agg(total(to_exact_amount("vendas_calculado")).alias("amount"))
    )
    next_date = lead("data_pedido").over(
        Window.partitionBy("numero_pedido").orderBy("data_pedido")
    )
    spans = materialize(
        order_days.withColumn(
            "span", least(datediff(next_date, "data_pedido"), lit(_LONG_WINDOW_DAYS))
        )
        .groupBy("data_pedido", "span")
        .agg(total("amount").alias("amount"), count("*").alias("orders"))
    )
    daily_metrics = (
        spans.withColumn("age", explode(sequence(lit(0), lit(_LONG_WINDOW_DAYS - 1))))
        .groupBy(date_add("data_pedido", "age").alias("order_day"))
        .agg(
            total(expr("IF(age = 0, amount, NULL)")).alias("vendas_total"),
            total(expr(f"IF(age < {_SHORT_WINDOW_DAYS}, amount, NULL)")).alias(
                "revenue_7d"
            ),
            total("amount").alias("revenue_28d"),
            expr("sum(orders) FILTER (WHERE age = 0) AS pedidos"),
            expr("sum(orders) FILTER (WHERE age < span) AS orders_28d"),
        )
    )
    years = spans.select(year("data_pedido").alias("year")).distinct()
    calendar = years.selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS order_day"
    )
    return calendar.join(daily_metrics, "order_day", "left").select(
        "order_day",
        *[
            cents_or_zero(name).alias(name)
            for name in ("vendas_total", "revenue_7d", "revenue_28d")
        ],
        *[zeroifnull(name).alias(name) for name in ("pedidos", "orders_28d")],
    )


def line_amount_quantiles(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of line amounts per year and status, with relative rank error ``1 / accuracy``."""
    estimates = percentile_approx("vendas_calculado", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.where(is_finite("vendas_calculado"))
        .groupBy("ano", "status_pedido")
        .agg(count("*").alias("linhas"), estimates.alias("at"))
        .selectExpr(
            "ano",
            "status_pedido",
            "linhas",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )
