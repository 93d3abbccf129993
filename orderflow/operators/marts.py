"""Data marts: grouped aggregates of clean order lines. No rows are filtered out, and null keys form their own group."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, explode, expr, lit, when
from pyspark.sql.types import StructType

from orderflow.functions.money import (
    to_exact_amount,
    exact_product,
    from_parts,
    to_cents,
    total,
)
from orderflow.operators.joins import lookup_join
from orderflow.operators.schema import conform_to_schema

_UNION_SCHEMA = (
    "mart string, ano int, mes int, status_pedido string, vendas_total double, quantidade_total bigint, "
    "linhas bigint, total_pedidos bigint, top_pedidos bigint, _sort_value bigint"
)
_COUNTED_COLUMNS = ("numero_linha_pedido", "quantidade_pedida")


def stored_amount() -> Column:
    """Return the computed line amount as stored in the clean table."""
    return to_exact_amount("vendas_calculado")


def recomputed_amount() -> Column:
    """Return quantity times unit price (six decimal places), avoiding the stored amount's floating-point error."""
    return exact_product("quantidade_pedida", "preco_unitario")


@dataclass(frozen=True)
class Mart:
    """An aggregate table definition. ``columns`` maps output column names to metrics from ``aggregate_marts``."""

    name: str
    groups: Sequence[str]
    columns: Mapping[str, str]
    descending_by: str | None = None

    def build(self, lines: DataFrame) -> DataFrame:
        """Build this mart from clean order lines."""
        return self.pick(aggregate_marts(lines, [self]))

    def pick(self, aggregates: DataFrame) -> DataFrame:
        """Select this mart's rows and columns from an ``aggregate_marts`` result that includes it."""
        columns = [F.col(metric).alias(name) for name, metric in self.columns.items()]
        df = aggregates.where(F.col("mart") == self.name).select(*self.groups, *columns)
        return (
            df.orderBy(desc(self.descending_by), *self.groups)
            if self.descending_by
            else df
        )


def aggregate_marts(
    lines: DataFrame,
    marts: Sequence[Mart],
    amount: Callable[[], Column] = stored_amount,
) -> DataFrame:
    """Compute the metrics for every group of the given marts. Revenue is the sum of each line's ``amount``.

    Lines are aggregated once at the finest grain, then rolled up for each mart. Distinct orders are counted in a
    separate scan to avoid shuffling partial sums with every order number.
    """
    group_cols = dict.fromkeys(col for mart in marts for col in mart.groups)

    def group_by_mart(selected: Sequence[Mart], df: DataFrame) -> GroupedData:
        is_key = {
            col: F.col("mart").isin(
                [mart.name for mart in selected if col in mart.groups]
            )
            for col in group_cols
        }
        exploded = df.withColumn("mart", explode(lit([mart.name for mart in selected])))
        return exploded.groupBy(
            "mart", *[when(is_key[col], F.col(col)).alias(col) for col in group_cols]
        )

    pre_aggregated = (
        lines.select(*group_cols, *_COUNTED_COLUMNS, amount().alias("amount"))
        .select(*group_cols, *_COUNTED_COLUMNS, "amount.*")
        .groupBy(*group_cols)
        .agg(
            total(from_parts("fits", "outsize")).alias("amount"),
            F.sum("quantidade_pedida").alias("units"),
            count("*").alias("rows"),
            count("numero_linha_pedido").alias("numbered_rows"),
        )
    )
    counts = [F.sum(name).alias(name) for name in ("units", "rows", "numbered_rows")]
    totals = group_by_mart(marts, pre_aggregated.where("rows > 0")).agg(
        to_cents(total("amount")).alias("revenue"), *counts
    )
    if not (
        order_count_marts := [
            mart for mart in marts if "orders" in mart.columns.values()
        ]
    ):
        return totals
    order_counts = group_by_mart(order_count_marts, lines).agg(
        count_distinct("numero_pedido").alias("orders")
    )
    return lookup_join(totals, order_counts, ["mart", *group_cols], "left")


_TOTAL_METRICS = {"vendas_total": "revenue", "quantidade_total": "units"}
_ORDER_METRICS = {"top_pedidos": "orders", **_TOTAL_METRICS, "linhas": "numbered_rows"}

SALES_BY_YEAR = Mart("vendas_ano", ["ano"], {**_TOTAL_METRICS, "linhas": "rows"}, "ano")
SALES_BY_STATUS = Mart(
    "vendas_status",
    ["status_pedido"],
    {**_TOTAL_METRICS, "total_pedidos": "rows"},
    "total_pedidos",
)
BUSIEST_MONTHS = Mart("top_vendas_", ["ano", "mes"], _ORDER_METRICS, "top_pedidos")
PRODUCTION_MARTS = (SALES_BY_YEAR, SALES_BY_STATUS, BUSIEST_MONTHS)

SALES_BY_MONTH = Mart("vendas_por_mes", ["ano", "mes"], _TOTAL_METRICS)
ORDERS_BY_STATUS = Mart(
    "vendas_por_status",
    ["status_pedido"],
    {"total_pedidos": "orders", **_TOTAL_METRICS},
)
ORDERS_BY_YEAR = Mart("top_vendas", ["ano"], _ORDER_METRICS)
NOTEBOOK_MARTS = (SALES_BY_MONTH, ORDERS_BY_STATUS, ORDERS_BY_YEAR)


def union_marts(marts: Sequence[tuple[Mart, DataFrame]]) -> DataFrame:
    """Union several marts, identified by the ``mart`` column, filling missing columns with null.

    For sorted marts, ``sort_rank`` is each row's rank within its mart; ties get the same rank.
    """
    mart_dfs = [
        df.withColumns(
            {"mart": lit(mart.name), "_sort_value": expr(mart.descending_by or "NULL")}
        )
        for mart, df in marts
    ]
    schema = StructType.fromDDL(_UNION_SCHEMA)
    unioned = reduce(
        DataFrame.unionByName, [conform_to_schema(df, schema) for df in mart_dfs]
    )
    if not any(mart.descending_by for mart, _ in marts):
        return unioned.drop("_sort_value")
    # Rank the distinct values to keep the window small even if free-text statuses give a mart many rows.
    value_counts = unioned.groupBy("mart", "_sort_value").count()
    running_count = F.sum("count").over(
        Window.partitionBy("mart").orderBy(desc("_sort_value"))
    )
    ranks = value_counts.select(
        "mart",
        "_sort_value",
        (running_count - F.col("count") + 1).cast("int").alias("sort_rank"),
    )
    return (
        lookup_join(unioned, ranks, ["mart", "_sort_value"])
        .drop("_sort_value")
        .orderBy("mart", "sort_rank")
    )
