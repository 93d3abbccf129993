"""Cleaning transformations for raw order lines, and the two configurations that combine them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    month,
    quarter,
    raise_error,
    when,
    year,
)
from pyspark.sql.types import StringType

from orderflow.columns import CLEAN_NAMES, LOAD_COLUMNS, RAW_KEY, get_recency_columns
from orderflow.functions.dates import parse_order_date
from orderflow.functions.money import line_amount
from orderflow.functions.status import translate_status
from orderflow.operators.dedup import latest_per_key

DATE_AND_LINE = ("orderdate", "orderlinenumber")

# Output columns of the notebook configuration, in order.
NOTEBOOK_COLUMNS = (
    "numero_pedido",
    "numero_linha_pedido",
    "data_pedido",
    "ano",
    "trimestre",
    "mes",
    "status_pedido",
    "quantidade_pedida",
    "preco_unitario",
    "vendas",
    "vendas_calculado",
)


class UnreadableDateError(ValueError):
    """Raised when an order date cannot be parsed in strict mode."""


def has_unreadable_date() -> Column:
    """Return a predicate matching raw rows with an order number and a non-null, unparseable date string."""
    return (
        isnotnull("ordernumber")
        & isnotnull("orderdate")
        & parse_order_date("orderdate").isNull()
    )


def require_readable_dates(raw: DataFrame) -> None:
    """Raise ``UnreadableDateError`` if any order has an unparseable date, even in a superseded row."""
    if isinstance(raw.select("orderdate").schema[0].dataType, StringType):
        for order_number, date_str in (
            raw.where(has_unreadable_date()).select("ordernumber", "orderdate").take(1)
        ):
            raise UnreadableDateError(
                f"Unreadable date {date_str!r} in order {order_number}."
            )


def parse_dates(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``orderdate`` as a date. Unparseable strings become null, or fail the job if ``strict``."""
    raw_date = col("orderdate")
    if not isinstance(raw.select(raw_date).schema[0].dataType, StringType):
        return raw.withColumn("orderdate", raw_date.cast("date"))
    parsed_date = parse_order_date(raw_date)
    if strict:
        parse_error = raise_error(concat(lit("Unreadable order date: "), raw_date))
        parsed_date = coalesce(parsed_date, when(raw_date.isNotNull(), parse_error))
    return raw.withColumn("orderdate", parsed_date)


def derive_calendar(dated: DataFrame) -> DataFrame:
    """Recompute year, quarter and month from the parsed date, since the source values are often wrong."""
    return dated.withColumns(
        {
            "qtr_id": quarter("orderdate"),
            "month_id": month("orderdate"),
            "year_id": year("orderdate"),
        }
    )


def drop_null_orders(raw: DataFrame) -> DataFrame:
    """Drop rows with a null order number. Nulls in other columns are allowed."""
    return raw.where(col("ordernumber").isNotNull())


def deduplicate(raw: DataFrame, keys: Sequence[str] = RAW_KEY) -> DataFrame:
    """Keep the latest row per key, so corrections supersede earlier versions."""
    return latest_per_key(raw, keys, get_recency_columns(raw))


def translate_statuses(raw: DataFrame, upper_unknown: bool = False) -> DataFrame:
    """Translate the known statuses; see ``functions.status.translate_status``."""
    return raw.withColumn("status", translate_status("status", upper_unknown))


def add_amount(raw: DataFrame, rounded: bool = True) -> DataFrame:
    """Add ``vendas_calculado`` as quantity times price, since the reported amount is unreliable."""
    quantity = col("quantityordered")
    price = col("priceeach")
    return raw.withColumn(
        "vendas_calculado",
        line_amount(quantity, price) if rounded else quantity * price,
    )


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename source columns to their clean names, preserving other columns and column order."""
    return raw.withColumnsRenamed(CLEAN_NAMES)


def keep_positive_amounts(lines: DataFrame) -> DataFrame:
    """Keep clean lines whose reported and computed amounts are both positive, excluding null and NaN."""
    return lines.where(
        "vendas > 0 AND vendas_calculado > 0 AND NOT isnan(vendas) AND NOT isnan(vendas_calculado)"
    )


@dataclass(frozen=True)
class CleaningConfig:
    """Configuration for cleaning raw rows. If ``columns`` is omitted, extra source columns are passed through.

    ``lineage`` lists the load metadata columns, such as ``file_id``, to retain in the output.
    """

    dedup_key: Sequence[str] = RAW_KEY
    upper_unknown_status: bool = False
    round_amounts: bool = True
    positive_amounts_only: bool = False
    columns: Sequence[str] | None = None
    strict_dates: bool = False
    lineage: Sequence[str] = ()

    def apply(self, raw: DataFrame) -> DataFrame:
        """Clean ``raw`` with a single shuffle. Dates are parsed as late as the dedup key allows."""
        if self.strict_dates:
            require_readable_dates(raw)
        df = drop_null_orders(raw)
        df = parse_dates(df) if "orderdate" in self.dedup_key else df
        return self.derive(deduplicate(df, self.dedup_key), self.lineage)

    def derive(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Apply the row-level transformations, dropping load metadata columns not listed in ``keep``."""
        lines = (
            raw.drop(*[name for name in LOAD_COLUMNS if name not in keep])
            .transform(parse_dates)
            .transform(derive_calendar)
            .transform(translate_statuses, self.upper_unknown_status)
            .transform(add_amount, self.round_amounts)
            .transform(rename_columns)
        )
        if self.positive_amounts_only:
            # Filter after deduplication: a line corrected to zero must not fall back to an older version.
            lines = keep_positive_amounts(lines)
        return lines.select(*self.columns, *keep) if self.columns else lines


PRODUCTION_CLEANING = CleaningConfig()
NOTEBOOK_CLEANING = CleaningConfig(
    dedup_key=DATE_AND_LINE,
    upper_unknown_status=True,
    round_amounts=False,
    positive_amounts_only=True,
    columns=NOTEBOOK_COLUMNS,
)
