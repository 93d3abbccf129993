"""Data quality reports for the raw table: amounts, duplicates, dates and statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    quarter,
    struct,
    upper,
    when,
    year,
)

from orderflow.columns import RAW_KEY
from orderflow.functions.dates import (
    ISO_DATE,
    infer_order_date,
    month_start,
    parse_order_date,
)
from orderflow.functions.money import (
    to_exact_amount,
    exact_product,
    subtract_amounts,
    round_amount,
    to_cents,
    to_double,
)
from orderflow.functions.status import is_known_status, nearest_status
from orderflow.operators.cleaning import (
    DATE_AND_LINE,
    deduplicate,
    drop_null_orders,
    parse_dates,
)
from orderflow.operators.joins import lookup_join
from orderflow.operators.sampling import stratified_sample


def amount_mismatches(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return rows whose reported amount differs from quantity times price by more than ``tolerance``."""
    computed = raw.withColumn(
        "computed", round_amount(exact_product("quantityordered", "priceeach"))
    )
    compared = computed.withColumn(
        "difference", to_cents(subtract_amounts(to_exact_amount("sales"), "computed"))
    )
    return compared.where(F.abs("difference") > tolerance).select(
        "ingest_id",
        *RAW_KEY,
        "sales",
        to_double("computed").alias("computed"),
        "difference",
    )


def repeated_keys(raw: DataFrame) -> DataFrame:
    """Return duplicate order line keys. ``variants`` greater than 1 means the duplicates have conflicting values."""
    payload = struct("quantityordered", "priceeach", "sales", "orderdate", "status")
    return (
        drop_null_orders(raw)
        .groupBy(*RAW_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_id").alias("deliveries"),
            count_distinct(payload).alias("variants"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where("row_count > 1")
    )


def compare_dedup_rules(raw: DataFrame) -> DataFrame:
    """Compare the rows retained by deduplicating on (order, line) versus (date, line), per order month."""
    parsed = parse_dates(drop_null_orders(raw)).withColumn(
        "month", month_start("orderdate")
    )
    by_order = deduplicate(parsed).selectExpr(
        "ingest_id", "month AS month_by_order", "true AS by_order"
    )
    by_date = deduplicate(parsed, DATE_AND_LINE).selectExpr(
        "ingest_id", "month AS month_by_date", "true AS by_date"
    )
    # Deduplicating by date retains at least one row per date, so every month appears in the join.
    month = coalesce("month_by_order", "month_by_date")
    return (
        by_order.join(by_date, "ingest_id", "full")
        .groupBy(year(month).alias("ano"), F.month(month).alias("mes"))
        .agg(
            count("by_order").alias("kept_by_order"),
            count("by_date").alias("kept_by_date"),
            count_if(isnull("by_date")).alias("lost"),
            count_if(isnull("by_order")).alias("extra"),
        )
    )


def calendar_faults(raw: DataFrame) -> DataFrame:
    """Count source year, quarter and month values that contradict the order date, by arrival month and date format."""
    date_str = col("orderdate")
    parsed_date = col("day")
    date_format = (
        when(date_str.isNull() | (date_str == ""), "missing")
        .when(parsed_date.isNull(), "unreadable")
        .when(date_str.rlike(ISO_DATE), "iso")
        .otherwise("month_first")
    )
    mismatches = {
        "wrong_year": ~year(parsed_date).eqNullSafe(col("year_id")),
        "wrong_quarter": ~quarter(parsed_date).eqNullSafe(col("qtr_id")),
        "wrong_month": ~F.month(parsed_date).eqNullSafe(col("month_id")),
    }
    mismatches["wrong_any"] = greatest(*mismatches.values())
    counts = [
        count_if(parsed_date.isNotNull() & condition).alias(name)
        for name, condition in mismatches.items()
    ]
    return (
        raw.withColumn("day", parse_order_date(date_str))
        .groupBy(
            month_start("arrived_at").alias("arrival_month"),
            date_format.alias("date_form"),
        )
        .agg(count("*").alias("row_count"), *counts)
    )


def date_repairs(raw: DataFrame) -> DataFrame:
    """Return rows with a missing or unparseable date, with a ``suggested_date`` where one can be inferred.

    Revenue from these rows is not attributed to any year. ``basis`` is ``text`` if lenient parsing gives a date
    matching the source year and month, or else ``order`` if all parseable dates in the order are the same.
    """
    parsed = raw.withColumn("day", parse_order_date("orderdate"))
    unique_date = when(F.min("day") == F.max("day"), F.min("day"))
    order_dates = (
        drop_null_orders(parsed)
        .groupBy("ordernumber")
        .agg(unique_date.alias("by_order"))
    )
    undated = parsed.where("day IS NULL").withColumn(
        "by_text", infer_order_date("orderdate", "year_id", "month_id")
    )
    return lookup_join(undated, order_dates, ["ordernumber"], "left").selectExpr(
        "ingest_id",
        "ordernumber",
        "orderdate",
        "coalesce(by_text, by_order) AS suggested_date",
        "CASE WHEN by_text IS NOT NULL THEN 'text' WHEN by_order IS NOT NULL THEN 'order' END AS basis",
    )


def status_spellings(raw: DataFrame) -> DataFrame:
    """List each distinct status spelling, whether it has a translation, and the closest known status."""
    spellings = raw.groupBy("status").agg(
        count("*").alias("row_count"),
        count_distinct("ordernumber").alias("order_count"),
    )
    return spellings.withColumns(
        {"is_known": is_known_status("status"), "suggestion": nearest_status("status")}
    )


def heavy_orders(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all orders with at least ``share`` of an arrival month's rows, and none below half of that.

    Each task keeps one frequent-items sketch per month, with an error below ``share / 4`` of the month's rows.
    """
    sketch = expr(f"approx_top_k(ordernumber, {round(2 / share)}, {round(20 / share)})")
    return (
        drop_null_orders(raw)
        .groupBy(month_start("arrived_at").alias("arrival_month"))
        .agg(count("*").alias("month_rows"), sketch.alias("top"))
        .select("arrival_month", "month_rows", inline("top"))
        .where(col("count") >= col("month_rows") * (0.75 * share))
        .selectExpr(
            "arrival_month",
            "item AS ordernumber",
            "month_rows",
            "count AS rows_estimate",
        )
    )


def sample_for_audit(
    raw: DataFrame, percent: int = 1, at_least: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample: ``percent`` of the rows per uppercased status, minimum ``at_least``."""
    strata = raw.select("ingest_id", upper("status").alias("stratum"))
    return stratified_sample(
        strata,
        "stratum",
        "ingest_id",
        lambda row_count: greatest(ceil(row_count * percent / 100), lit(at_least)),
        seed,
    )
