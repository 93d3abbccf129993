"""Order line lifecycle reports, reconstructed from the arrival order of raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    upper,
    when,
)

from orderflow.columns import RAW_KEY
from orderflow.functions.dates import month_start, parse_order_date, seconds_between
from orderflow.functions.money import cents_or_zero, exact_product, round_amount, total
from orderflow.functions.status import OPEN_STATUSES
from orderflow.operators.cleaning import drop_null_orders
from orderflow.operators.dedup import earliest_per_key, latest_per_key
from orderflow.operators.ordered import OrderedGroups

ARRIVAL_ORDER = ("arrived_at", "ingest_id")
_VERSIONED_COLUMNS = ("quantityordered", "priceeach", "orderdate", "status")
_CHANGE_TYPES = ("new", "changed", "repeated", "keyless")


def filter_complete_keys(raw: DataFrame) -> DataFrame:
    """Keep rows with non-null order and line numbers, and uppercase their status."""
    keyed = raw.where("ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL")
    return keyed.withColumn("status", upper("status"))


def line_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order line. Unchanged rows do not create a new version."""
    changes = _with_previous_state(raw).where("NOT state <=> before")
    versions = changes.running_totals(version_no=lit(1)).following(
        "valid_to", "arrived_at"
    )
    return versions.rows().selectExpr(
        *RAW_KEY, "version_no", "state.*", "arrived_at AS valid_from", "valid_to"
    )


def delivery_effects(raw: DataFrame) -> DataFrame:
    """Count the new, changed, repeated and incomplete-key rows in each delivered file."""
    change_type = "CASE WHEN before IS NULL THEN 'new' WHEN state = before THEN 'repeated' ELSE 'changed' END"
    keyed = (
        _with_previous_state(raw)
        .rows()
        .selectExpr("file_id", f"{change_type} AS effect")
    )
    keyless = raw.where("ordernumber IS NULL OR orderlinenumber IS NULL").selectExpr(
        "file_id", "'keyless' AS effect"
    )
    counts = [
        count_if(col("effect") == name).alias(f"{name}_rows") for name in _CHANGE_TYPES
    ]
    return (
        keyed.unionByName(keyless)
        .groupBy("file_id")
        .agg(count("*").alias("row_count"), *counts)
    )


def _with_previous_state(raw: DataFrame) -> OrderedGroups:
    df = filter_complete_keys(raw).select(
        *RAW_KEY, *ARRIVAL_ORDER, "file_id", struct(*_VERSIONED_COLUMNS).alias("state")
    )
    return OrderedGroups.of(df, RAW_KEY, ARRIVAL_ORDER).previous("before", "state")


def status_intervals(raw: DataFrame) -> DataFrame:
    """Return each line's contiguous status intervals. ``next_status`` and ``seconds`` are null for the last one."""
    df = filter_complete_keys(raw.where("status IS NOT NULL")).select(
        *RAW_KEY, *ARRIVAL_ORDER, "status"
    )
    intervals = (
        OrderedGroups.of(df, RAW_KEY, ARRIVAL_ORDER)
        .previous("before", "status")
        .where("NOT status <=> before")
        .following("next", struct("status", "arrived_at"))
    )
    seconds = seconds_between("arrived_at", "next.arrived_at")
    return intervals.rows().select(
        *RAW_KEY,
        "status",
        col("next.status").alias("next_status"),
        seconds.alias("seconds"),
    )


def status_moves(raw: DataFrame) -> DataFrame:
    """Count status transitions, with the mean and maximum time spent in the previous status."""
    return (
        status_intervals(raw)
        .where("next_status IS NOT NULL")
        .groupBy(
            col("status").alias("from_status"), col("next_status").alias("to_status")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("ordernumber").alias("order_count"),
            expr("double(sum(seconds)) / count(*) / 3600 AS mean_hours"),
            expr("double(max(seconds)) / 3600 AS max_hours"),
        )
    )


def daily_backlog(raw: DataFrame) -> DataFrame:
    """Return end-of-day line and unit counts for each open status.

    Each end-of-day state is added to the backlog on its own day and subtracted on the day of the line's next state,
    so the backlog is a running sum of daily deltas. Each window partition has at most one row per day.
    """
    df = filter_complete_keys(raw).withColumn("day", col("arrived_at").cast("date"))
    states = latest_per_key(df, [*RAW_KEY, "day"], ARRIVAL_ORDER).withColumn(
        "next_day", lead("day").over(Window.partitionBy(*RAW_KEY).orderBy("day"))
    )
    deltas = (
        states.where(col("status").isin(*OPEN_STATUSES))
        .selectExpr(
            "status",
            "quantityordered",
            "stack(2, day, 1L, next_day, -1L) AS (backlog_day, lines)",
        )
        .where("backlog_day IS NOT NULL")
        .selectExpr(
            "backlog_day",
            "status",
            "lines",
            "lines * zeroifnull(quantityordered) AS units",
        )
    )
    calendar = (
        df.agg(sequence(F.min("day"), F.max("day")).alias("days"))
        .selectExpr("explode(days) AS backlog_day", "0L AS lines", "0L AS units")
        .withColumn("status", explode(lit(list(OPEN_STATUSES))))
    )
    running_window = Window.partitionBy("status").orderBy("backlog_day")
    return (
        deltas.unionByName(calendar)
        .groupBy("backlog_day", "status")
        .agg(
            *[
                F.sum(F.sum(name)).over(running_window).alias(f"open_{name}")
                for name in ("lines", "units")
            ]
        )
    )


def restatements(raw: DataFrame) -> DataFrame:
    """Compare each month's revenue at close with its current value, counting added, removed and changed lines.

    Uses each line's latest row per arrival month to avoid cleaning the raw table once per month. A state
    counts toward its order month's closing revenue if it was current at the end of that month.
    """
    df = drop_null_orders(raw).withColumn("known_from", month_start("arrived_at"))
    states = latest_per_key(df, [*RAW_KEY, "known_from"], ARRIVAL_ORDER).select(
        *RAW_KEY,
        "known_from",
        month_start(parse_order_date("orderdate")).alias("month_start"),
        round_amount(exact_product("quantityordered", "priceeach")).alias("amount"),
    )
    newest_first = Window.partitionBy(*RAW_KEY).orderBy(desc("known_from"))
    states = states.withColumns(
        {
            "replaced_in": F.lag("known_from").over(newest_first),
            "final_month": first("month_start").over(newest_first),
            "final_amount": first("amount").over(newest_first),
        }
    )
    is_final = isnull("replaced_in")
    is_closing = expr(
        "known_from <= month_start AND (replaced_in IS NULL OR replaced_in > month_start)"
    )
    is_retained = is_closing & expr("final_month <=> month_start")
    return (
        states.where(isnotnull("month_start") & (is_closing | is_final))
        .groupBy("month_start")
        .agg(
            cents_or_zero(total(when(is_closing, col("amount")))).alias(
                "closing_revenue"
            ),
            cents_or_zero(total(when(is_final, col("amount")))).alias("final_revenue"),
            (count_if(is_final) - count_if(is_retained)).alias("added_lines"),
            (count_if(is_closing) - count_if(is_retained)).alias("removed_lines"),
            count_if(is_retained & expr("NOT amount <=> final_amount")).alias(
                "changed_lines"
            ),
        )
    )


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Bucket lines by the days between order date and first arrival, per arrival month."""
    lag = col("lag")
    lag_band = (
        when(lag.isNull(), "unknown")
        .when(lag < 0, "future")
        .when(lag <= 1, "0-1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .otherwise("31+")
    )
    return (
        earliest_per_key(drop_null_orders(raw), RAW_KEY, ARRIVAL_ORDER)
        .withColumn(
            "lag",
            datediff(col("arrived_at").cast("date"), parse_order_date("orderdate")),
        )
        .groupBy(
            month_start("arrived_at").alias("arrival_month"), lag_band.alias("lag_band")
        )
        .agg(count("*").alias("line_count"))
        .withColumn(
            "line_share",
            expr("line_count / sum(line_count) OVER (PARTITION BY arrival_month)"),
        )
    )
