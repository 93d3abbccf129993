"""Streaming alerts on raw order events.

Events can arrive months late and none may be dropped, so these jobs do not use watermarks. Where a late event
can retract or update an earlier result, state is stored in a keyed table, and each micro-batch reads and upserts
only the keys it affects.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    isnull,
    lead,
    lit,
    struct,
    unix_date,
    upper,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from orderflow.columns import CLEAN_KEY, CLEAN_NAMES, RAW_KEY
from orderflow.functions.dates import parse_order_date
from orderflow.functions.status import OPEN_STATUSES
from orderflow.operators.cleaning import drop_null_orders, rename_columns
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordered import OrderedGroups
from orderflow.reports.lifecycle import filter_complete_keys
from orderflow.sources.keyed import KeyedTable
from orderflow.sources.scratch import materialize
from orderflow.sources.table import Progress, Table
from orderflow.streaming.runner import for_each_batch_once

_ORDER_KEY = ["ordernumber"]


def watch_quality(
    raw_stream: DataFrame, metrics_table: Table, alert_percent: int = 3
) -> DataStreamWriter:
    """Maintain total and invalid row counts over 7-day windows starting each midnight, and flag high error rates.

    The state store holds one row of counts per day; the sliding windows are aggregated from those daily counts.
    """
    null_order = isnull("ordernumber")
    bad_date = parse_order_date("orderdate").isNull()
    metrics = {
        "row_count": lit(True),
        "no_order": null_order,
        "bad_date": bad_date,
        "faulty": null_order | bad_date,
    }
    daily_counts = raw_stream.groupBy(col("arrived_at").cast("date").alias("day")).agg(
        *[count_if(condition).alias(name) for name, condition in metrics.items()]
    )

    def write_batch(daily_df: DataFrame, progress: Progress) -> None:
        window = F.window(col("day").cast("timestamp_ntz"), "7 days", "1 day")
        totals = daily_df.groupBy(window).agg(
            *[F.sum(name).alias(name) for name in metrics]
        )
        alert = col("faulty") * 100 > col("row_count") * alert_percent
        metrics_table.replace(
            totals.selectExpr("window.start AS window_start", *metrics).withColumn(
                "alert", alert
            ),
            progress,
        )

    return for_each_batch_once(daily_counts, metrics_table, write_batch).outputMode(
        "complete"
    )


def watch_corrections(
    raw_stream: DataFrame, clean_table: Table, lookup_table: Table, alerts_table: Table
) -> DataStreamWriter:
    """Append an alert for each incoming row whose quantity or price matches no clean row for its order line.

    Each batch reads only the order blocks containing its keys. If the clean table is not partitioned by block, its
    keys, quantities and prices are copied to ``lookup_table`` with that partitioning, once per table version.
    """
    columns = ["quantityordered", "priceeach", *RAW_KEY]

    def get_partitioned_lookup() -> KeyedTable:
        version = clean_table.current()
        keyed_clean = KeyedTable(clean_table, CLEAN_KEY)
        keyed_lookup = KeyedTable(lookup_table, CLEAN_KEY)
        if all(map(keyed_clean.blocks.value_of, version.folders)):
            return keyed_clean
        if lookup_table.current().progress.get("clean_version") != version.number:
            lookup_df = clean_table.read_version(version.number).select(
                *map(CLEAN_NAMES.get, columns)
            )
            keyed_lookup.rewrite(
                lookup_df, "copy figures", {"clean_version": version.number}
            )
        return keyed_lookup

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        batch_df = materialize(batch_df)
        alerts_table.append(
            find_corrections(
                batch_df, get_partitioned_lookup().rows_of(rename_columns(batch_df))
            ),
            progress,
        )

    return for_each_batch_once(
        raw_stream.dropna(subset=RAW_KEY).select("ingest_id", *columns),
        alerts_table,
        write_batch,
    )


def find_corrections(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return the raw rows that would change the quantity or price of an existing order line.

    Each measure is joined against the line's distinct stored values, so duplicate keys on both sides
    cannot cause join fan-out.
    """
    change_flags = {"quantityordered": "quantity_changed", "priceeach": "price_changed"}
    key_cols = list(RAW_KEY)
    existing_df = clean_df.select(
        *[col(CLEAN_NAMES[name]).alias(name) for name in (*key_cols, *change_flags)]
    )
    existing_df = materialize(existing_df.dropna(subset=key_cols).distinct())
    matched_df = lookup_join(
        raw_df.select("ingest_id", *key_cols, *change_flags),
        existing_df.select(*key_cols).distinct(),
        key_cols,
        "left_semi",
    )
    for measure, flag in change_flags.items():
        existing_values = existing_df.select(
            *key_cols, measure, lit(False).alias(flag)
        ).distinct()
        matched_df = lookup_join(
            matched_df, existing_values, [*key_cols, measure], "left"
        ).fillna(True, flag)
    return matched_df.where(greatest(*change_flags.values())).select(
        "ingest_id", *key_cols, *change_flags, *change_flags.values()
    )


def watch_stalled_orders(
    raw_stream: DataFrame,
    activity_table: Table,
    pending_table: Table,
    alerts_table: Table,
    days: int = 30,
) -> DataStreamWriter:
    """Maintain an alert for each period in which an open order was inactive for more than ``days``.

    Ongoing inactivity is measured against the stream clock, the latest arrival time across all rows. Each batch
    therefore refreshes alerts for its own orders and for any that time out as it advances the clock.
    The latter come from ``pending_table``, which holds only open orders with activity in the last ``days``.
    """
    keyed_activity = KeyedTable(activity_table, _ORDER_KEY)
    timeout = timedelta(days=days)
    last_event_at = col("last.arrived_at")
    is_open = col("last.status").isin(*OPEN_STATUSES)

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        periods_df = _record_activity(keyed_activity, drop_null_orders(batch_df), days)
        # The clock is stored as a timestamp string, which sorts chronologically.
        previous_ts = alerts_table.current().progress.get("clock", str(datetime.min))
        latest_ts = max(
            previous_ts,
            batch_df.selectExpr("string(max(arrived_at))").first()[0] or previous_ts,
        )
        previous_clock, clock = (
            lit(ts).cast("timestamp_ntz") for ts in (previous_ts, latest_ts)
        )

        open_df = periods_df.where(is_open & isnull("resumed_at")).select(
            *_ORDER_KEY, "last"
        )
        unchanged_df = lookup_join(
            pending_table.read_folders(pending_table.current().folders, open_df.schema),
            periods_df,
            _ORDER_KEY,
            "left_anti",
        )
        # Evict orders using the clock committed to the alerts table, so a retried batch still finds them.
        pending_version = pending_table.replace(
            open_df.union(unchanged_df).where(last_event_at >= previous_clock - timeout)
        )
        overdue_df = pending_table.read_version(pending_version.number).where(
            last_event_at < clock - timeout
        )
        affected_keys = materialize(
            periods_df.select(*_ORDER_KEY)
            .union(overdue_df.select(*_ORDER_KEY))
            .distinct()
        )
        stalled_df = (
            keyed_activity.rows_of(affected_keys)
            .where(is_open & (coalesce("resumed_at", clock) - last_event_at > timeout))
            .select(
                *_ORDER_KEY,
                last_event_at.alias("stalled_since"),
                "last.status",
                "resumed_at"
            )
        )
        keyed_alerts = KeyedTable(alerts_table, _ORDER_KEY)
        keyed_alerts.fold_if_due()
        keyed_alerts.upsert(
            stalled_df,
            "renew alerts",
            {**progress, "clock": latest_ts},
            removing=keyed_alerts.rows_of(affected_keys),
        )

    return for_each_batch_once(
        raw_stream.select("ordernumber", "arrived_at", "ingest_id", "status"),
        alerts_table,
        write_batch,
    )


def _record_activity(
    keyed_activity: KeyedTable, raw_df: DataFrame, days: int
) -> DataFrame:
    """Upsert and return the first arrival, last event and next arrival for each order and period of ``days``.

    A gap longer than ``days`` cannot fit within one period, so this state is sufficient regardless of
    how many events an order has. The update is idempotent.
    """

    def aggregate_by_period(df: DataFrame) -> DataFrame:
        return df.groupBy(*_ORDER_KEY, "period").agg(
            F.min("first_at").alias("first_at"), F.max("last").alias("last")
        )

    events_df = raw_df.select(
        "ordernumber",
        floor(unix_date(col("arrived_at").cast("date")) / days).alias("period"),
        col("arrived_at").alias("first_at"),
        struct("arrived_at", "ingest_id", upper("status").alias("status")).alias(
            "last"
        ),
    )
    keyed_activity.fold_if_due()
    updates_df = materialize(aggregate_by_period(events_df))
    periods_df = aggregate_by_period(
        updates_df.unionByName(
            keyed_activity.rows_of(updates_df).select(*updates_df.columns)
        )
    )
    resumed_at = lead("first_at").over(
        Window.partitionBy(*_ORDER_KEY).orderBy("period")
    )
    periods_df = materialize(periods_df.withColumn("resumed_at", resumed_at))
    keyed_activity.upsert(periods_df, "merge batch")
    return periods_df


def watch_disputes(
    raw_stream: DataFrame, shipments_table: Table, disputes_table: Table, days: int = 30
) -> DataStreamWriter:
    """Match each dispute to its line's latest shipment in the preceding ``days``, regardless of processing order."""
    keyed_shipments = KeyedTable(shipments_table, RAW_KEY)
    keyed_disputes = KeyedTable(disputes_table, RAW_KEY)

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        batch_df = materialize(batch_df)
        keyed_shipments.fold_if_due()
        keyed_disputes.fold_if_due()
        shipments_table.append(
            batch_df.where("status = 'SHIPPED'")
            .select(*RAW_KEY, "arrived_at")
            .distinct()
        )
        incoming_df = batch_df.selectExpr(
            "ingest_id", *RAW_KEY, "arrived_at AS disputed_at"
        )
        existing_df = keyed_disputes.rows_of(incoming_df).drop("shipped_at")
        affected_df = materialize(
            existing_df.union(incoming_df.where("status = 'DISPUTED'"))
        )
        matched_df = match_shipments(
            affected_df, keyed_shipments.rows_of(affected_df), timedelta(days=days)
        )
        keyed_disputes.upsert(matched_df, "match batch", progress)

    events_df = filter_complete_keys(raw_stream).where(
        col("status").isin("SHIPPED", "DISPUTED")
    )
    return for_each_batch_once(
        events_df.select("ingest_id", *RAW_KEY, "arrived_at", "status"),
        disputes_table,
        write_batch,
    )


def match_shipments(
    disputes_df: DataFrame, shipments_df: DataFrame, lookback: timedelta
) -> DataFrame:
    """Add ``shipped_at``: the line's latest shipment within ``lookback`` before ``disputed_at``, inclusive.

    This as-of join unions both event types and forward-fills the shipment time within each order line.
    A range join would pair every dispute with every shipment for a hot key.
    """
    key_cols = list(RAW_KEY)
    events_df = materialize(
        disputes_df.selectExpr(
            *key_cols, "disputed_at AS time", "true AS is_dispute", "ingest_id"
        ).unionByName(
            shipments_df.distinct().selectExpr(
                *key_cols,
                "arrived_at AS time",
                "false AS is_dispute",
                "0L AS ingest_id"
            )
        )
    )
    ordered_events = OrderedGroups.of(
        events_df, key_cols, ["time", "is_dispute", "ingest_id"]
    )
    filled_df = (
        ordered_events.previous("shipped_at", expr("IF(is_dispute, NULL, time)"))
        .rows()
        .where("is_dispute")
    )
    recent_shipped_at = when(
        col("time") - col("shipped_at") <= lookback, col("shipped_at")
    )
    return filled_df.select(
        "ingest_id",
        *key_cols,
        col("time").alias("disputed_at"),
        recent_shipped_at.alias("shipped_at")
    )
