"""Validation that quarantines invalid rows with their failure reasons instead of dropping or nulling them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, when, zeroifnull

from orderflow.columns import NUMBER_TYPES
from orderflow.functions.basic import is_positive
from orderflow.functions.dates import parse_order_date
from orderflow.functions.status import is_known_status, nearest_status
from orderflow.jobs.monitoring import Run, Stage
from orderflow.operators.merge import concat_matching_names
from orderflow.reports.raw_quality import date_repairs
from orderflow.sources.catalog import Contents
from orderflow.sources.landing import CsvFiles
from orderflow.sources.partitioning import Partitioning
from orderflow.sources.scratch import materialize
from orderflow.sources.table import Table

_REPLAYED = "replayed_quarantine"
_ROWS_IN_BOTH = "rows_in_both_tables"


def validate_records(csv_files: CsvFiles) -> DataFrame:
    """Return all CSV records, with ``reason`` set for malformed ones and ``bad_column`` for invalid numbers."""
    reason_sql = (
        "CASE WHEN surplus < 0 THEN 'too_few_fields' WHEN surplus > 0 THEN 'too_many_fields' "
        "WHEN size(bad_columns) > 0 THEN 'bad_number' END"
    )
    return csv_files.faults(NUMBER_TYPES).selectExpr(
        *csv_files.records.columns,
        f"{reason_sql} AS reason",
        "IF(surplus = 0, get(bad_columns, 0), NULL) AS bad_column",
    )


def validate_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with each row's comma-separated failed checks, or null if the row is valid."""
    reasons = concat_matching_names(
        {
            "no_order": isnull("ordernumber"),
            "no_line": isnull("orderlinenumber"),
            "bad_date": parse_order_date("orderdate").isNull(),
            "bad_status": ~is_known_status("status"),
            "bad_quantity": ~is_positive("quantityordered").eqNullSafe(True),
            "bad_price": ~is_positive("priceeach").eqNullSafe(True),
            "bad_sales": ~is_positive("sales").eqNullSafe(True),
        }
    )
    return raw_df.withColumn("reasons", nullif(reasons, lit("")))


def quarantine_records(run: Run, csv_files: CsvFiles) -> Table:
    """Split CSV records into ``bronze.accepted_records`` and ``bronze.quarantined_records``; return the latter."""
    accepted_table, quarantine_table = (
        run.warehouse.table("bronze", f"{prefix}_records")
        for prefix in ("accepted", "quarantined")
    )
    with run.stage("quarantine_records") as stage:
        (stage.rows_in,) = csv_files.files.agg(
            zeroifnull(F.sum("record_count"))
        ).first()
        _write_accepted_and_quarantined(
            stage,
            validate_records(csv_files),
            ["reason", "bad_column"],
            accepted_table,
            quarantine_table,
        )
    return quarantine_table


def quarantine_raw_rows(run: Run) -> Table:
    """Split raw rows into ``bronze.accepted_rows`` and ``bronze.quarantined_rows``; return the latter."""
    accepted_table, quarantine_table = (
        run.warehouse.table("bronze", f"{prefix}_rows")
        for prefix in ("accepted", "quarantined")
    )
    with run.stage("quarantine_raw_rows") as stage:
        raw_df = run.warehouse.raw.read()
        stage.rows_in = raw_df.count()
        _write_accepted_and_quarantined(
            stage,
            validate_raw_rows(raw_df),
            ["reasons"],
            accepted_table,
            quarantine_table,
        )
    return quarantine_table


def replay_quarantine(run: Run) -> DataFrame:
    """Repair dates and statuses in quarantined rows, and move those that pass revalidation to the accepted table.

    Returns all previously quarantined rows after repair, with ``reasons_before`` and the remaining ``reasons``. The
    accepted table records the replayed quarantine version, so retrying an interrupted run appends no duplicates.
    """
    accepted_table, quarantine_table = (
        run.warehouse.table("bronze", f"{prefix}_rows")
        for prefix in ("accepted", "quarantined")
    )
    with run.stage("replay_quarantine") as stage:
        quarantined_df = quarantine_table.read()
        quarantine_version = quarantine_table.current().number
        revalidated_df = materialize(
            validate_raw_rows(_repair_rows(quarantined_df, run.warehouse.raw.read()))
        )
        valid_df = revalidated_df.where("reasons IS NULL").drop(
            "reasons_before", "reasons"
        )
        invalid_df = revalidated_df.where("reasons IS NOT NULL").drop("reasons_before")
        stage.rows_in, stage.rows_out = quarantined_df.count(), valid_df.count()
        if accepted_table.current().progress.get(_REPLAYED) != quarantine_version:
            total_count = stage.rows_in + accepted_table.read().count()
            accepted_table.append(
                valid_df, {_REPLAYED: quarantine_version, _ROWS_IN_BOTH: total_count}
            )
        expected_count = accepted_table.current().progress[_ROWS_IN_BOTH]
        actual_count = accepted_table.read().count() + invalid_df.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"The two tables held {expected_count} rows, but would hold {actual_count} after the replay."
            )
        quarantine_table.replace(invalid_df)
    return revalidated_df


def _repair_rows(quarantined_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Apply date repairs inferred from the full raw table, and map unknown statuses to the nearest match, if any."""
    date_repairs_df = date_repairs(raw_df).select(
        "ingest_id", col("suggested_date").cast("string").alias("_date")
    )
    repaired_status = coalesce(
        when(~is_known_status("status"), nearest_status("status")), "status"
    )
    joined_df = quarantined_df.withColumnRenamed("reasons", "reasons_before").join(
        date_repairs_df, "ingest_id", "left"
    )
    return joined_df.withColumns(
        {"orderdate": coalesce("_date", "orderdate"), "status": repaired_status}
    ).drop("_date")


def _write_accepted_and_quarantined(
    stage: Stage,
    validated_df: DataFrame,
    error_columns: list[str],
    accepted_table: Table,
    quarantine_table: Table,
) -> None:
    """Overwrite both tables in one pass over ``validated_df``, provided their row counts sum to the input count.

    Because there is a single write, both tables' folders are stored under the accepted table's location.
    """
    partitioning = Partitioning("_passed", f"{error_columns[0]} IS NULL", shuffle=False)
    folders = accepted_table.write_folders(validated_df, partitioning)
    valid_folders, invalid_folders = (
        [folder for folder in folders if folder.endswith(flag)]
        for flag in ("true", "false")
    )
    stage.rows_out = accepted_table.read_folders(
        valid_folders, validated_df.schema
    ).count()
    quarantined_count = quarantine_table.read_folders(
        invalid_folders, validated_df.schema
    ).count()
    if stage.rows_out + quarantined_count != stage.rows_in:
        raise RuntimeError(
            f"{stage.rows_in} rows were read, but {stage.rows_out} accepted and {quarantined_count} set aside."
        )
    if quarantined_count:
        stage.warn(
            f"{quarantined_count} rows were set aside in {quarantine_table.name}"
        )
    quarantine_table.publish(
        quarantine_table.current(),
        "validate",
        Contents(validated_df.schema, invalid_folders),
    )
    accepted_table.publish(
        accepted_table.current(),
        "validate",
        Contents(validated_df.drop(*error_columns).schema, valid_folders),
    )
