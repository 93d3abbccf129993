"""Table maintenance jobs. Each publishes a new version, so an interrupted job leaves the previous one intact."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from orderflow.columns import CLEAN_KEY, MONTH_COLUMNS, RAW_KEY, get_recency_columns
from orderflow.functions.basic import quoted
from orderflow.functions.dates import month_start
from orderflow.functions.fingerprints import group_fingerprint
from orderflow.functions.money import (
    cents_or_zero,
    to_exact_amount,
    multiply_amount,
    total,
)
from orderflow.jobs.monitoring import Run
from orderflow.jobs.rules import PRODUCTION, Rules
from orderflow.jobs.withholding import without_withheld
from orderflow.operators.cleaning import drop_null_orders
from orderflow.operators.joins import lookup_join
from orderflow.operators.merge import replace_keys
from orderflow.operators.schema import conform_to_schema
from orderflow.session import session_setting
from orderflow.sources.catalog import Contents
from orderflow.sources.files import HadoopFiles
from orderflow.sources.partitioning import Partitioning, order_block_partitioning
from orderflow.sources.scratch import materialize, scratch_scope
from orderflow.sources.table import Table

BY_ARRIVAL_MONTH = Partitioning(
    "arrival_month",
    "format_string('%04d-%02d', year(arrived_at), month(arrived_at))",
    shown=True,
)
# Actions that add no new rows to the raw table.
COMPACT, ARCHIVE = "compact", "archive"
DEFAULT_FILE_BYTES = 128 * 1024 * 1024
# Rows are several times larger in a shuffle than in Parquet.
_SHUFFLE_BYTES_PER_FILE_BYTE = 4
# Spark sorts a task's rows by output partition unless the task can keep a writer open for each one.
_OPEN_FILES_PER_TASK = 64
_BY_ARCHIVE_FLAG = Partitioning("_archived", "_archived", shuffle=False)
_ARCHIVE_MOVE_KEY = "archive_move"


def backfill_year(run: Run, year: int, rules: Rules = PRODUCTION) -> None:
    """Rebuild one year of the clean table from the current raw table.

    An order line whose date has since moved into that year is removed from its previous year.
    """
    clean_table = run.warehouse.clean
    in_year = col("ano").eqNullSafe(year)
    with scratch_scope(), run.stage(f"backfill {year}") as stage:
        existing_df = clean_table.read()
        cleaned_df = rules.cleaning.apply(
            without_withheld(run.warehouse, run.warehouse.raw.read())
        )
        backfill_df = materialize(
            conform_to_schema(cleaned_df, existing_df.schema).where(in_year)
        )
        stage.rows_in = backfill_df.count()
        section = clean_table.section(
            order_block_partitioning(clean_table.spark, CLEAN_KEY),
            backfill_df.unionByName(existing_df.where(in_year)),
        )
        section.replace(
            replace_keys(section.rows.where(~in_year), backfill_df, CLEAN_KEY),
            f"backfill {year}",
        )
        stage.rows_out = clean_table.read().count()


def remove_exact_duplicates(run: Run) -> DataFrame:
    """Deduplicate the clean table on all columns and return a monthly summary of the removed rows."""
    clean_table = run.warehouse.clean
    with run.stage("remove_copies"):
        before_df = clean_table.read_version(clean_table.current().number)
        counts_df = before_df.groupBy(*map(quoted, before_df.columns)).agg(
            (count("*") - 1).alias("_surplus")
        )
        duplicates_df = materialize(counts_df.where("_surplus > 0"))
        section = clean_table.section(
            order_block_partitioning(clean_table.spark, CLEAN_KEY), duplicates_df
        )
        section.replace(
            replace_keys(
                section.rows, duplicates_df.drop("_surplus"), before_df.columns
            ),
            "remove copies",
        )
    return _summarize_removals_by_month(
        before_df, clean_table.read_version(clean_table.current().number), duplicates_df
    )


def _summarize_removals_by_month(
    before_df: DataFrame, after_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    metrics_df = duplicates_df.groupBy(*MONTH_COLUMNS).agg(
        count_distinct("numero_pedido").alias("orders_affected"),
        total(multiply_amount(to_exact_amount("vendas_calculado"), "_surplus")).alias(
            "overstated"
        ),
    )
    for name, df in {"rows_before": before_df, "rows_after": after_df}.items():
        metrics_df = metrics_df.unionByName(
            df.groupBy(*MONTH_COLUMNS).agg(count("*").alias(name)),
            allowMissingColumns=True,
        )
    return metrics_df.groupBy(*MONTH_COLUMNS).agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("rows_before", "rows_after", "orders_affected")
        ],
        cents_or_zero(total("overstated")).alias("overstated"),
    )


def compact(
    run: Run,
    table: Table,
    partitioning: Partitioning = BY_ARRIVAL_MONTH,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Rewrite a table into one folder per partition, in files of at most about ``file_bytes``.

    Rows are written unsorted, so a task only buffers the compressed row groups it is writing.
    The new version is published only if its row count and fingerprint match the original.
    """
    with run.stage("compact") as stage:
        base_version = table.current()
        df = table.read_version(base_version.number)
        expected = _checksum(df)
        stage.rows_in = expected.row_count
        table_bytes = sum(
            HadoopFiles(table.spark, folder).size(folder)
            for folder in base_version.all_folders
        )
        rows_per_file = max(1, file_bytes * expected.row_count // max(table_bytes, 1))
        task_bytes = str(file_bytes * _SHUFFLE_BYTES_PER_FILE_BYTE)
        with (
            session_setting(
                table.spark,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                task_bytes,
            ),
            session_setting(
                table.spark,
                "spark.sql.maxConcurrentOutputFileWriters",
                str(_OPEN_FILES_PER_TASK),
            ),
        ):
            folders = table.write_folders(
                df, partitioning, maxRecordsPerFile=rows_per_file
            )
        actual = _checksum(table.read_folders(folders, base_version.schema))
        stage.rows_out = actual.row_count
        if actual != expected:
            raise RuntimeError(
                f"The compacted rows differ from those of {table.name}, which stays as it was."
            )
        table.publish(
            base_version,
            COMPACT,
            Contents.partitioned(base_version.schema, folders, partitioning),
        )


def archive_superseded(run: Run, days: int = 180) -> Table:
    """Move old raw rows that no clean load needs to ``bronze.sales_archive`` and return that table.

    A row is archived if it lacks an order number or is not the latest for its order line, and it arrived more than
    ``days`` before the table's latest arrival. The archive is published first. If the job fails at that point, or the
    raw table is restored to an earlier version, the next run first rolls the archive back to the matching version.
    """
    raw_table = run.warehouse.raw
    archive_table = run.warehouse.archive
    with run.stage("archive") as stage:
        base_version = raw_table.current()
        raw_df = raw_table.read_version(base_version.number)
        archive_versions = map(
            archive_table.version,
            range(archive_table.create(base_version.schema).current().number, 0, -1),
        )
        archive_table.rewind(
            next(
                version.number
                for version in archive_versions
                if version.progress.get(_ARCHIVE_MOVE_KEY)
                == base_version.progress.get(_ARCHIVE_MOVE_KEY)
            )
        )
        stage.rows_in, last_arrival = raw_df.selectExpr(
            "count(*)", "string(max(arrived_at))"
        ).first()
        recency = struct(*get_recency_columns(raw_df))
        valid_df = drop_null_orders(without_withheld(run.warehouse, raw_df))
        latest_df = valid_df.groupBy(*RAW_KEY).agg(F.max(recency).alias("_latest"))
        is_past_retention = col("arrived_at") < lit(last_arrival).cast(
            "timestamp_ntz"
        ) - timedelta(days=days)
        should_archive = (
            is_past_retention & ~recency.eqNullSafe(col("_latest"))
        ).eqNullSafe(True)
        flagged_df = (
            lookup_join(raw_df, latest_df, RAW_KEY, "left")
            .withColumn(_BY_ARCHIVE_FLAG.name, should_archive)
            .drop("_latest")
        )
        folders = raw_table.write_folders(flagged_df, _BY_ARCHIVE_FLAG)
        archived_folders, retained_folders = (
            [folder for folder in folders if _BY_ARCHIVE_FLAG.value_of(folder) == flag]
            for flag in ("true", "false")
        )
        archive_base_version = archive_table.current()
        progress = {_ARCHIVE_MOVE_KEY: uuid.uuid4().hex}
        archive_table.append(
            raw_table.read_folders(archived_folders, base_version.schema), progress
        )
        stage.rows_out = raw_table.read_folders(
            retained_folders, base_version.schema
        ).count()
        archived_count = archive_table.appended_since(
            archive_base_version.number
        ).count()
        if stage.rows_out + archived_count != stage.rows_in:
            raise RuntimeError(
                f"{stage.rows_in} rows were read, but {stage.rows_out} kept and {archived_count} archived."
            )
        raw_table.publish(
            base_version,
            ARCHIVE,
            Contents(base_version.schema, retained_folders, shown=base_version.shown),
            progress,
        )
    return archive_table


def summarize_arrival_months(raw_table: Table) -> DataFrame:
    """Summarize the raw table's contents and data file count by arrival month."""
    raw_df = raw_table.read().withColumns(
        {
            "arrival_month": month_start("arrived_at"),
            "data_file": xxhash64(input_file_name()),
        }
    )
    per_order_df = raw_df.groupBy(
        "arrival_month", "file_id", "ordernumber", "data_file"
    ).agg(
        count("*").alias("row_count"),
        F.sum("quantityordered").alias("units"),
        F.min("ingest_id").alias("first_ingest_id"),
        F.max("ingest_id").alias("last_ingest_id"),
    )
    return per_order_df.groupBy("arrival_month").agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("file_id").alias("deliveries"),
        count_distinct("ordernumber").alias("order_count"),
        F.sum("units").alias("units"),
        F.min("first_ingest_id").alias("first_ingest_id"),
        F.max("last_ingest_id").alias("last_ingest_id"),
        count_distinct("data_file").alias("data_files"),
    )


def _checksum(df: DataFrame) -> Row:
    return df.agg(
        count("*").alias("row_count"), group_fingerprint(*map(quoted, df.columns))
    ).first()
