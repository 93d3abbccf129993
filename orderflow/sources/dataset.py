"""A folder of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

UPLOADS_TABLE = "landing_files"
RAW_TABLE = "raw_order_lines"
CLEAN_TABLE = "stored_order_lines"
STAGED_TABLE = "staged_order_lines"
RUN_LOG_TABLE = "run_log_lines"
AUDIT_TABLE = "audit_entries"


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a folder."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    def uploads(self) -> DataFrame:
        """Read the CSV files pending ingestion, one per row: ``file_id``, ``arrived_at`` and ``content``."""
        return self.spark.read.parquet(self.path(UPLOADS_TABLE))

    def raw(self) -> DataFrame:
        """Read the append-only raw layer: ``ingest_id``, ``file_id``, ``arrived_at`` and the source columns."""
        return self.spark.read.parquet(self.path(RAW_TABLE))

    def clean(self) -> DataFrame:
        """Read the clean layer written by previous loads."""
        return self.spark.read.parquet(self.path(CLEAN_TABLE))

    def staged(self) -> DataFrame:
        """Read the cleaned rows staged for merging, with their ``batch_no`` and ``change_id``."""
        return self.spark.read.parquet(self.path(STAGED_TABLE))

    def console(self) -> DataFrame:
        """Read the console output collected from the layer jobs: ``run_id``, ``line_no`` and ``line_text``."""
        return self.spark.read.parquet(self.path(RUN_LOG_TABLE))

    def audit(self) -> DataFrame:
        """Read the audit log: ``data``, ``detalhes``, ``message`` and ``job_name``."""
        return self.spark.read.parquet(self.path(AUDIT_TABLE))
