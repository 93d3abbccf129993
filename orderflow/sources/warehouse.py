"""The bronze, silver, gold and logs layers of the sales warehouse, and their tables."""

import uuid

from pyspark.sql import SparkSession

from orderflow.functions.basic import sql_string_literal
from orderflow.sources.files import HadoopFiles
from orderflow.sources.scratch import scratch_folder
from orderflow.sources.table import Table

LAYER_COMMENTS = {
    "bronze": "Order lines exactly as they were delivered",
    "silver": "Cleaned order lines in their current state",
    "gold": "Sales summaries for reporting",
    "logs": "Audit entries and run metrics",
}


class Warehouse:
    """Tables stored under ``root``, in the namespaces ``<prefix>bronze``, ``<prefix>silver`` and so on."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix
        self._files = HadoopFiles(spark, root)
        self.root = self._files.absolute(root)
        self.landing = f"{self.root}/landing"
        self.raw = self.table("bronze", "sales_raw")
        self.archive = self.table("bronze", "sales_archive")
        self.clean = self.table("silver", "sales_clean")
        self.audit = self.table("logs", "audit")
        self.metrics = self.table("logs", "run_metrics")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse with unique namespaces. Its files do not outlive the application."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), f"trial_{uuid.uuid4().hex[:12]}_"
        ).create()

    def create(self) -> "Warehouse":
        """Create the namespaces and the landing folder if they do not exist."""
        for layer, comment in LAYER_COMMENTS.items():
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.namespace(layer)} "
                f"COMMENT {sql_string_literal(comment)} LOCATION {sql_string_literal(f'{self.root}/{layer}')}"
            )
        self._files.make_folder(self.landing)
        return self

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace of a layer."""
        return f"{self.prefix}{layer}"

    def table(self, layer: str, name: str) -> Table:
        """Return a table in the given layer. The table does not have to exist yet."""
        return Table(
            self.spark, f"{self.namespace(layer)}.{name}", f"{self.root}/{layer}/{name}"
        )

    def table_named(self, name: str) -> Table:
        """Return a table by its catalog name. It does not have to exist yet, but a namespace outside the layers must."""
        namespace, _, table_name = name.lower().rpartition(".")
        layer_by_namespace = {
            self.namespace(layer).lower(): layer for layer in LAYER_COMMENTS
        } | {"": "silver"}
        if namespace in layer_by_namespace:
            return self.table(layer_by_namespace[namespace], table_name)
        return Table(
            self.spark, name, f"{self.root}/elsewhere/{namespace}/{table_name}"
        )

    def tables(self) -> list[Table]:
        """List all tables in the warehouse layers that have a published version."""
        layer_folders = [
            self._files.matching(self.root, f"{layer}/*") for layer in LAYER_COMMENTS
        ]
        tables = [
            self.table(*folder.split("/")[-2:])
            for folders in layer_folders
            for folder in folders
        ]
        return [table for table in tables if table.exists()]

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream, stored alongside the tables it writes."""
        return f"{self.root}/streams/{name}"
