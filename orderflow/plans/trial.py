"""Temporary sandbox warehouses for running plans."""

from pyspark.sql import SparkSession

from orderflow.sources.dataset import (
    AUDIT_TABLE,
    CLEAN_TABLE,
    RAW_TABLE,
    UPLOADS_TABLE,
    Dataset,
)
from orderflow.sources.landing import write_uploads
from orderflow.sources.warehouse import Warehouse


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> Warehouse:
    """Create a temporary warehouse initialized with the dataset tables named in ``seed_tables``.

    The raw, clean and audit tables are registered in place; uploads are written to the landing directory.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    if UPLOADS_TABLE in seed_tables:
        write_uploads(dataset.uploads(), warehouse.landing)
    if RAW_TABLE in seed_tables:
        warehouse.raw.adopt(
            dataset.path(RAW_TABLE), for_appending=UPLOADS_TABLE in seed_tables
        )
    if CLEAN_TABLE in seed_tables:
        warehouse.clean.adopt(dataset.path(CLEAN_TABLE))
    if AUDIT_TABLE in seed_tables:
        warehouse.audit.adopt(dataset.path(AUDIT_TABLE), for_appending=True)
    return warehouse
