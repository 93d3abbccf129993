"""Order line column definitions for the raw and clean layers."""

from pyspark.sql import DataFrame

# Columns exported by source systems, in their usual order.
SOURCE_TYPES = {
    "ordernumber": "bigint",
    "quantityordered": "int",
    "priceeach": "double",
    "orderlinenumber": "bigint",
    "sales": "double",
    "orderdate": "string",
    "status": "string",
    "qtr_id": "int",
    "month_id": "int",
    "year_id": "int",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
NUMBER_TYPES = {
    name: dtype for name, dtype in SOURCE_TYPES.items() if dtype != "string"
}

# Mapping from source column names to clean-layer names.
CLEAN_NAMES = {
    "ordernumber": "numero_pedido",
    "quantityordered": "quantidade_pedida",
    "priceeach": "preco_unitario",
    "orderlinenumber": "numero_linha_pedido",
    "sales": "vendas",
    "orderdate": "data_pedido",
    "status": "status_pedido",
    "qtr_id": "trimestre",
    "month_id": "mes",
    "year_id": "ano",
}
CLEAN_COLUMNS = (*CLEAN_NAMES.values(), "vendas_calculado")

RAW_KEY = ("ordernumber", "orderlinenumber")
CLEAN_KEY = ("numero_pedido", "numero_linha_pedido")
CLEAN_VALUES = tuple(name for name in CLEAN_COLUMNS if name not in CLEAN_KEY)
MONTH_COLUMNS = ("ano", "mes")

# Ingestion metadata that the raw load adds alongside the source columns.
LOAD_COLUMNS = ("ingest_id", "file_id", "arrived_at", "record_no", "load_no")
RAW_SCHEMA = "ingest_id bigint, file_id bigint, arrived_at timestamp_ntz, " + ", ".join(
    f"{name} {dtype}" for name, dtype in SOURCE_TYPES.items()
)


def get_recency_columns(raw_df: DataFrame) -> list[str]:
    """Return the columns that sort raw rows from oldest to newest.

    Rows from a later load are newer than all earlier rows. Externally populated tables have no
    ``load_no``; once it is added, it is null for their existing rows, which sort as the oldest.
    """
    return [
        name
        for name in ("load_no", "arrived_at", "ingest_id")
        if name in raw_df.columns
    ]
