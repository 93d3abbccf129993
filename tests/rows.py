"""Row and DataFrame builders with defaults, so tests specify only the values they care about."""

from datetime import date, datetime, timedelta
from pathlib import Path

from orderflow.columns import RAW_SCHEMA, SOURCE_COLUMNS
from orderflow.sources.literal import literal_df

CLEAN_SCHEMA = (
    "numero_pedido bigint, quantidade_pedida int, preco_unitario double, numero_linha_pedido bigint, vendas double, "
    "data_pedido date, status_pedido string, trimestre int, mes int, ano int, vendas_calculado double"
)
STAGED_SCHEMA = f"change_id bigint, batch_no int, {CLEAN_SCHEMA}, canal string"
UPLOAD_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, content string"
)
RUN_LOG_SCHEMA = "run_id bigint, line_no int, line_text string"
AUDIT_SCHEMA = "data string, detalhes string, message string, job_name string"

HEADER = ",".join(SOURCE_COLUMNS).upper()
START = datetime(2023, 1, 1)


def timestamp_at_day(day):
    return START + timedelta(days=day)


def raw_row(
    order=1,
    line=1,
    *,
    quantity=2,
    price=10.0,
    sales=20.0,
    dated="1/15/2023 0:00",
    status="Shipped",
    day=0,
    file=1,
):
    """Build a raw row, without ``ingest_id``, whose arrival time is ``day`` days after ``START``."""
    return (
        file,
        timestamp_at_day(day),
        order,
        quantity,
        price,
        line,
        sales,
        dated,
        status,
        0,
        0,
        0,
    )


def make_raw_df(spark, rows):
    """Build a raw DataFrame, assigning ``ingest_id`` from 1 in input order."""
    return literal_df(
        spark, [(ingest_id, *row) for ingest_id, row in enumerate(rows, 1)], RAW_SCHEMA
    )


def clean_row(
    order=1,
    line=1,
    *,
    quantity=2,
    price=10.0,
    dated=date(2023, 1, 15),
    status="ENVIADO",
    reported=None,
):
    """Build a clean row with derived amounts and date parts. A nonzero ``reported`` overrides the reported amount."""
    amount = None if None in (quantity, price) else round(quantity * price, 2)
    date_parts = (
        ((dated.month + 2) // 3, dated.month, dated.year) if dated else (None,) * 3
    )
    return (
        order,
        quantity,
        price,
        line,
        reported or amount,
        dated,
        status,
        *date_parts,
        amount,
    )


def sale(order, amount, line=1, **overrides):
    """Build a clean row for a single unit priced at ``amount``."""
    return clean_row(order, line, quantity=1, price=amount, **overrides)


def make_clean_df(spark, rows):
    return literal_df(spark, rows, CLEAN_SCHEMA)


def make_staged_df(spark, changes):
    """Build a staged DataFrame from (batch number, clean row) pairs, assigning ``change_id`` in input order."""
    rows = [
        (change_id, batch_no, *row, "web")
        for change_id, (batch_no, row) in enumerate(changes, 1)
    ]
    return literal_df(spark, rows, STAGED_SCHEMA)


def make_uploads_df(spark, contents):
    """Build an uploads DataFrame with file IDs starting at 1 and arrival times one day apart."""
    rows = [
        (file_id, "orders.csv", START + timedelta(days=file_id), text)
        for file_id, text in enumerate(contents, 1)
    ]
    return literal_df(spark, rows, UPLOAD_SCHEMA)


def csv_record(order=1, line=1, quantity=2):
    return f"{order},{quantity},10.0,{line},20.0,1/15/2023 0:00,Shipped,1,1,2023"


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def write_landing_file(warehouse, file_name, *lines):
    """Write a CSV file to the warehouse's landing directory."""
    (local_path(warehouse.landing) / file_name).write_bytes("\n".join(lines).encode())
