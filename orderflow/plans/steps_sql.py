"""DuckDB SQL equivalents of the plans in ``plans.steps``."""

from orderflow.plans.common_sql import (
    LINE_AMOUNT,
    NEWEST_FIRST,
    NOTEBOOK_COLUMNS,
    ORDER_DATE,
    REVENUE_SUM,
    UNITS_SUM,
    translate_status,
)

_PARSED_DATE_ROWS = (
    f"(SELECT * REPLACE ({ORDER_DATE} AS orderdate) FROM raw_order_lines)"
)
_TOTAL_METRICS = f"{REVENUE_SUM} AS vendas_total, {UNITS_SUM} AS quantidade_total"
_ORDER_METRICS = f"count(DISTINCT numero_pedido) AS top_pedidos, {_TOTAL_METRICS}, count(numero_linha_pedido) AS linhas"

PARSED_DATES = f"""
SELECT ingest_id, orderdate, quarter(orderdate)::INT AS qtr_id, month(orderdate)::INT AS month_id,
    year(orderdate)::INT AS year_id
FROM {_PARSED_DATE_ROWS}"""

ROWS_WITH_ORDER = "SELECT * FROM raw_order_lines WHERE ordernumber IS NOT NULL"

LATEST_BY_ORDER_LINE = f"""
{ROWS_WITH_ORDER} QUALIFY row_number() OVER (PARTITION BY ordernumber, orderlinenumber ORDER BY {NEWEST_FIRST}) = 1"""

LATEST_BY_DATE_AND_LINE = f"""
SELECT * FROM {_PARSED_DATE_ROWS} WHERE ordernumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY orderdate, orderlinenumber ORDER BY {NEWEST_FIRST}) = 1"""

TRANSLATED_STATUSES = (
    f"SELECT ingest_id, {translate_status('status')} AS status FROM raw_order_lines"
)
TRANSLATED_UPPER_STATUSES = f"SELECT ingest_id, {translate_status('upper(status)')} AS status FROM raw_order_lines"

LINE_AMOUNTS = (
    f"SELECT ingest_id, {LINE_AMOUNT} AS vendas_calculado FROM raw_order_lines"
)
UNROUNDED_LINE_AMOUNTS = "SELECT ingest_id, quantityordered * priceeach AS vendas_calculado FROM raw_order_lines"

RENAMED_ROWS = """
SELECT ingest_id, ordernumber AS numero_pedido, quantityordered AS quantidade_pedida, priceeach AS preco_unitario,
    orderlinenumber AS numero_linha_pedido, sales AS vendas, orderdate AS data_pedido, status AS status_pedido,
    qtr_id AS trimestre, month_id AS mes, year_id AS ano
FROM raw_order_lines"""

POSITIVE_LINES = f"""
SELECT {NOTEBOOK_COLUMNS} FROM stored_order_lines
WHERE vendas > 0 AND vendas_calculado > 0 AND NOT isnan(vendas) AND NOT isnan(vendas_calculado)"""

SALES_BY_YEAR = f"SELECT ano, {_TOTAL_METRICS}, count(*) AS linhas FROM stored_order_lines GROUP BY ano"
SALES_BY_STATUS = f"SELECT status_pedido, {_TOTAL_METRICS}, count(*) AS total_pedidos FROM stored_order_lines GROUP BY 1"
BUSIEST_MONTHS = (
    f"SELECT ano, mes, {_ORDER_METRICS} FROM stored_order_lines GROUP BY ano, mes"
)
SALES_BY_MONTH = (
    f"SELECT ano, mes, {_TOTAL_METRICS} FROM stored_order_lines GROUP BY ano, mes"
)
ORDERS_BY_STATUS = f"""
SELECT status_pedido, count(DISTINCT numero_pedido) AS total_pedidos, {_TOTAL_METRICS} FROM stored_order_lines GROUP BY 1"""
ORDERS_BY_YEAR = f"SELECT ano, {_ORDER_METRICS} FROM stored_order_lines GROUP BY ano"
