"""DuckDB SQL reference queries for ``plans.layers``."""

from orderflow.plans.common_sql import (
    CLEAN_COLUMNS,
    CSV_RECORDS,
    LANDED_ROWS,
    NARROWEST_TYPE,
    NOTEBOOK_COLUMNS,
    ORDER_DATE,
    REVENUE_SUM,
    SOURCE_COLUMNS,
    UNITS_SUM,
    clean_raw,
    money_sum,
    clean_raw_notebook,
)

_MART_COLUMNS = "mart, ano, mes, status_pedido, vendas_total, quantidade_total, linhas, total_pedidos, top_pedidos"
_NEWEST_RECORD_FIRST = "arrived_at DESC, file_id DESC, record_no DESC"


def _merge_sql(
    source_query: str, columns: str, target: str = "stored_order_lines"
) -> str:
    merge_key = "numero_pedido, numero_linha_pedido"
    return f"""
    WITH source AS ({source_query}),
        target AS (SELECT {columns} FROM {target}),
        sole AS (SELECT * FROM source QUALIFY count(*) OVER (PARTITION BY {merge_key}) = 1)
    SELECT * FROM target ANTI JOIN sole USING ({merge_key})
    UNION ALL SELECT sole.* FROM target JOIN sole USING ({merge_key})
    UNION ALL SELECT * FROM source ANTI JOIN target USING ({merge_key})"""


def production_marts_sql(lines_query: str) -> str:
    """Build a query that unions the production marts computed from the clean order lines in ``lines_query``."""
    totals = f"{REVENUE_SUM} AS vendas_total, {UNITS_SUM} AS quantidade_total"
    return f"""
    WITH lines AS ({lines_query})
    SELECT {_MART_COLUMNS}, sort_rank::INT AS sort_rank FROM (
        SELECT 'vendas_ano' AS mart, ano, {totals}, count(*) AS linhas,
            rank() OVER (ORDER BY ano DESC NULLS LAST) AS sort_rank
        FROM lines GROUP BY ano
        UNION ALL BY NAME
        SELECT 'vendas_status' AS mart, status_pedido, {totals}, count(*) AS total_pedidos,
            rank() OVER (ORDER BY total_pedidos DESC) AS sort_rank
        FROM lines GROUP BY status_pedido
        UNION ALL BY NAME
        SELECT 'top_vendas_' AS mart, ano, mes, {totals}, count(DISTINCT numero_pedido) AS top_pedidos,
            count(numero_linha_pedido) AS linhas, rank() OVER (ORDER BY top_pedidos DESC) AS sort_rank
        FROM lines GROUP BY ano, mes)"""


def _notebook_marts_sql(lines_query: str, revenue_expr: str) -> str:
    totals = f"{revenue_expr} AS vendas_total, {UNITS_SUM} AS quantidade_total"
    return f"""
    WITH lines AS ({lines_query})
    SELECT {_MART_COLUMNS} FROM (
        SELECT 'vendas_por_mes' AS mart, ano, mes, {totals} FROM lines GROUP BY ano, mes
        UNION ALL BY NAME
        SELECT 'vendas_por_status' AS mart, status_pedido, {totals}, count(DISTINCT numero_pedido) AS total_pedidos
        FROM lines GROUP BY status_pedido
        UNION ALL BY NAME
        SELECT 'top_vendas' AS mart, ano, {totals}, count(DISTINCT numero_pedido) AS top_pedidos,
            count(numero_linha_pedido) AS linhas
        FROM lines GROUP BY ano)"""


LOADED_RECORDS = f"SELECT * EXCLUDE (arrived_at) FROM ({LANDED_ROWS})"

_EXISTING_AND_LANDED_ROWS = (
    f"(SELECT * FROM raw_order_lines UNION ALL BY NAME {LANDED_ROWS})"
)
APPENDED_RAW_TABLE = f"SELECT file_id, arrived_at, {SOURCE_COLUMNS}, channel, note FROM {_EXISTING_AND_LANDED_ROWS}"

CLEAN_LINES = clean_raw()
MERGED_LINES = _merge_sql(CLEAN_LINES, CLEAN_COLUMNS)
NOTEBOOK_CLEAN_LINES = clean_raw_notebook()
NOTEBOOK_MERGED_LINES = _merge_sql(NOTEBOOK_CLEAN_LINES, NOTEBOOK_COLUMNS)

MARTS = production_marts_sql("SELECT * FROM stored_order_lines")
NOTEBOOK_MARTS = _notebook_marts_sql("SELECT * FROM stored_order_lines", REVENUE_SUM)

_LANDED_LINES = clean_raw(f"({LANDED_ROWS})", _NEWEST_RECORD_FIRST)
_NON_SUPERSEDED_ROWS = f"""(SELECT * FROM ({LANDED_ROWS}) landed WHERE NOT EXISTS (
    FROM raw_order_lines held
    WHERE held.ordernumber = landed.ordernumber AND held.orderlinenumber IS NOT DISTINCT FROM landed.orderlinenumber
        AND held.arrived_at > landed.arrived_at))"""
LINES_AFTER_NEW_LOAD = _merge_sql(
    clean_raw(_NON_SUPERSEDED_ROWS, _NEWEST_RECORD_FIRST),
    CLEAN_COLUMNS,
    f"({CLEAN_LINES})",
)
MARTS_FROM_LANDED_FILES = production_marts_sql(_LANDED_LINES)
NOTEBOOK_MARTS_FROM_LANDED_FILES = _notebook_marts_sql(
    clean_raw_notebook(f"({LANDED_ROWS})", _NEWEST_RECORD_FIRST),
    money_sum("preco_unitario", times="quantidade_pedida"),
)

_LANDED_FIRST = "record_no IS NOT NULL DESC, arrived_at DESC, ingest_id DESC, file_id DESC, record_no DESC"
MARTS_AFTER_NEXT_RUN = production_marts_sql(
    _merge_sql(clean_raw(_EXISTING_AND_LANDED_ROWS, _LANDED_FIRST), CLEAN_COLUMNS)
)
MARTS_FROM_RAW_ROWS = production_marts_sql(CLEAN_LINES)

INFERRED_VALUES = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT file_id, record_no, names, unnest(names) AS column_name, unnest(fields) AS field,
            generate_subscripts(names, 1) AS field_no
        FROM ({CSV_RECORDS}))
    WHERE field <> '' AND column_name <> '' AND field_no = list_position(names, column_name)
        AND NOT list_contains(string_split('{SOURCE_COLUMNS}', ', '), column_name)),
kinds AS (SELECT column_name, {NARROWEST_TYPE} AS column_type FROM cells GROUP BY 1)
SELECT file_id, record_no, column_name, column_type,
    if(column_type IN ('int', 'bigint'), TRY_CAST(field AS BIGINT), NULL) AS whole_value,
    if(column_type = 'double', TRY_CAST(field AS DOUBLE), NULL) AS double_value,
    if(column_type = 'date', TRY_CAST(field AS DATE), NULL) AS date_value,
    if(column_type = 'string', field, NULL) AS text_value
FROM cells JOIN kinds USING (column_name)"""

_VALID_DELIVERY_ROWS = "(SELECT * FROM raw_order_lines SEMI JOIN (FROM faults WHERE bad_rows = 0) USING (file_id))"
STRICT_LOAD_OUTCOMES = f"""
WITH faults AS (
    SELECT file_id, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
        arg_min(orderdate, ingest_id) FILTER (is_bad) AS first_bad_text
    FROM (SELECT *, ordernumber NOTNULL AND orderdate NOTNULL AND {ORDER_DATE} IS NULL AS is_bad FROM raw_order_lines)
    GROUP BY 1),
loaded AS (SELECT file_id, count(*) AS lines FROM ({clean_raw(_VALID_DELIVERY_ROWS, columns="file_id")}) GROUP BY 1)
SELECT file_id, if(bad_rows > 0, 'held', 'loaded') AS outcome, row_count, bad_rows, first_bad_text,
    coalesce(lines, 0) AS clean_rows
FROM faults LEFT JOIN loaded USING (file_id)"""
