"""DuckDB SQL equivalents of the plans in ``plans.upkeep``."""

from orderflow.plans.common_sql import (
    CLEAN_COLUMNS,
    NEWEST_FIRST,
    REVENUE_SUM,
    UNITS_SUM,
    changed_columns,
    clean_raw,
    money_sum,
    revenue_where,
    keys_match,
)
from orderflow.plans.layers_sql import MERGED_LINES
from orderflow.plans.quality_sql import (
    DATE_REPAIRS,
    FAILED_RULES,
    INVALID_RAW_ROWS,
    STATUS_SPELLINGS,
)


def _table_after(batch_filter: str) -> str:
    return f"""
    WITH winners AS (
        SELECT {CLEAN_COLUMNS}, canal FROM staged_order_lines WHERE {batch_filter}
        QUALIFY row_number() OVER (
            PARTITION BY numero_pedido, numero_linha_pedido ORDER BY batch_no DESC, change_id DESC) = 1)
    SELECT * FROM winners
    UNION ALL SELECT *, NULL FROM stored_order_lines held ANTI JOIN winners ON {keys_match("held", "winners")}"""


_BATCHES = "(SELECT DISTINCT batch_no AS batch FROM staged_order_lines)"

LINES_AFTER_ALL_BATCHES = _table_after("true")
LINES_AFTER_THIRD_BATCH = (
    f"SELECT {CLEAN_COLUMNS} FROM ({_table_after('batch_no <= 3')})"
)

MONTHS_AFTER_EACH_BATCH = f"""
SELECT batch AS batch_no, ano, mes, {REVENUE_SUM} AS vendas_total, {UNITS_SUM} AS quantidade_total,
    count(*) AS linhas, count(DISTINCT numero_pedido) AS pedidos
FROM {_BATCHES}, LATERAL ({_table_after("batch_no <= batch")})
GROUP BY batch, ano, mes"""

CHANGE_FEED = f"""
WITH new AS (
    SELECT * FROM staged_order_lines
    QUALIFY row_number() OVER (PARTITION BY batch_no, numero_pedido, numero_linha_pedido ORDER BY change_id DESC) = 1),
old AS (SELECT * FROM {_BATCHES}, LATERAL ({_table_after("batch_no < batch")})),
compared AS (
    SELECT batch_no, new.numero_pedido, new.numero_linha_pedido, count(batch) AS rows_before,
        {changed_columns("bool_or(batch IS NOT NULL AND old.{0} IS DISTINCT FROM new.{0})")} AS changed_columns,
        {money_sum("old.vendas_calculado")} AS amount_before, min(new.vendas_calculado) AS amount_after
    FROM new LEFT JOIN old ON batch = batch_no AND {keys_match("old", "new")}
    GROUP BY 1, 2, 3)
SELECT batch_no, numero_pedido, numero_linha_pedido,
    CASE WHEN rows_before = 0 THEN 'insert' WHEN rows_before = 1 AND changed_columns = '' THEN 'unchanged'
        ELSE 'update' END AS change_kind,
    changed_columns, rows_before, amount_before, amount_after
FROM compared"""

MERGE_CONFLICTS = f"""
SELECT batch_no, numero_pedido, numero_linha_pedido, source_rows, target_rows, source_versions
FROM (
    SELECT batch_no, numero_pedido, numero_linha_pedido, count(*) AS source_rows,
        count(DISTINCT row({CLEAN_COLUMNS})) AS source_versions
    FROM staged_order_lines GROUP BY 1, 2, 3 HAVING count(*) > 1)
JOIN (SELECT numero_pedido, numero_linha_pedido, count(*) AS target_rows FROM stored_order_lines GROUP BY 1, 2)
USING (numero_pedido, numero_linha_pedido)"""

MERGE_IMPACT = f"""
SELECT ano, mes, count(*) FILTER (NOT is_merged) AS rows_before, count(*) FILTER (is_merged) AS rows_after,
    {revenue_where("NOT is_merged")} AS revenue_before,
    {revenue_where("is_merged")} AS revenue_after
FROM (SELECT *, false AS is_merged FROM stored_order_lines UNION ALL SELECT *, true FROM ({MERGED_LINES}))
GROUP BY ano, mes"""

BACKFILLED_LINES = f"""
WITH replacement AS (SELECT * FROM ({clean_raw()}) WHERE ano = 2023)
SELECT * FROM replacement
UNION ALL
SELECT * FROM stored_order_lines held ANTI JOIN replacement ON {keys_match("held", "replacement")}
WHERE held.ano IS DISTINCT FROM 2023"""

DEDUP_COUNTS = f"""
SELECT ano, mes, count(*) AS rows_before, count(*) FILTER (NOT is_copy) AS rows_after,
    count(DISTINCT numero_pedido) FILTER (is_copy) AS orders_affected,
    {revenue_where("is_copy")} AS overstated
FROM (SELECT *, row_number() OVER (PARTITION BY {CLEAN_COLUMNS}) > 1 AS is_copy FROM stored_order_lines)
GROUP BY ano, mes"""

RAW_AND_ARCHIVED_ROWS = f"""
SELECT *, if(
    (ordernumber IS NULL OR row_number() OVER (PARTITION BY ordernumber, orderlinenumber ORDER BY {NEWEST_FIRST}) > 1)
        AND arrived_at < max(arrived_at) OVER () - INTERVAL 180 DAYS,
    'archive', 'raw') AS kept_in
FROM raw_order_lines"""

_LINEAGE_COLUMNS = (
    "numero_pedido, numero_linha_pedido, vendas_calculado, ingest_id, file_id"
)
WITHDRAWN_LINES = f"""
WITH faulty AS (SELECT file_id FROM raw_order_lines WHERE isfinite(priceeach) AND priceeach > 1000),
was AS (SELECT * FROM ({clean_raw(columns=_LINEAGE_COLUMNS)}) SEMI JOIN faulty USING (file_id)),
remains AS ({clean_raw("(FROM raw_order_lines ANTI JOIN faulty USING (file_id))", columns=_LINEAGE_COLUMNS)})
SELECT was.numero_pedido, was.numero_linha_pedido, if(remains.ingest_id IS NULL, 'deleted', 'restored') AS action,
    was.ingest_id AS withdrawn_ingest_id, remains.ingest_id AS restored_ingest_id,
    was.vendas_calculado AS amount_before, remains.vendas_calculado AS amount_after
FROM was LEFT JOIN remains ON {keys_match("was", "remains")}"""

REPLAYED_ROWS = f"""
WITH repaired AS (
    SELECT raw.* REPLACE (
        coalesce(suggested_date::VARCHAR, raw.orderdate) AS orderdate,
        coalesce(if(reasons LIKE '%bad_status%', suggestion, NULL), raw.status) AS status), reasons AS reasons_before
    FROM raw_order_lines raw
    JOIN ({INVALID_RAW_ROWS}) invalid ON invalid.ingest_id = raw.ingest_id
    LEFT JOIN ({DATE_REPAIRS}) dates ON dates.ingest_id = raw.ingest_id
    LEFT JOIN ({STATUS_SPELLINGS}) spellings ON spellings.status = raw.status)
SELECT ingest_id, orderdate, status, reasons_before, {FAILED_RULES} AS reasons_after, reasons_after = '' AS released
FROM repaired"""
