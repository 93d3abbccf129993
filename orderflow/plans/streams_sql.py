"""DuckDB SQL queries that reproduce the final results of ``plans.streams``."""

from orderflow.plans.common_sql import (
    CLEAN_COLUMNS,
    OPEN_STATUSES,
    ORDER_DATE,
    REVENUE_SUM,
    SOURCE_COLUMNS,
    UNITS_SUM,
    clean_raw,
)

CLEAN_LINES_WITH_ARRIVAL = clean_raw(columns=f"{CLEAN_COLUMNS}, ingest_id, arrived_at")

DISTINCT_RECORDS = f"SELECT DISTINCT {SOURCE_COLUMNS} FROM raw_order_lines"

STATUS_TOTALS = f"""
SELECT status_pedido, count(*) AS linhas, count(DISTINCT numero_pedido) AS total_pedidos, {REVENUE_SUM} AS vendas_total,
    {UNITS_SUM} AS quantidade_total
FROM (
    SELECT * FROM staged_order_lines
    QUALIFY row_number() OVER (
        PARTITION BY numero_pedido, numero_linha_pedido ORDER BY batch_no DESC, change_id DESC) = 1)
GROUP BY status_pedido"""

QUALITY_WINDOWS = f"""
SELECT window_start, count(*) AS row_count, count(*) FILTER (ordernumber IS NULL) AS no_order,
    count(*) FILTER (order_day IS NULL) AS bad_date,
    count(*) FILTER (ordernumber IS NULL OR order_day IS NULL) AS faulty,
    faulty * 100 > row_count * 3 AS alert
FROM (
    SELECT ordernumber, {ORDER_DATE} AS order_day, (arrived_at::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start
    FROM raw_order_lines)
GROUP BY window_start"""

CORRECTIONS = """
SELECT ingest_id, ordernumber, orderlinenumber, quantityordered, priceeach,
    bool_and(quantidade_pedida IS DISTINCT FROM quantityordered) AS quantity_changed,
    bool_and(preco_unitario IS DISTINCT FROM priceeach) AS price_changed
FROM raw_order_lines JOIN stored_order_lines ON numero_pedido = ordernumber AND numero_linha_pedido = orderlinenumber
GROUP BY 1, 2, 3, 4, 5 HAVING quantity_changed OR price_changed"""

STALLED_ORDERS = f"""
SELECT ordernumber, arrived_at AS stalled_since, status,
    lead(arrived_at) OVER (PARTITION BY ordernumber ORDER BY arrived_at) AS resumed_at
FROM (
    SELECT ordernumber, arrived_at, upper(first(status ORDER BY ingest_id DESC)) AS status
    FROM raw_order_lines WHERE ordernumber IS NOT NULL GROUP BY 1, 2)
QUALIFY status IN ({OPEN_STATUSES})
    AND coalesce(resumed_at, (SELECT max(arrived_at) FROM raw_order_lines)) > arrived_at + INTERVAL 720 HOUR"""

DISPUTES_WITH_SHIPMENTS = """
SELECT dispute.ingest_id, dispute.ordernumber, dispute.orderlinenumber, dispute.arrived_at AS disputed_at,
    max(shipment.arrived_at) AS shipped_at
FROM raw_order_lines dispute
LEFT JOIN (FROM raw_order_lines WHERE upper(status) = 'SHIPPED') shipment
    ON shipment.ordernumber = dispute.ordernumber AND shipment.orderlinenumber = dispute.orderlinenumber
    AND shipment.arrived_at BETWEEN dispute.arrived_at - INTERVAL 720 HOUR AND dispute.arrived_at
WHERE upper(dispute.status) = 'DISPUTED' AND dispute.ordernumber IS NOT NULL AND dispute.orderlinenumber IS NOT NULL
GROUP BY 1, 2, 3, 4"""
