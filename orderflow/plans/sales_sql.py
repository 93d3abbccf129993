"""DuckDB SQL equivalents of the plans in ``plans.sales``."""

from orderflow.plans.common_sql import (
    NEWEST_FIRST,
    OPEN_STATUSES,
    ORDER_DATE,
    REVENUE_SUM,
    UNITS_SUM,
    round_to_cents,
    clean_raw,
    fitting,
    money_sum,
    outsize,
    revenue_where,
    keys_match,
)

_FITTING_SUM = f"round(sum({fitting('vendas_calculado')}), 2)"
_OUTSIZE_SUM = f"sum({outsize('vendas_calculado')})"
_COMPLETE_KEY_ROWS = """(SELECT * REPLACE (upper(status) AS status) FROM raw_order_lines
    WHERE ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL)"""
_ARRIVAL_WINDOW = "by_arrival AS (PARTITION BY ordernumber, orderlinenumber ORDER BY arrived_at, ingest_id)"

TOP_ORDERS = f"""
SELECT ano, mes,
    row_number() OVER (PARTITION BY ano, mes ORDER BY {REVENUE_SUM} DESC NULLS LAST, numero_pedido)::INT AS sort_rank,
    numero_pedido, {REVENUE_SUM} AS vendas_total, {UNITS_SUM} AS quantidade_total, count(numero_linha_pedido) AS linhas
FROM stored_order_lines GROUP BY ano, mes, numero_pedido QUALIFY sort_rank <= 10"""

ORDER_TOTALS = f"""
SELECT numero_pedido, count(numero_linha_pedido) AS linhas, {REVENUE_SUM} AS vendas_total, {UNITS_SUM} AS quantidade_total,
    min(data_pedido) AS first_date, max(data_pedido) AS last_date, count(DISTINCT status_pedido) AS status_count,
    first(status_pedido ORDER BY status_rows DESC, status_pedido) FILTER (status_pedido IS NOT NULL) AS main_status
FROM (SELECT *, count(*) OVER (PARTITION BY numero_pedido, status_pedido) AS status_rows FROM stored_order_lines)
GROUP BY numero_pedido"""

ORDER_VALUE_PERCENTILES = f"""
SELECT ano, trimestre, count(*) AS pedidos, avg(amount) AS mean_value, quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90, quantile_cont(amount, 0.99) AS p99
FROM (SELECT ano, trimestre, {REVENUE_SUM} AS amount FROM stored_order_lines GROUP BY ano, trimestre, numero_pedido)
WHERE amount IS NOT NULL GROUP BY ano, trimestre"""

ABC_CLASSES = f"""
WITH orders AS (
    SELECT numero_pedido, {_FITTING_SUM} AS amount, {_OUTSIZE_SUM} AS large, {REVENUE_SUM} AS vendas_total
    FROM stored_order_lines GROUP BY numero_pedido)
SELECT numero_pedido, vendas_total, sort_rank,
    ((ahead + amount)::DOUBLE + (large_ahead + large)) / (whole::DOUBLE + all_large) AS cumulative_share,
    CASE WHEN (ahead * 100 - whole * 80)::DOUBLE < all_large * 80 - large_ahead * 100 THEN 'A'
        WHEN (ahead * 100 - whole * 95)::DOUBLE < all_large * 95 - large_ahead * 100 THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER largest_first AS sort_rank,
        sum(amount) OVER largest_first - amount AS ahead, sum(amount) OVER () AS whole,
        sum(large) OVER largest_first - large AS large_ahead, sum(large) OVER () AS all_large
    FROM orders WHERE vendas_total > 0
    WINDOW largest_first AS (ORDER BY vendas_total DESC, amount DESC, numero_pedido))"""

SALES_ROLLUP = f"""
SELECT CASE grouping(ano, trimestre, mes) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
        ELSE 'all' END AS period_level,
    grouping(status_pedido) = 0 AS by_status, ano, trimestre, mes, status_pedido, {REVENUE_SUM} AS vendas_total,
    {UNITS_SUM} AS quantidade_total, count(*) AS linhas, count(DISTINCT numero_pedido) AS pedidos
FROM stored_order_lines GROUP BY ROLLUP (ano, trimestre, mes), ROLLUP (status_pedido) HAVING count(*) > 0"""

_CLEAN_STATUSES = (
    "'ENVIADO', 'CANCELADO', 'EM PROCESSAMENTO', 'RESOLVIDO', 'EM DISPUTA', 'EM ESPERA'"
)
STATUS_MIX = f"""
SELECT ano, mes,
    {revenue_where("status_pedido = 'ENVIADO'")} AS enviado,
    {revenue_where("status_pedido = 'CANCELADO'")} AS cancelado,
    {revenue_where("status_pedido = 'EM PROCESSAMENTO'")} AS em_processamento,
    {revenue_where("status_pedido = 'RESOLVIDO'")} AS resolvido,
    {revenue_where("status_pedido = 'EM DISPUTA'")} AS em_disputa,
    {revenue_where("status_pedido = 'EM ESPERA'")} AS em_espera,
    {revenue_where(f"coalesce(status_pedido, '') NOT IN ({_CLEAN_STATUSES})")} AS outros,
    {revenue_where("status_pedido IS DISTINCT FROM 'CANCELADO'")} AS net_revenue,
    count(DISTINCT numero_pedido) FILTER (status_pedido = 'CANCELADO') / count(DISTINCT numero_pedido)
        AS cancelled_order_share
FROM stored_order_lines GROUP BY ano, mes"""

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT date_trunc('month', data_pedido)::DATE AS month_start, coalesce({_FITTING_SUM}, 0) AS amount,
        coalesce({_OUTSIZE_SUM}, 0) AS large, coalesce({REVENUE_SUM}, 0) AS total
    FROM stored_order_lines WHERE data_pedido IS NOT NULL GROUP BY 1)
SELECT own.month_start, own.total AS vendas_total,
    {round_to_cents("sum(own.amount) OVER this_year")} + sum(own.large) OVER this_year AS year_to_date,
    ((own.amount - last_month.amount)::DOUBLE + (own.large - last_month.large)) / nullif(last_month.total, 0)
        AS month_growth,
    ((own.amount - last_year.amount)::DOUBLE + (own.large - last_year.large)) / nullif(last_year.total, 0)
        AS year_growth
FROM months own
LEFT JOIN months last_month ON last_month.month_start = own.month_start - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.month_start = own.month_start - INTERVAL 1 YEAR
WINDOW this_year AS (PARTITION BY year(own.month_start) ORDER BY own.month_start)"""

DAILY_TREND = f"""
WITH calendar AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS order_day
    FROM (SELECT DISTINCT year(data_pedido) AS y FROM stored_order_lines))
SELECT order_day, {revenue_where("data_pedido = order_day")} AS vendas_total,
    {revenue_where("data_pedido > order_day - 7")} AS revenue_7d, {revenue_where("true")} AS revenue_28d,
    count(DISTINCT numero_pedido) FILTER (data_pedido = order_day) AS pedidos,
    count(DISTINCT numero_pedido) AS orders_28d
FROM calendar LEFT JOIN stored_order_lines ON data_pedido BETWEEN order_day - 27 AND order_day
GROUP BY order_day"""

LINE_HISTORY = f"""
SELECT ordernumber, orderlinenumber, row_number() OVER by_arrival AS version_no, quantityordered, priceeach,
    orderdate, status, arrived_at AS valid_from, lead(arrived_at) OVER by_arrival AS valid_to
FROM (
    SELECT * FROM {_COMPLETE_KEY_ROWS} WINDOW {_ARRIVAL_WINDOW}
    QUALIFY row(quantityordered, priceeach, orderdate, status)
        IS DISTINCT FROM lag(row(quantityordered, priceeach, orderdate, status)) OVER by_arrival)
WINDOW {_ARRIVAL_WINDOW}"""

STATUS_TRANSITIONS = f"""
WITH stays AS (
    SELECT * FROM {_COMPLETE_KEY_ROWS} WHERE status IS NOT NULL WINDOW {_ARRIVAL_WINDOW}
    QUALIFY status IS DISTINCT FROM lag(status) OVER by_arrival)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT ordernumber) AS order_count,
    avg(duration) AS mean_hours, max(duration) AS max_hours
FROM (
    SELECT ordernumber, status AS from_status, lead(status) OVER by_arrival AS to_status,
        epoch(lead(arrived_at) OVER by_arrival - arrived_at) / 3600 AS duration
    FROM stays WINDOW {_ARRIVAL_WINDOW})
WHERE to_status IS NOT NULL GROUP BY 1, 2"""

DAILY_BACKLOG = f"""
WITH keyed AS (
    SELECT *, arrived_at::DATE AS since, lead(arrived_at::DATE, 1, 'infinity'::DATE) OVER by_arrival AS replaced
    FROM {_COMPLETE_KEY_ROWS} WINDOW {_ARRIVAL_WINDOW}),
grid AS (
    SELECT backlog_day, unnest([{OPEN_STATUSES}]) AS status
    FROM (SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS backlog_day FROM keyed))
SELECT backlog_day, grid.status, count(since) AS open_lines, coalesce(sum(quantityordered), 0)::BIGINT AS open_units
FROM grid LEFT JOIN keyed ON keyed.status = grid.status AND since <= backlog_day AND backlog_day < replaced
GROUP BY 1, 2"""

RESTATEMENTS = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', {ORDER_DATE})::DATE AS month_start FROM raw_order_lines),
closing AS (
    SELECT * FROM months,
        LATERAL ({clean_raw("(FROM raw_order_lines WHERE arrived_at < month_start + INTERVAL 1 MONTH)", NEWEST_FIRST)})
    WHERE date_trunc('month', data_pedido) = month_start),
latest AS (SELECT *, date_trunc('month', data_pedido)::DATE AS month_start FROM ({clean_raw()}) WHERE data_pedido NOTNULL)
SELECT coalesce(closing.month_start, latest.month_start) AS month_start,
    coalesce({money_sum("closing.vendas_calculado")}, 0) AS closing_revenue,
    coalesce({money_sum("latest.vendas_calculado")}, 0) AS final_revenue,
    count(*) FILTER (closing.month_start IS NULL) AS added_lines,
    count(*) FILTER (latest.month_start IS NULL) AS removed_lines,
    count(*) FILTER (closing.month_start = latest.month_start
        AND closing.vendas_calculado IS DISTINCT FROM latest.vendas_calculado) AS changed_lines
FROM closing FULL JOIN latest ON closing.month_start = latest.month_start AND {keys_match("closing", "latest")}
GROUP BY 1"""

ARRIVAL_LAGS = f"""
SELECT arrival_month,
    CASE WHEN delay < 0 THEN 'future' WHEN delay <= 1 THEN '0-1' WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30'
        WHEN delay > 30 THEN '31+' ELSE 'unknown' END AS lag_band,
    count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY arrival_month) AS line_share
FROM (
    SELECT date_trunc('month', arrived_at)::DATE AS arrival_month, arrived_at::DATE - {ORDER_DATE} AS delay
    FROM raw_order_lines WHERE ordernumber IS NOT NULL WINDOW {_ARRIVAL_WINDOW} QUALIFY row_number() OVER by_arrival = 1)
GROUP BY 1, 2"""
