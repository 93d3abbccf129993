"""DuckDB SQL reference queries for ``plans.quality``."""

from orderflow.plans.common_sql import (
    INVALID_NUMERIC_FIELDS,
    CSV_FILES,
    CSV_RECORDS,
    EXPECTED_COLUMNS,
    KNOWN_STATUSES,
    NARROWEST_TYPE,
    NEWEST_FIRST,
    ORDER_DATE,
    SOURCE_COLUMNS,
    round_to_cents,
    changed_columns,
    clean_raw,
    to_decimal,
    fitting,
    outsize,
    keys_match,
)

INFERRED_TYPES = f"""
WITH headers AS (
    SELECT file_id, generate_subscripts(header, 1) AS field_no, unnest(header) AS column_name FROM ({CSV_FILES})),
filled AS (
    SELECT * FROM (
        SELECT file_id, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field FROM ({CSV_RECORDS}))
    WHERE field <> '')
SELECT file_id, field_no::INT AS field_no, column_name,
    {NARROWEST_TYPE} AS inferred_type,
    count(field) AS filled_count
FROM headers LEFT JOIN filled USING (file_id, field_no)
GROUP BY 1, 2, 3"""

SCHEMA_DRIFT = f"""
WITH files AS (SELECT file_id, names FROM ({CSV_FILES}) WHERE names IS NOT NULL),
found AS (
    SELECT DISTINCT file_id, column_name, list_position(names, column_name) AS field_no
    FROM (SELECT *, unnest(names) AS column_name FROM files))
SELECT file_id, column_name, 'missing' AS drift, 0::BIGINT AS bad_values
FROM files JOIN {EXPECTED_COLUMNS} ON NOT list_contains(names, column_name)
UNION ALL
SELECT file_id, column_name, 'added', 0 FROM found ANTI JOIN {EXPECTED_COLUMNS} USING (column_name)
UNION ALL
SELECT file_id, column_name, 'moved', 0 FROM found JOIN {EXPECTED_COLUMNS} USING (column_name)
QUALIFY rank() OVER (PARTITION BY file_id ORDER BY field_no) <> rank() OVER (PARTITION BY file_id ORDER BY place)
UNION ALL
SELECT file_id, column_name, 'retyped', count(*) FROM ({INVALID_NUMERIC_FIELDS}) GROUP BY 1, 2"""

DUPLICATE_FILES = f"""
SELECT file_id,
    first(file_id) OVER (PARTITION BY lines[1], list_sort(lines[2:]) ORDER BY arrived_at, file_id) AS original_file_id,
    original_file_id <> file_id AS is_resent, len(lines) - 1 AS record_count
FROM ({CSV_FILES}) WHERE len(lines) > 1"""

MALFORMED_RECORDS = f"""
SELECT file_id, record_no,
    CASE WHEN len(fields) < len(names) THEN 'too_few_fields' WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN leftmost IS NOT NULL THEN 'bad_number' END AS reason,
    CASE WHEN reason = 'bad_number' THEN leftmost END AS bad_column, record_text
FROM ({CSV_RECORDS})
LEFT JOIN (SELECT file_id, record_no, arg_min(column_name, field_no) AS leftmost FROM ({INVALID_NUMERIC_FIELDS}) GROUP BY 1, 2)
USING (file_id, record_no)
WHERE reason IS NOT NULL"""

FAILED_RULES = f"""concat_ws(',',
    if(ordernumber IS NULL, 'no_order', NULL),
    if(orderlinenumber IS NULL, 'no_line', NULL),
    if({ORDER_DATE} IS NULL, 'bad_date', NULL),
    if(upper(status) IN ({KNOWN_STATUSES}), NULL, 'bad_status'),
    if(quantityordered > 0, NULL, 'bad_quantity'),
    if(priceeach > 0 AND isfinite(priceeach), NULL, 'bad_price'),
    if(sales > 0 AND isfinite(sales), NULL, 'bad_sales'))"""

INVALID_RAW_ROWS = f"""
SELECT ingest_id, file_id, ordernumber, orderlinenumber, {FAILED_RULES} AS reasons
FROM raw_order_lines WHERE reasons <> ''"""

AMOUNT_MISMATCHES = f"""
SELECT ingest_id, ordernumber, orderlinenumber, sales, {round_to_cents("product")} + large_product AS computed,
    {round_to_cents("gap")} + large_gap AS difference
FROM (
    SELECT *, round(quantityordered * {fitting("priceeach")}, 2) AS product, {fitting("sales")} - product AS gap,
        quantityordered * {outsize("priceeach")} AS large_product, {outsize("sales")} - large_product AS large_gap
    FROM raw_order_lines)
WHERE abs(difference) > 0.01"""

DUPLICATE_KEYS = """
SELECT ordernumber, orderlinenumber, count(*) AS row_count, count(DISTINCT file_id) AS deliveries,
    count(DISTINCT row(quantityordered, priceeach, sales, orderdate, status)) AS variants,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM raw_order_lines WHERE ordernumber IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

DEDUP_RULE_DIFFERENCES = f"""
SELECT year(order_day)::INT AS ano, month(order_day)::INT AS mes,
    count(*) FILTER (by_order) AS kept_by_order, count(*) FILTER (by_date) AS kept_by_date,
    count(*) FILTER (by_order AND NOT by_date) AS lost, count(*) FILTER (by_date AND NOT by_order) AS extra
FROM (
    SELECT {ORDER_DATE} AS order_day,
        row_number() OVER (PARTITION BY ordernumber, orderlinenumber ORDER BY {NEWEST_FIRST}) = 1 AS by_order,
        row_number() OVER (PARTITION BY order_day, orderlinenumber ORDER BY {NEWEST_FIRST}) = 1 AS by_date
    FROM raw_order_lines WHERE ordernumber IS NOT NULL)
GROUP BY 1, 2"""

DATE_ERRORS = f"""
SELECT date_trunc('month', arrived_at)::DATE AS arrival_month,
    CASE WHEN coalesce(orderdate, '') = '' THEN 'missing' WHEN order_day IS NULL THEN 'unreadable'
        WHEN contains(orderdate, '/') THEN 'month_first' ELSE 'iso' END AS date_form,
    count(*) AS row_count, count(order_day) FILTER (bad_year) AS wrong_year,
    count(order_day) FILTER (bad_quarter) AS wrong_quarter, count(order_day) FILTER (bad_month) AS wrong_month,
    count(order_day) FILTER (bad_year OR bad_quarter OR bad_month) AS wrong_any
FROM (
    SELECT *, {ORDER_DATE} AS order_day, year_id IS DISTINCT FROM year(order_day) AS bad_year,
        qtr_id IS DISTINCT FROM quarter(order_day) AS bad_quarter,
        month_id IS DISTINCT FROM month(order_day) AS bad_month
    FROM raw_order_lines)
GROUP BY 1, 2"""

DATE_REPAIRS = f"""
WITH dated AS (
    SELECT *, {ORDER_DATE} AS order_day,
        CASE WHEN ordernumber NOTNULL AND count(DISTINCT order_day) OVER same_order = 1
            THEN min(order_day) OVER same_order END AS by_order
    FROM raw_order_lines WINDOW same_order AS (PARTITION BY ordernumber)),
readings AS (
    SELECT *, replace(split_part(orderdate, ' ', 1), '.', '/') AS written,
        list_filter(
            [try_strptime(written, '%m/%d/%Y'), try_strptime(written, '%d/%m/%Y'),
                try_strptime(written, '%m/%d/%y'), try_strptime(written, '%d/%m/%y')],
            lambda reading: month(reading) = month_id AND year_id >= 1000 AND (year(reading) = year_id
                OR regexp_matches(written, '/[0-9][0-9]$') AND year(reading) % 100 = year_id % 100))[1] AS fitting,
        try(make_date(year_id, month_id, day(fitting))) AS by_text
    FROM dated WHERE order_day IS NULL)
SELECT ingest_id, ordernumber, orderdate, coalesce(by_text, by_order) AS suggested_date,
    CASE WHEN by_text NOTNULL THEN 'text' WHEN by_order NOTNULL THEN 'order' END AS basis
FROM readings"""

DELIVERY_EFFECTS = """
SELECT file_id, count(*) AS row_count, count(*) FILTER (is_keyed AND place = 1) AS new_rows,
    count(*) FILTER (is_keyed AND place > 1 AND differs) AS changed_rows,
    count(*) FILTER (is_keyed AND place > 1 AND NOT differs) AS repeated_rows,
    count(*) FILTER (NOT is_keyed) AS keyless_rows
FROM (
    SELECT file_id, ordernumber NOTNULL AND orderlinenumber NOTNULL AS is_keyed, row_number() OVER by_arrival AS place,
        row(quantityordered, priceeach, orderdate, upper(status)) AS content,
        content IS DISTINCT FROM lag(content) OVER by_arrival AS differs
    FROM raw_order_lines
    WINDOW by_arrival AS (PARTITION BY ordernumber, orderlinenumber ORDER BY arrived_at, ingest_id))
GROUP BY file_id"""

# DuckDB computes Levenshtein distance in bytes, so first replace non-ASCII characters with '?', which no status has.
STATUS_SPELLINGS = f"""
SELECT *, coalesce(upper(status) IN ({KNOWN_STATUSES}), false) AS is_known, (
    SELECT known FROM (
        SELECT known, levenshtein(regexp_replace(trim(upper(status), ' '), '[^[:ascii:]]', '?', 'g'), known) AS edits
        FROM unnest([{KNOWN_STATUSES}]) vocabulary(known))
    WHERE edits <= 2 ORDER BY edits, known LIMIT 1) AS suggestion
FROM (
    SELECT status, count(*) AS row_count, count(DISTINCT ordernumber) AS order_count
    FROM raw_order_lines GROUP BY status)"""

OVERLAPPING_DELIVERIES = f"""
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size FROM (
        SELECT DISTINCT file_id, dense_rank() OVER (ORDER BY {SOURCE_COLUMNS}) AS record
        FROM raw_order_lines WHERE ordernumber IS NOT NULL))
SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS shared_records,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM records a JOIN records b ON a.record = b.record AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size HAVING similarity >= 0.5"""

DELIVERY_GROUPS = f"""
WITH RECURSIVE pairs AS ({OVERLAPPING_DELIVERIES}),
links AS (SELECT file_a, file_b FROM pairs UNION ALL SELECT file_b, file_a FROM pairs),
reach(file_id, reached) AS (
    SELECT DISTINCT file_id, file_id FROM raw_order_lines
    UNION SELECT file_id, file_b FROM reach JOIN links ON file_a = reached)
SELECT file_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY file_id"""

_ROUNDED_COLUMNS = f"* REPLACE (coalesce({round_to_cents(to_decimal('vendas_calculado'))}, vendas_calculado) AS vendas_calculado)"
LAYER_MISMATCHES = f"""
WITH wanted AS (SELECT {_ROUNDED_COLUMNS} FROM ({clean_raw()})),
held AS (SELECT {_ROUNDED_COLUMNS} FROM stored_order_lines),
compared AS (
    SELECT coalesce(wanted.numero_pedido, held.numero_pedido) AS numero_pedido,
        coalesce(wanted.numero_linha_pedido, held.numero_linha_pedido) AS numero_linha_pedido,
        count(held.numero_pedido) AS stored_rows, count(wanted.numero_pedido) AS expected_rows,
        {changed_columns("bool_or(held.{0} IS DISTINCT FROM wanted.{0})")} AS changed
    FROM wanted FULL JOIN held ON {keys_match("wanted", "held")} GROUP BY 1, 2)
SELECT numero_pedido, numero_linha_pedido,
    CASE WHEN stored_rows = 0 THEN 'not_loaded' WHEN expected_rows = 0 THEN 'not_in_raw'
        WHEN stored_rows > 1 THEN 'repeated' WHEN changed <> '' THEN 'differs' END AS finding,
    stored_rows, CASE WHEN finding = 'differs' THEN changed END AS changed_columns
FROM compared WHERE finding IS NOT NULL"""

MISSING_LINE_NUMBERS = """
SELECT numero_pedido, lag(line, 1, 0) OVER (PARTITION BY numero_pedido ORDER BY line) + 1 AS gap_from,
    line - 1 AS gap_to, line - gap_from AS missing_lines
FROM (SELECT DISTINCT numero_pedido, numero_linha_pedido AS line FROM stored_order_lines WHERE line >= 1)
QUALIFY missing_lines > 0"""

DUPLICATE_ORDERS = """
SELECT numero_pedido, min(numero_pedido) OVER alike AS first_order, count(*) OVER alike AS group_size,
    len(content) AS linhas
FROM (
    SELECT numero_pedido, list_sort(list(DISTINCT member)) AS content FROM (
        SELECT numero_pedido,
            dense_rank() OVER (ORDER BY numero_linha_pedido, data_pedido, quantidade_pedida, preco_unitario) AS member
        FROM stored_order_lines)
    GROUP BY numero_pedido)
WHERE len(content) > 1 WINDOW alike AS (PARTITION BY content) QUALIFY group_size > 1"""

PRICE_OUTLIERS = """
WITH priced AS (
    SELECT *, ln(preco_unitario) AS x FROM stored_order_lines WHERE preco_unitario > 0 AND isfinite(preco_unitario)),
centred AS (SELECT *, x - median(x) OVER (PARTITION BY ano, mes) AS deviation FROM priced)
SELECT numero_pedido, numero_linha_pedido, ano, mes, preco_unitario,
    0.6745 * deviation / nullif(median(abs(deviation)) OVER (PARTITION BY ano, mes), 0) AS score
FROM centred QUALIFY abs(score) > 3.5"""

AMOUNT_FACTORS = f"""
SELECT ano,
    CASE WHEN reported > 0 AND computed > 0 THEN TRY_CAST((200 * reported + computed) // (2 * computed) AS BIGINT)
        ELSE TRY_CAST(floor(whole_reported / whole_computed * 100 + 0.5) AS BIGINT) END AS factor_percent,
    count(*) AS linhas, count(DISTINCT numero_pedido) AS pedidos,
    sum(reported - computed) / 100 + sum({outsize("vendas")} - {outsize("vendas_calculado")}) AS gap_total,
    count(*) / sum(count(*)) OVER (PARTITION BY ano) AS line_share
FROM (
    SELECT *, (100 * round({fitting("vendas")}, 2))::HUGEINT AS reported,
        (100 * round({fitting("vendas_calculado")}, 2))::HUGEINT AS computed,
        reported / 100 + {outsize("vendas")} AS whole_reported,
        computed / 100 + {outsize("vendas_calculado")} AS whole_computed
    FROM stored_order_lines)
WHERE whole_reported > 0 AND whole_computed > 0 GROUP BY 1, 2"""
