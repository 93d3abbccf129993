"""SQL fragments shared by the plans' DuckDB reference queries.

The queries define each plan's expected result and favor simplicity over scalability. The tests run them
against views named after the dataset's tables and compare the results.
"""

SOURCE_COLUMNS = "ordernumber, quantityordered, priceeach, orderlinenumber, sales, orderdate, status, qtr_id, month_id, year_id"
CLEAN_COLUMNS = (
    "numero_pedido, quantidade_pedida, preco_unitario, numero_linha_pedido, vendas, data_pedido, "
    "status_pedido, trimestre, mes, ano, vendas_calculado"
)
NOTEBOOK_COLUMNS = (
    "numero_pedido, numero_linha_pedido, data_pedido, ano, trimestre, mes, status_pedido, "
    "quantidade_pedida, preco_unitario, vendas, vendas_calculado"
)
KNOWN_STATUSES = (
    "'SHIPPED', 'CANCELLED', 'IN PROCESS', 'RESOLVED', 'DISPUTED', 'ON HOLD'"
)
OPEN_STATUSES = "'IN PROCESS', 'ON HOLD', 'DISPUTED'"
NEWEST_FIRST = "arrived_at DESC, ingest_id DESC"

EXPECTED_COLUMNS = """(VALUES
    (1, 'ordernumber', 'bigint'), (2, 'quantityordered', 'int'), (3, 'priceeach', 'double'),
    (4, 'orderlinenumber', 'bigint'), (5, 'sales', 'double'), (6, 'orderdate', 'string'), (7, 'status', 'string'),
    (8, 'qtr_id', 'int'), (9, 'month_id', 'int'), (10, 'year_id', 'int')
) expected(place, column_name, kind)"""


def to_decimal(amount: str) -> str:
    """Cast a double to a decimal with scale 6, or null on overflow, which DuckDB's cast does not always detect."""
    return f"CASE WHEN abs({amount}) < 1e21 THEN TRY_CAST(({amount})::VARCHAR AS DECIMAL(27, 6)) END"


def fitting(amount: str) -> str:
    """Cast a finite double to a decimal with scale 6, or 0 on overflow."""
    return f"CASE WHEN isfinite({amount}) THEN coalesce({to_decimal(amount)}, 0) END"


def outsize(amount: str) -> str:
    """Return a finite double unchanged if it overflows the decimal used by ``fitting``, otherwise 0."""
    return (
        f"CASE WHEN isfinite({amount}) THEN if(abs({amount}) >= 1e21, {amount}, 0) END"
    )


def round_to_cents(amount: str) -> str:
    """Round a decimal to cents and cast it to a double."""
    return f"round({amount}, 2)::VARCHAR::DOUBLE"


def money_sum(amount: str, where: str = "true", times: str = "1") -> str:
    """Sum finite doubles of any magnitude, each multiplied by the integer ``times``, and round to cents."""
    decimal_sum, overflow_sum = (
        f"sum({times} * {part(amount)}) FILTER ({where})" for part in (fitting, outsize)
    )
    return f"({round_to_cents(decimal_sum)} + {overflow_sum})"


def revenue_where(condition: str) -> str:
    """Sum the revenue of the lines matching ``condition``, defaulting to 0."""
    return f"coalesce({money_sum('vendas_calculado', condition)}, 0)"


REVENUE_SUM = money_sum("vendas_calculado")
UNITS_SUM = "sum(quantidade_pedida)::BIGINT"
LINE_AMOUNT = (
    round_to_cents(f"quantityordered * {fitting('priceeach')}")
    + f" + quantityordered * {outsize('priceeach')}"
)

ORDER_DATE = """CASE
    WHEN regexp_full_match(orderdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
        THEN try_strptime(orderdate, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(orderdate, '%Y-%m-%d')
END::DATE"""


def translate_status(default: str) -> str:
    """Translate ``status`` to Portuguese, falling back to ``default`` for unknown values."""
    return f"""CASE upper(status)
        WHEN 'SHIPPED' THEN 'ENVIADO' WHEN 'CANCELLED' THEN 'CANCELADO' WHEN 'IN PROCESS' THEN 'EM PROCESSAMENTO'
        WHEN 'RESOLVED' THEN 'RESOLVIDO' WHEN 'DISPUTED' THEN 'EM DISPUTA' WHEN 'ON HOLD' THEN 'EM ESPERA'
        ELSE {default} END"""


def _rename_columns(raw_table: str, status: str, amount: str) -> str:
    return f"""SELECT *, ordernumber AS numero_pedido, quantityordered AS quantidade_pedida,
        priceeach AS preco_unitario, orderlinenumber AS numero_linha_pedido, sales AS vendas,
        {ORDER_DATE} AS data_pedido, {status} AS status_pedido, quarter(data_pedido)::INT AS trimestre,
        month(data_pedido)::INT AS mes, year(data_pedido)::INT AS ano, {amount} AS vendas_calculado
    FROM {raw_table} WHERE ordernumber IS NOT NULL"""


def clean_raw(
    raw_table: str = "raw_order_lines",
    order_by: str = NEWEST_FIRST,
    columns: str = CLEAN_COLUMNS,
) -> str:
    """Build a query that cleans and deduplicates raw rows using the production rules."""
    return f"""SELECT {columns} FROM ({_rename_columns(raw_table, translate_status("status"), LINE_AMOUNT)})
    QUALIFY row_number() OVER (PARTITION BY ordernumber, orderlinenumber ORDER BY {order_by}) = 1"""


def clean_raw_notebook(
    raw_table: str = "raw_order_lines", order_by: str = NEWEST_FIRST
) -> str:
    """Build a query that cleans and deduplicates raw rows using the notebook rules."""
    return f"""SELECT {NOTEBOOK_COLUMNS} FROM (
        SELECT * FROM ({_rename_columns(raw_table, translate_status("upper(status)"), "quantityordered * priceeach")})
        QUALIFY row_number() OVER (PARTITION BY data_pedido, orderlinenumber ORDER BY {order_by}) = 1
    ) WHERE vendas > 0 AND vendas_calculado > 0 AND NOT isnan(vendas) AND NOT isnan(vendas_calculado)"""


def keys_match(left: str, right: str) -> str:
    """Build a join condition on the clean table's key, with a null-safe comparison of line numbers."""
    return (
        f"{left}.numero_pedido = {right}.numero_pedido "
        f"AND {left}.numero_linha_pedido IS NOT DISTINCT FROM {right}.numero_linha_pedido"
    )


def changed_columns(predicate: str) -> str:
    """List the clean columns matching ``predicate`` alphabetically. ``{0}`` is the column name placeholder."""
    cases = [
        f"CASE WHEN {predicate.format(name)} THEN '{name}' END"
        for name in sorted(CLEAN_COLUMNS.split(", "))
    ]
    return f"concat_ws(',', {', '.join(cases)})"


def _split_csv_line(line: str) -> str:
    return f"""list_transform(regexp_extract_all(',' || {line}, ',("[^"]*"|[^,]*)', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\\1'))"""


def number(text: str, data_type: str) -> str:
    """Parse a text field as the given numeric type, or null if it is invalid."""
    if data_type == "double":
        pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
        return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite(TRY_CAST({text} AS DOUBLE))
            THEN TRY_CAST({text} AS DOUBLE) END"""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {data_type}) END"


NARROWEST_TYPE = f"""CASE WHEN count(field) = 0 THEN 'string'
    WHEN count({number("field", "int")}) = count(field) THEN 'int'
    WHEN count({number("field", "bigint")}) = count(field) THEN 'bigint'
    WHEN count({number("field", "double")}) = count(field) THEN 'double'
    WHEN bool_and(regexp_full_match(field, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(field AS DATE) NOTNULL)
        THEN 'date'
    ELSE 'string' END"""


def _field_by_name(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


CSV_FILES = f"""
SELECT file_id, arrived_at,
    list_filter(regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n'),
        lambda line: line <> '') AS lines,
    {_split_csv_line("lines[1]")} AS header,
    list_transform(header, lambda name: lower(name)) AS names
FROM landing_files"""

CSV_RECORDS = f"""
SELECT *, {_split_csv_line("record_text")} AS fields FROM (
    SELECT file_id, arrived_at, names, unnest(lines) AS record_text, generate_subscripts(lines, 1) - 1 AS record_no
    FROM ({CSV_FILES})
) WHERE record_no > 0"""

INVALID_NUMERIC_FIELDS = f"""
SELECT * FROM (
    SELECT file_id, record_no, names, unnest(names) AS column_name, unnest(fields) AS field,
        generate_subscripts(names, 1) AS field_no
    FROM ({CSV_RECORDS})
) JOIN {EXPECTED_COLUMNS} USING (column_name)
WHERE field <> '' AND field_no = list_position(names, column_name) AND CASE kind
    WHEN 'int' THEN {number("field", "int")} IS NULL
    WHEN 'bigint' THEN {number("field", "bigint")} IS NULL
    WHEN 'double' THEN {number("field", "double")} IS NULL END"""

LANDED_ROWS = f"""
SELECT file_id, record_no, arrived_at,
    {number(_field_by_name("ordernumber"), "bigint")} AS ordernumber,
    {number(_field_by_name("quantityordered"), "int")} AS quantityordered,
    {number(_field_by_name("priceeach"), "double")} AS priceeach,
    {number(_field_by_name("orderlinenumber"), "bigint")} AS orderlinenumber,
    {number(_field_by_name("sales"), "double")} AS sales,
    {_field_by_name("orderdate")} AS orderdate,
    {_field_by_name("status")} AS status,
    {number(_field_by_name("qtr_id"), "int")} AS qtr_id,
    {number(_field_by_name("month_id"), "int")} AS month_id,
    {number(_field_by_name("year_id"), "int")} AS year_id,
    {_field_by_name("channel")} AS channel,
    {_field_by_name("note")} AS note
FROM ({CSV_RECORDS})"""
