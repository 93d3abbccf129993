"""DuckDB SQL reference queries for ``plans.operations``."""

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

LOG_ENTRIES = rf"""
WITH lines AS (
    SELECT run_id, line_no, regexp_replace(line_text, '\x1b\[[0-9;]*m', '', 'g') AS plain,
        regexp_extract(plain, '(?s)^\[({_TIMESTAMP_PATTERN})\] \[(INFO|WARNING|ERROR)\] (.*)', ['moment', 'severity', 'rest'])
            AS part,
        try_strptime(part['moment'], '%Y-%m-%d %H:%M:%S') AS logged_at
    FROM (SELECT DISTINCT * FROM run_log_lines WHERE line_text IS NOT NULL)),
entries AS (SELECT * FROM lines WHERE logged_at IS NOT NULL),
details AS (
    SELECT entries.run_id, entries.line_no, string_agg(lines.plain, chr(10) ORDER BY lines.line_no) AS detail
    FROM lines ASOF JOIN entries ON lines.run_id = entries.run_id AND lines.line_no > entries.line_no
    WHERE lines.logged_at IS NULL GROUP BY 1, 2)
SELECT run_id, line_no, logged_at, part['severity'] AS log_level, part['rest'] AS message, detail
FROM entries LEFT JOIN details USING (run_id, line_no)"""


def _first_match(pattern: str) -> str:
    return f"arg_min(regexp_extract(message, '{pattern}', 1), line_no) FILTER (regexp_full_match(message, '{pattern}'))"


RUN_OUTCOMES = f"""
SELECT *, CASE WHEN seconds IS NOT NULL AND error_count = 0 THEN 'finished'
    WHEN seconds IS NOT NULL THEN 'finished_with_errors' WHEN error_count > 0 THEN 'failed'
    ELSE 'stopped' END AS outcome
FROM (
    SELECT run_id, {_first_match("Abrindo camada (Bronze|Silver|Gold)")} AS layer, min(logged_at) AS started_at,
        ({_first_match("Leitura trouxe ([0-9]{1,18}) registros")})::BIGINT AS record_count,
        ({_first_match("Camada (?:Bronze|Silver|Gold) encerrada após ([0-9]+[.][0-9]+) segundos")})::DOUBLE AS seconds,
        count(*) FILTER (log_level = 'WARNING') AS warning_count, count(*) FILTER (log_level = 'ERROR') AS error_count
    FROM (SELECT DISTINCT run_id FROM run_log_lines) LEFT JOIN ({LOG_ENTRIES}) USING (run_id) GROUP BY run_id)"""

RECURRING_PROBLEMS = f"""
SELECT log_level, regexp_replace(lower(message), '[0-9]+', '#', 'g') AS template, count(*) AS entry_count,
    count(DISTINCT run_id) AS run_count, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM ({LOG_ENTRIES}) WHERE log_level <> 'INFO' GROUP BY 1, 2"""

SLOW_RUNS = f"""
SELECT run_id, layer, record_count, seconds,
    exp(CASE WHEN count(DISTINCT record_count) OVER same_layer = 1 THEN avg(y) OVER same_layer
        ELSE regr_intercept(y, x) OVER same_layer + x * regr_slope(y, x) OVER same_layer END) AS expected_seconds,
    seconds > 3 * expected_seconds AS is_slow
FROM (
    SELECT *, ln(record_count) AS x, ln(seconds) AS y FROM ({RUN_OUTCOMES})
    WHERE layer IS NOT NULL AND record_count > 0 AND seconds > 0)
WINDOW same_layer AS (PARTITION BY layer)"""

BLOCKED_PERIODS = f"""
WITH events AS (
    SELECT DISTINCT job_name, message, try_strptime(data, '%Y-%m-%d %H:%M:%S') AS moment
    FROM audit_entries WHERE regexp_full_match(data, '{_TIMESTAMP_PATTERN}') AND moment IS NOT NULL)
SELECT refusal.job_name, min(refusal.moment) AS started_at, count(*) AS refusals, success.moment AS recovered_at,
    date_diff('second', started_at, recovered_at) AS blocked_seconds
FROM (FROM events WHERE message = 'schema alterado') refusal
ASOF LEFT JOIN (FROM events WHERE message = 'dados atualizados') success
    ON refusal.job_name = success.job_name AND refusal.moment <= success.moment
GROUP BY refusal.job_name, success.moment"""
