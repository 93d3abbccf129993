"""Job run reports, built from collected console output and the audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    isnotnull,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring,
    when,
)

from orderflow.functions.dates import parse_log_time, seconds_between
from orderflow.jobs.audit import APPLIED, REFUSED
from orderflow.operators.ordered import OrderedGroups
from orderflow.sources.scratch import materialize

_COLOUR_CODE = r"\x1b\[[0-9;]*m"
# A log entry starts with "[yyyy-MM-dd HH:mm:ss] [LEVEL] ".
_ENTRY_START_PATTERN = r"\A\[.{19}\] \[(INFO|WARNING|ERROR)\] "

# Log messages that report a run's layer, input record count and duration.
_LAYER_START_PATTERN = r"\AAbrindo camada (Bronze|Silver|Gold)\z"
_RECORD_COUNT_PATTERN = r"\ALeitura trouxe ([0-9]{1,18}) registros\z"
_LAYER_END_PATTERN = (
    r"\ACamada (?:Bronze|Silver|Gold) encerrada após ([0-9]+\.[0-9]+) segundos\z"
)


def parse_lines(console_logs: DataFrame) -> DataFrame:
    """Deduplicate log lines and strip ANSI colour codes, returning the result as ``text``.

    Lines that start a log entry also get ``logged_at``, ``log_level`` and ``message``.
    """
    text = col("text")
    is_entry = isnotnull("logged_at")
    return (
        console_logs.select("run_id", "line_no", "line_text")
        .distinct()
        .select(
            "run_id",
            "line_no",
            regexp_replace("line_text", _COLOUR_CODE, "").alias("text"),
        )
        .withColumn(
            "logged_at",
            when(
                text.rlike(_ENTRY_START_PATTERN), parse_log_time(substring(text, 2, 19))
            ),
        )
        .withColumn(
            "log_level", when(is_entry, regexp_extract(text, _ENTRY_START_PATTERN, 1))
        )
        .withColumn(
            "message", when(is_entry, regexp_replace(text, _ENTRY_START_PATTERN, ""))
        )
    )


def parse_log_entries(console_logs: DataFrame) -> DataFrame:
    """Return one row per log entry, with continuation lines such as stack traces joined into ``detail``."""
    lines = materialize(parse_lines(console_logs.where("line_text IS NOT NULL")))
    is_entry = isnotnull("logged_at")
    sorted_text = sort_array(collect_list(struct("line_no", "text")))["text"]
    details = (
        OrderedGroups.of(lines, ["run_id"], ["line_no"])
        .previous("entry_no", when(is_entry, col("line_no")))
        .rows()
        .where(~is_entry & isnotnull("entry_no"))
        .groupBy("run_id", "entry_no")
        .agg(array_join(sorted_text, "\n").alias("detail"))
        .withColumnRenamed("entry_no", "line_no")
    )
    return (
        lines.where(is_entry).drop("text").join(details, ["run_id", "line_no"], "left")
    )


def summarize_runs(console_logs: DataFrame) -> DataFrame:
    """Return one row per run with its layer, record count, duration and whether it finished, failed or stopped."""

    def extract_first_match(pattern: str) -> Column:
        message = min_by("message", when(col("message").rlike(pattern), col("line_no")))
        return regexp_extract(message, pattern, 1)

    runs = (
        parse_lines(console_logs)
        .groupBy("run_id")
        .agg(
            extract_first_match(_LAYER_START_PATTERN).alias("layer"),
            F.min("logged_at").alias("started_at"),
            extract_first_match(_RECORD_COUNT_PATTERN)
            .cast("bigint")
            .alias("record_count"),
            extract_first_match(_LAYER_END_PATTERN).cast("double").alias("seconds"),
            expr("count_if(log_level = 'WARNING') AS warning_count"),
            expr("count_if(log_level = 'ERROR') AS error_count"),
        )
    )
    outcome = expr(
        "CASE WHEN seconds IS NULL THEN IF(error_count > 0, 'failed', 'stopped') "
        "ELSE IF(error_count > 0, 'finished_with_errors', 'finished') END"
    )
    return runs.withColumn("outcome", outcome)


def find_recurring_problems(console_logs: DataFrame) -> DataFrame:
    """Group warnings and errors by template: the lowercased message with each number replaced by ``#``."""
    return (
        parse_lines(console_logs)
        .where(col("log_level").isin("WARNING", "ERROR"))
        .groupBy(
            "log_level",
            regexp_replace(lower("message"), "[0-9]+", "#").alias("template"),
        )
        .agg(
            count("*").alias("entry_count"),
            count_distinct("run_id").alias("run_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def find_blocked_periods(audit_log: DataFrame) -> DataFrame:
    """Return each job's streaks of loads rejected by schema validation, with the time of the next successful load."""
    events = materialize(
        audit_log.where(col("message").isin(APPLIED, REFUSED))
        .select(
            "job_name",
            parse_log_time("data").alias("time"),
            (col("message") == APPLIED).cast("int").alias("ok"),
        )
        .where("time IS NOT NULL")
        .distinct()
    )
    # Gaps and islands: consecutive rejections and the success that ends them share the same count of prior successes.
    incidents = (
        OrderedGroups.of(events, ["job_name"], ["time", "ok"])
        .running_totals(successes="ok")
        .rows()
        .groupBy("job_name", expr("successes - ok"))
        .agg(
            expr("min(time) FILTER (WHERE ok = 0) AS started_at"),
            expr("count_if(ok = 0) AS refusals"),
            expr("min(time) FILTER (WHERE ok = 1) AS recovered_at"),
        )
        .where("refusals > 0")
    )
    duration = seconds_between("started_at", "recovered_at").cast("bigint")
    return incidents.select(
        "job_name",
        "started_at",
        "refusals",
        "recovered_at",
        duration.alias("blocked_seconds"),
    )
