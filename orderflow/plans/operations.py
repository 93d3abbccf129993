"""Plans for monitoring job health."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.models.run_time import flag_slow_runs
from orderflow.plans.trial import create_sandbox_warehouse
from orderflow.reports import runs
from orderflow.sources.dataset import Dataset


def run_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse job console output into a log table, attaching stack traces to their entries, and return the table."""
    log_table = create_sandbox_warehouse(spark, data_dir).table("logs", "run_log")
    log_table.replace(runs.parse_log_entries(Dataset(spark, data_dir).console()))
    return log_table.read()


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layer, input record count, duration and outcome of each run."""
    return runs.summarize_runs(Dataset(spark, data_dir).console())


def error_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group warnings and errors by message template, ignoring numeric values."""
    return runs.find_recurring_problems(Dataset(spark, data_dir).console())


def slow_run_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each finished run's expected duration from its input size and flag runs that took much longer."""
    return flag_slow_runs(run_outcomes(spark, data_dir))


def drift_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which schema drift blocked a load."""
    return runs.find_blocked_periods(Dataset(spark, data_dir).audit())
