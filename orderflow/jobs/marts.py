"""The mart layer: fully refreshed aggregates of the clean table."""

from pyspark.sql import DataFrame

from orderflow.jobs.monitoring import Run, log_input_count, announce_layer
from orderflow.jobs.rules import PRODUCTION, Rules
from orderflow.operators.marts import union_marts, aggregate_marts
from orderflow.operators.schema import validate_schema
from orderflow.sources.catalog import Contents
from orderflow.sources.scratch import materialize, scratch_scope
from orderflow.sources.table import Progress, Table
from orderflow.sources.warehouse import Warehouse


def get_mart_tables(warehouse: Warehouse, rules: Rules = PRODUCTION) -> list[Table]:
    """Return the gold table for each mart in ``rules``."""
    return [warehouse.table("gold", mart.name) for mart in rules.marts]


def refresh_marts(
    run: Run,
    rules: Rules = PRODUCTION,
    progress: Progress | None = None,
    source: str | None = None,
) -> None:
    """Rebuild all marts. None is published until all are written, so a failed write leaves them consistent.

    The clean table, or the catalog table named by ``source``, is aggregated once for all marts; that time is
    attributed to the first mart's stage.
    """
    with announce_layer("gold"), scratch_scope():
        input_count, aggregated_df, pending_commits = None, None, []
        for mart, table in zip(rules.marts, get_mart_tables(run.warehouse, rules)):
            with run.stage(mart.name, input_count) as stage:
                if aggregated_df is None:
                    source_df = (
                        run.warehouse.spark.table(source)
                        if source
                        else run.warehouse.clean.read()
                    )
                    stage.rows_in = input_count = log_input_count(source_df.count())
                    aggregated_df = materialize(
                        aggregate_marts(source_df, rules.marts, rules.mart_amount)
                    )
                base_version, mart_df = table.current(), mart.pick(aggregated_df)
                if base_version.number and not rules.marts_may_change_schema:
                    validate_schema(base_version.schema, mart_df.schema)
                folders = table.write_folders(mart_df)
                stage.rows_out = table.read_folders(folders, mart_df.schema).count()
                pending_commits.append(
                    (table, base_version, Contents(mart_df.schema, folders))
                )
        for table, base_version, contents in pending_commits:
            table.publish(base_version, "refresh", contents, progress)


def read_marts(warehouse: Warehouse, rules: Rules = PRODUCTION) -> DataFrame:
    """Read the published marts and union them into one DataFrame."""
    return union_marts(
        [
            (mart, table.read())
            for mart, table in zip(rules.marts, get_mart_tables(warehouse, rules))
        ]
    )
