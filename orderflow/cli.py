"""Command-line interface with a subcommand per warehouse job, plus one to run any plan on a directory of tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from orderflow.columns import CLEAN_KEY
from orderflow.jobs import batches, maintenance, quarantine, statistics, withholding
from orderflow.jobs.clean import load_clean
from orderflow.jobs.flow import LAYERS, run_flow
from orderflow.jobs.marts import refresh_marts
from orderflow.jobs.monitoring import Run
from orderflow.jobs.raw import gate_landing_folder, load_landing_folder
from orderflow.jobs.rules import RULES, Rules
from orderflow.plans.directory import discover_plans
from orderflow.reports import (
    clean_quality,
    deliveries,
    lifecycle,
    orders,
    raw_quality,
    revenue,
)
from orderflow.session import build_session
from orderflow.sources.keyed import KeyedTable
from orderflow.sources.landing import read_csv, without_listing_jobs
from orderflow.sources.literal import literal_df
from orderflow.sources.table import Table
from orderflow.sources.warehouse import LAYER_COMMENTS, Warehouse
from orderflow.streaming.layers import ingest_files
from orderflow.streaming.runner import run_available_now

# Console log format, which ``reports.runs`` parses.
LOG_FORMATTER = logging.Formatter(
    "[%(asctime)s] [%(levelname)s] %(message)s", "%Y-%m-%d %H:%M:%S"
)

# Reports whose only input is a single warehouse table.
RAW_REPORTS = (
    raw_quality.amount_mismatches,
    raw_quality.calendar_faults,
    raw_quality.compare_dedup_rules,
    raw_quality.date_repairs,
    raw_quality.heavy_orders,
    raw_quality.repeated_keys,
    raw_quality.sample_for_audit,
    raw_quality.status_spellings,
    deliveries.overlap_groups,
    deliveries.overlapping_pairs,
    lifecycle.arrival_lags,
    lifecycle.daily_backlog,
    lifecycle.delivery_effects,
    lifecycle.line_history,
    lifecycle.restatements,
    lifecycle.status_moves,
)
CLEAN_REPORTS = (
    clean_quality.amount_factors,
    clean_quality.missing_line_numbers,
    clean_quality.orders_keyed_twice,
    clean_quality.unusual_prices,
    orders.abc_classes,
    orders.top_orders,
    orders.totals,
    orders.value_percentiles,
    revenue.daily_trend,
    revenue.growth_by_month,
    revenue.line_amount_quantiles,
    revenue.rollup,
    revenue.status_mix,
)
REPORTS = {report.__name__: report for report in (*RAW_REPORTS, *CLEAN_REPORTS)}

Job = Callable[[Run, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Failures are logged, recorded and re-raised, so the process exits with a nonzero status."""
    options = build_parser().parse_args(argv)
    if options.command == "plans":
        for name, plan in discover_plans().items():
            print(f"{name:32}{plan.__doc__}")
        return
    console_handler = logging.StreamHandler()
    logger = logging.getLogger("orderflow")
    console_handler.setFormatter(LOG_FORMATTER)
    logger.addHandler(console_handler)
    logger.setLevel(logging.INFO)
    try:
        result_df = _execute_job(options)
    finally:
        logger.removeHandler(console_handler)
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.rows, truncate=60)


def _execute_job(options: argparse.Namespace) -> DataFrame | None:
    if options.command == "plan":
        # Plan tables are temporary, so use an in-memory catalog to keep them out of the cluster's metastore.
        spark = build_session(
            options.master, {"spark.sql.catalogImplementation": "in-memory"}
        )
        return discover_plans()[options.name](spark, options.data_dir)
    warehouse = Warehouse(
        build_session(options.master), options.root, options.prefix
    ).create()
    if options.command == "flow":
        # The flow opens its own run, since it may be resuming an earlier one.
        run_flow(
            warehouse, _resolve_rules(options), options.stop_after, options.only_new
        )
        return None
    with Run(warehouse) as run:
        return options.job(run, options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="orderflow", description="Load, clean and summarize sales order lines."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--master",
            help="Spark master; by default that of spark-submit, or this machine",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        return subparser

    def add_warehouse_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = add_command(name, description)
        subparser.add_argument("--root", required=True, help="the warehouse's folder")
        subparser.add_argument(
            "--prefix", default="", help="put before the names of the layer namespaces"
        )
        subparser.add_argument("--rules", choices=RULES, default="production")
        subparser.set_defaults(strict_dates=False, infer_types=False)
        return subparser

    def add_job(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = add_warehouse_command(name, job.__doc__)
        subparser.set_defaults(job=job)
        return subparser

    add_job("setup", _setup)
    flow_parser = add_warehouse_command(
        "flow",
        "Run all three layers for new files, or resume the run that did not finish.",
    )
    flow_parser.add_argument("--stop-after", choices=LAYERS, default=LAYERS[-1])
    for name, job in {"raw": _raw, "gate": _gate, "ingest": _ingest}.items():
        add_job(name, job).add_argument(
            "--folder", help="where the CSV files are; by default <root>/landing"
        )
    clean_parser = add_job("clean", _clean)
    clean_parser.add_argument(
        "--source", help="read this catalog table instead of the raw table"
    )
    clean_parser.add_argument("--target", help="write the clean table under this name")
    for subparser in (flow_parser, clean_parser):
        subparser.add_argument(
            "--only-new",
            action="store_true",
            help="clean only raw rows that were not merged before",
        )
        subparser.add_argument(
            "--strict-dates",
            action="store_true",
            help="fail on an order date that cannot be read",
        )
    for subparser in (flow_parser, subparsers.choices["raw"]):
        subparser.add_argument(
            "--infer-types",
            action="store_true",
            help="type undeclared columns by their values",
        )
    add_job("marts", _marts).add_argument(
        "--source", help="read this catalog table instead of the clean table"
    )
    merge_parser = add_job("batches", _batches)
    merge_parser.add_argument(
        "staged", help="Parquet data with clean columns, batch_no and change_id"
    )
    merge_parser.add_argument(
        "--together", action="store_true", help="one version for all pending batches"
    )
    merge_parser.add_argument(
        "--feed", action="store_true", help="first write the batches' change feed"
    )
    add_job("rollback", _rollback).add_argument("last_batch", type=int)
    add_job("backfill", _backfill).add_argument("year", type=int)
    add_job("repair", _repair)
    add_job("compact", _compact).add_argument(
        "--file-bytes", type=int, default=maintenance.DEFAULT_FILE_BYTES
    )
    add_job("fold", _fold)
    add_job("archive", _archive).add_argument(
        "--days", type=int, default=180, help="how long such rows stay"
    )
    add_job("withdraw", _withdraw).add_argument("file_ids", type=int, nargs="+")
    add_job("validate", _validate)
    add_job("replay", _replay)
    add_job("statistics", _statistics)
    add_job("report", _report).add_argument("name", choices=REPORTS)
    table_jobs = {
        "adopt": _adopt,
        "import": _import,
        "show": _show,
        "history": _history,
        "obsolete": _obsolete,
    }
    for name, job in table_jobs.items():
        add_job(name, job).add_argument(
            "table", type=_table_name, help="such as silver.sales_clean"
        )
    subparsers.choices["adopt"].add_argument("path", help="unpartitioned Parquet data")
    subparsers.choices["import"].add_argument(
        "path", help="a CSV file, or a folder of files that share one header"
    )
    subparsers.choices["obsolete"].add_argument(
        "--keep", type=int, default=10, help="how many versions to keep"
    )

    subparsers.add_parser("plans", help="List the plans.")
    plan_parser = add_command("plan", "Run a plan on a folder of tables.")
    plan_parser.add_argument("name", choices=discover_plans(), metavar="name")
    plan_parser.add_argument("data_dir")
    return parser


def _setup(run: Run, options: argparse.Namespace) -> DataFrame:
    """Create the layers and the landing folder, register all tables, and show each layer's contents."""
    for table in run.warehouse.tables():
        table.register()
    return statistics.layer_contents(run.warehouse)


def _raw(run: Run, options: argparse.Namespace) -> None:
    """Append all landed CSV files to the raw table."""
    load_landing_folder(run, options.folder, infer_types=options.infer_types)


def _gate(run: Run, options: argparse.Namespace) -> None:
    """Append only the landed files that have the expected header, and audit each file."""
    gate_landing_folder(run, options.folder)


def _ingest(run: Run, options: argparse.Namespace) -> None:
    """Append only the files that have landed since the last ingest."""
    warehouse = run.warehouse
    folder = options.folder or run.warehouse.landing
    with run.stage("ingest"), without_listing_jobs(warehouse.spark, folder):
        job = ingest_files(folder, warehouse.raw)
        run_available_now(warehouse.spark, job, warehouse.stream_checkpoint("landing"))


def _clean(run: Run, options: argparse.Namespace) -> None:
    """Clean the raw table, and create the clean table or merge into it."""
    load_clean(
        run,
        _resolve_rules(options),
        only_new=options.only_new,
        source=options.source,
        target=options.target,
    )


def _marts(run: Run, options: argparse.Namespace) -> None:
    """Rebuild the marts from the clean table."""
    refresh_marts(run, _resolve_rules(options), source=options.source)


def _batches(run: Run, options: argparse.Namespace) -> None:
    """Merge pending staged batches into the clean table."""
    staged_df = run.warehouse.spark.read.parquet(options.staged)
    if options.feed:
        batches.write_change_feed(run, staged_df)
    pending_batches = batches.get_pending_batches(run.warehouse.clean, staged_df)
    for batch_numbers in (
        [pending_batches]
        if options.together
        else [[batch_no] for batch_no in pending_batches]
    ):
        batches.apply_batches(run, staged_df, batch_numbers)


def _rollback(run: Run, options: argparse.Namespace) -> None:
    """Roll back the clean table to its state after the given batch."""
    batches.roll_back(run.warehouse.clean, options.last_batch)


def _backfill(run: Run, options: argparse.Namespace) -> None:
    """Rebuild one year of the clean table from the raw table."""
    maintenance.backfill_year(run, options.year, _resolve_rules(options))


def _repair(run: Run, options: argparse.Namespace) -> DataFrame:
    """Remove exact duplicates from the clean table."""
    return maintenance.remove_exact_duplicates(run)


def _compact(run: Run, options: argparse.Namespace) -> DataFrame:
    """Compact the raw table's files by arrival month."""
    maintenance.compact(run, run.warehouse.raw, file_bytes=options.file_bytes)
    return maintenance.summarize_arrival_months(run.warehouse.raw)


def _fold(run: Run, options: argparse.Namespace) -> None:
    """Compact the clean table by merging in its upserts to speed up reads."""
    with run.stage("fold"):
        KeyedTable(run.warehouse.clean, CLEAN_KEY).fold()


def _archive(run: Run, options: argparse.Namespace) -> None:
    """Archive old raw rows that are superseded or have no order number."""
    maintenance.archive_superseded(run, options.days)


def _withdraw(run: Run, options: argparse.Namespace) -> DataFrame:
    """Retract the given source files from the clean table and exclude them from future loads."""
    return withholding.withdraw(
        run, literal_df(run.warehouse.spark, zip(options.file_ids), "file_id bigint")
    )


def _validate(run: Run, options: argparse.Namespace) -> DataFrame:
    """Validate raw rows and split them into accepted and quarantine tables."""
    return quarantine.quarantine_raw_rows(run).read()


def _replay(run: Run, options: argparse.Namespace) -> DataFrame:
    """Repair quarantined raw rows and release those that pass revalidation."""
    return quarantine.replay_quarantine(run)


def _statistics(run: Run, options: argparse.Namespace) -> DataFrame:
    """Collect and show the clean table's statistics."""
    statistics.collect_statistics(run.warehouse.clean, columns=True)
    return statistics.column_statistics(run.warehouse.clean)


def _report(run: Run, options: argparse.Namespace) -> DataFrame:
    """Run a report on the raw or the clean table."""
    report = REPORTS[options.name]
    return report(
        (run.warehouse.raw if report in RAW_REPORTS else run.warehouse.clean).read()
    )


def _import(run: Run, options: argparse.Namespace) -> None:
    """Append arbitrary CSV data to a table using Spark's schema inference."""
    with run.stage("import"):
        _resolve_table(run, options).append(read_csv(run.warehouse.spark, options.path))


def _adopt(run: Run, options: argparse.Namespace) -> None:
    """Initialize a table from existing Parquet data."""
    _resolve_table(run, options).adopt(options.path, for_appending=True)


def _show(run: Run, options: argparse.Namespace) -> DataFrame:
    """Show or export a table."""
    return _resolve_table(run, options).read()


def _history(run: Run, options: argparse.Namespace) -> DataFrame:
    """List a table's versions, newest first."""
    versions = [
        (version.number, version.published_at, version.action)
        for version in _resolve_table(run, options).history()
    ]
    return literal_df(
        run.warehouse.spark,
        reversed(versions),
        "version int, published_at string, action string",
    )


def _obsolete(run: Run, options: argparse.Namespace) -> None:
    """Print the folders referenced only by older table versions. Nothing is deleted."""
    for folder in _resolve_table(run, options).obsolete_folders(options.keep):
        print(folder)


def _resolve_rules(options: argparse.Namespace) -> Rules:
    rules = replace(RULES[options.rules], infer_extra_types=options.infer_types)
    return rules.with_strict_dates() if options.strict_dates else rules


def _resolve_table(run: Run, options: argparse.Namespace) -> Table:
    return run.warehouse.table(*options.table)


def _table_name(text: str) -> tuple[str, str]:
    layer, _, name = text.partition(".")
    if layer not in LAYER_COMMENTS or not name.isidentifier():
        raise argparse.ArgumentTypeError(
            f"expected LAYER.TABLE, with LAYER one of {', '.join(LAYER_COMMENTS)}"
        )
    return layer, name
