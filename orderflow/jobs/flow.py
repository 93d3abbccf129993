"""Orchestrate the end-to-end pipeline, from the landing folder to the marts, as a single resumable run."""

from orderflow.jobs.clean import finish_clean, load_clean
from orderflow.jobs.marts import get_mart_tables, refresh_marts
from orderflow.jobs.monitoring import Run
from orderflow.jobs.raw import load_landing_folder
from orderflow.jobs.rules import PRODUCTION, Rules
from orderflow.sources.table import Table
from orderflow.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")
_FLOW_RUN_KEY = "flow_run"


def run_flow(
    warehouse: Warehouse,
    rules: Rules = PRODUCTION,
    stop_after: str = "gold",
    only_new: bool = False,
) -> str:
    """Resume the last run if it has not published all marts, otherwise start a new one. Return the run ID.

    Each layer commits the run ID together with its data as a durable completion marker, so retries
    never append or merge the same data twice, regardless of where a run stopped or failed.
    Previously loaded files can remain in the landing folder. For ``only_new``, see ``load_clean``.
    """
    selected_layers = LAYERS[: LAYERS.index(stop_after) + 1]
    warehouse.create()
    with Run(warehouse, find_unfinished_run(warehouse, rules)) as run:
        progress = {_FLOW_RUN_KEY: run.id}
        if _get_last_run_id(warehouse.raw) != run.id:
            load_landing_folder(
                run,
                progress=progress,
                skip_loaded=True,
                infer_types=rules.infer_extra_types,
            )
        if "silver" in selected_layers and _get_last_run_id(warehouse.clean) != run.id:
            load_clean(run, rules, progress, only_new)
        elif "silver" in selected_layers:
            finish_clean(run, rules, warehouse.clean)
        if "gold" in selected_layers:
            refresh_marts(run, rules, progress)
    return run.id


def find_unfinished_run(warehouse: Warehouse, rules: Rules = PRODUCTION) -> str | None:
    """Return the ID of the run that has loaded its files but not yet published all marts, if any."""
    last_run_id = _get_last_run_id(warehouse.raw)
    return (
        last_run_id
        if any(
            _get_last_run_id(table) != last_run_id
            for table in get_mart_tables(warehouse, rules)
        )
        else None
    )


def _get_last_run_id(table: Table) -> str | None:
    return table.current().progress.get(_FLOW_RUN_KEY)
