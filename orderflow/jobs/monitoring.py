"""Job monitoring: progress logs during a run, and stage metrics written to a table afterwards."""

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from orderflow.sources.literal import literal_df
from orderflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

METRICS_SCHEMA = (
    "run_id string, stage string, started_at timestamp, rows_in bigint, rows_out bigint, "
    "outcome string, seconds double, warnings array<string>, error string"
)


@dataclass
class Stage:
    """Metrics for a running stage, populated by the job."""

    name: str
    rows_in: int | None = None
    rows_out: int | None = None
    warnings: list[str] = field(default_factory=list)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    seconds: float = 0.0
    error: BaseException | None = None

    def warn(self, message: str) -> None:
        """Record and log a non-fatal warning."""
        self.warnings.append(message)
        logger.warning("%s: %s", self.name, message)

    def as_row(self) -> tuple:
        """Return the stage's values in ``METRICS_SCHEMA`` order, excluding ``run_id``."""
        error_message = (
            None if self.error is None else f"{type(self.error).__name__}: {self.error}"
        )
        outcome = "failed" if error_message else "ok"
        return (
            self.name,
            self.started_at,
            self.rows_in,
            self.rows_out,
            outcome,
            self.seconds,
            self.warnings,
            error_message,
        )


class Run:
    """Context manager for one run of jobs on a warehouse. Appends its stages to the metrics table on exit."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.id = run_id or uuid.uuid4().hex
        self._stages: list[Stage] = []

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None and not any(
            stage.error is error for stage in self._stages
        ):
            self._finish(Stage("between_stages", error=error))
        if not self._stages:
            return
        try:
            rows = [(self.id, *stage.as_row()) for stage in self._stages]
            self.warehouse.metrics.append(
                literal_df(self.warehouse.spark, rows, METRICS_SCHEMA).coalesce(1)
            )
        except Exception:
            if error is None:
                raise
            # Log instead of raising to avoid masking the job's original exception.
            logger.exception("The metrics of run %s could not be stored", self.id)

    @contextmanager
    def stage(self, name: str, rows_in: int | None = None) -> Iterator[Stage]:
        """Time a stage and record its outcome. Exceptions are recorded and re-raised."""
        stage = Stage(name, rows_in)
        start = time.perf_counter()
        try:
            yield stage
        except BaseException as error:
            stage.error = error
            raise
        finally:
            stage.seconds = time.perf_counter() - start
            self._finish(stage)

    def _finish(self, stage: Stage) -> None:
        self._stages.append(stage)
        if stage.error is None:
            counts = {"in": stage.rows_in, "out": stage.rows_out}
            counts_suffix = "".join(
                f", {count} rows {direction}"
                for direction, count in counts.items()
                if count is not None
            )
            logger.info("%s took %.2f s%s", stage.name, stage.seconds, counts_suffix)
        else:
            logger.error(
                "%s failed after %.2f s: %s", stage.name, stage.seconds, stage.error
            )


@contextmanager
def announce_layer(layer: str) -> Iterator[None]:
    """Log the start and end of a layer's run in the format parsed by ``reports.runs``."""
    start = time.perf_counter()
    logger.info("Abrindo camada %s", layer.title())
    yield
    logger.info(
        "Camada %s encerrada após %.2f segundos",
        layer.title(),
        time.perf_counter() - start,
    )


def log_input_count(record_count: int) -> int:
    """Log a layer's input record count in the format parsed by ``reports.runs``, and return the count."""
    logger.info("Leitura trouxe %d registros", record_count)
    return record_count
