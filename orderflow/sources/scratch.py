"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderflow.session import session_setting
from orderflow.sources.files import HadoopFiles, OwnFolder, escaped

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can read and write."
    )


def scratch_folder(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return an unused path, deleted on application exit or, unless ``lasting``, by an enclosing ``scratch_scope``."""
    shared_root = shared_folder(spark)
    fs = HadoopFiles(spark, shared_root)
    app_key = (spark.sparkContext.applicationId, shared_root)
    if app_key not in _application_folders:
        app_root = fs.new_folder(shared_root, "orderflow")
        app_root.remove_on_exit()
        _application_folders[app_key] = app_root.path
    folder = fs.new_folder(_application_folders[app_key], label)
    if not lasting and (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Required for long-running jobs."""
    scoped_folders: list[OwnFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to scratch storage and reading it back.

    Like ``checkpoint()``, this truncates the lineage. Unlike a checkpoint, the copy is columnar and has a known
    size, so later steps prune columns, and Spark broadcasts it only when it really is small. Upstream shuffle
    files are released immediately.
    """
    return _written(rows, scratch_folder(rows.sparkSession, "rows"))


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and then delete its intermediate scratch data."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_folder(rows.sparkSession, "rows")
        with scratch_scope():
            return _written(operator(rows, *args, **kwargs), path)

    return wrapper


def _written(rows: DataFrame, path: str) -> DataFrame:
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escaped(path))
