"""Helpers for running vectorized code in Spark tasks, with a chunk size independent of the partition size."""

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import orderflow
from orderflow.llm.kernels.arrays import lengths_to_bounds, changes, find_runs
from orderflow.sources.files import HadoopFiles
from orderflow.sources.scratch import scratch_folder

CHUNK_BYTES = 2 << 20

Columns = Sequence[np.ndarray | pa.Array | list]

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so it does not have to be installed on them."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package_dir = Path(orderflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_folder(spark, package_dir.name, lasting=True)}.zip"
    HadoopFiles(spark, path).create(path, buffer.getvalue())
    context.addPyFile(quote(path, safe=":/@"))
    _shipped_app_ids.add(context.applicationId)


def iter_chunks(*texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``size`` bytes of text, not counting each slice's last row."""
    lengths = sum(pc.binary_length(column).to_numpy() for column in texts)
    for start, length in zip(
        *find_runs(changes(lengths_to_bounds(lengths)[:-1] // size))
    ):
        yield slice(int(start), int(start + length))


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of one or more text columns, which must be non-null."""
    ship_library(spark)

    def apply(*texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in texts))
                for chunk in iter_chunks(*texts)
            ]
        )

    return arrow_udf(apply, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It may yield any number of rows, in columnar form."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(apply, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but call ``func`` on one batch at a time."""
    return map_partitions(
        df, lambda batches: itertools.chain.from_iterable(map(func, batches)), schema
    )


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Call ``func`` with batches of complete groups, about ``size`` bytes at a time, and their group boundaries.

    Each group is sorted by ``sort_keys``. Unlike ``applyInArrow``, this avoids one call per group. Group keys must be
    non-null numbers, and the caller is responsible for limiting the size of each group.
    """

    def find_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            np.flatnonzero(changes(*(batch[key].to_numpy() for key in group_keys))),
            len(batch),
        )

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(part.nbytes for part in buffer) >= size:
                batch = pa.concat_batches(buffer)
                complete_bounds = find_group_bounds(batch)[:-1]
                buffer = [batch.slice(complete_bounds[-1])]
                if complete_bounds[-1]:
                    yield from func(
                        batch.slice(0, complete_bounds[-1]), complete_bounds
                    )
        if buffer:
            batch = pa.concat_batches(buffer)
            yield from func(batch, find_group_bounds(batch))

    return map_partitions(
        df.repartition(*group_keys).sortWithinPartitions(*group_keys, *sort_keys),
        apply,
        schema,
    )
