"""Streaming job helpers: idempotent batch writes, available-now runs and table replay."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from orderflow.session import tuned_for_small_files
from orderflow.sources.scratch import scratch_folder, scratch_scope
from orderflow.sources.table import Progress, Table

MAX_BATCH_BYTES = 64 * 1024**3


def for_each_batch_once(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, Progress], object],
) -> DataStreamWriter:
    """Call ``write_batch`` for each micro-batch not yet committed to ``table``.

    Spark replays the last batch after a failure. ``write_batch`` must commit to ``table`` last, including
    the progress metadata it receives, and any earlier writes must be idempotent.
    """

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream {table.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if table.current().progress.get(progress_key, -1) < batch_id:
            with scratch_scope():
                write_batch(batch_df, {progress_key: batch_id})
        else:
            # A stateful query commits its state only when the batch is evaluated, so it cannot be skipped.
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.foreachBatch(write_if_new)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Resume from ``checkpoint_dir``, process all available data, and stop."""
    with tuned_for_small_files(spark):
        writer.option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()


def split_into_batches(
    df: DataFrame, split_col: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_batches`` similarly sized ranges of ``split_col``, a non-null numeric column."""
    (boundaries,) = df.agg(
        percentile_approx(split_col, [i / num_batches for i in range(num_batches)])
    ).first()
    for boundary in (boundaries or [])[1:]:
        yield df.where(col(split_col) <= boundary)
        df = df.where(col(split_col) > boundary)
    yield df


def replay(
    batches: Iterable[DataFrame],
    job: Callable[[DataFrame], DataStreamWriter],
    checkpoint_dir: str,
) -> None:
    """Replay stored batches through a streaming job, restarting it from the checkpoint for each batch."""
    input_dir = None
    for batch_df in batches:
        spark = batch_df.sparkSession
        input_dir = input_dir or scratch_folder(spark, "inbox")
        batch_df.write.mode("append").parquet(input_dir)
        stream = (
            spark.readStream.schema(batch_df.schema)
            .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
            .parquet(input_dir)
        )
        run_available_now(spark, job(stream), checkpoint_dir)
