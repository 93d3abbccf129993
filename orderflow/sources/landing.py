"""Ingestion of CSV files from the landing folder, parsing each file according to its own header."""

import os
import uuid
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce
from pathlib import Path
from urllib.parse import unquote

from pyarrow import RecordBatch
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    first,
    format_string,
    get,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderflow.functions.csv import (
    field_at,
    field_places,
    header_names,
    is_bad_number,
    split_fields,
    split_lines,
)
from orderflow.operators.joins import lookup_join
from orderflow.session import session_setting
from orderflow.sources.files import HadoopFiles, escaped
from orderflow.sources.literal import literal_df
from orderflow.sources.scratch import materialize

# Files up to this size are read whole, which is much cheaper than opening them with the line reader.
SMALL_FILE_BYTES = 8 * 1024 * 1024

# A file name can encode its id and arrival time, as in 4711_2025-01-31T18.30.00.csv. For files produced by
# Spark's text writer, the partition folder carries that name instead.
_FILE_IDENTITY_PATTERN = r"\A.*[/=](-?[0-9]+)_([0-9-]{10})T([0-9]{2})\.([0-9]{2})\.([0-9]{2}(?:\.[0-9]+)?)\.csv(?:/part-[^/]*)?\z"
_CSV_GLOB = "*.[cC][sS][vV]"
_FOLDER_OPTIONS = {
    "pathGlobFilter": f"{{{_CSV_GLOB},part-*.txt}}",
    "recursiveFileLookup": "true",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_COLUMNS = ("file_id", "arrived_at", "header")
_RECORDS_PER_CHUNK = 10_000
_HIDDEN_FILE_REASON = "Names that start with _ or . are not read"


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, split into headers and records but not yet parsed.

    ``files`` has one row per file: ``file_id``, ``arrived_at``, ``header`` and ``record_count``.
    ``records`` has one row per non-empty line after the header: ``file_id``, ``arrived_at``, ``header``,
    ``record_no`` (1-based) and ``record_text``.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def from_uploads(cls, uploads_df: DataFrame) -> "CsvFiles":
        """Build from a DataFrame with each file's text in ``content``. Files without lines have a null header.

        The records of a large file are rebalanced in chunks to parallelize parsing.
        """
        lines_df = uploads_df.select(
            "file_id", "arrived_at", split_lines("content").alias("lines")
        )
        lines_df = lines_df.withColumn("header", get("lines", 0))
        records_df = (
            lines_df.select(
                *_FILE_COLUMNS, posexplode("lines").alias("record_no", "record_text")
            )
            .where("record_no > 0")
            .withColumns(
                {
                    "record_no": expr("bigint(record_no)"),
                    "piece": expr(f"record_no div {_RECORDS_PER_CHUNK}"),
                }
            )
            .hint("rebalance", "file_id", "piece")
            .drop("piece")
        )
        return cls(
            lines_df.selectExpr(
                *_FILE_COLUMNS, "greatest(array_size(lines) - 1, 0L) AS record_count"
            ),
            records_df,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, known_files_df: DataFrame | None = None
    ) -> "CsvFiles":
        """Read a folder's ``*.csv`` files recursively, except those reported by ``find_unreadable_files``.

        Files that match ``known_files_df`` on ``file_id`` and ``arrived_at`` are skipped without being opened.
        """
        files_df = spark.read.load(escaped(folder), "binaryFile", **_FOLDER_OPTIONS)
        if known_files_df is not None:
            listing_df = files_df.selectExpr(
                "path", "modificationTime AS modified"
            ).select("path", *_file_identity())
            # Safe to collect: Spark has just listed the same paths on the driver.
            new_paths = (
                lookup_join(
                    listing_df, known_files_df, ["file_id", "arrived_at"], "left_anti"
                )
                .select("path")
                .collect()
            )
            files_df = (
                spark.read.load([escaped(path) for (path,) in new_paths], "binaryFile")
                if new_paths
                else files_df.limit(0)
            )
        return cls.from_listing(_with_small_contents(files_df))

    @classmethod
    def from_listing(cls, listing_df: DataFrame) -> "CsvFiles":
        """Build from a ``watch_folder`` micro-batch. Each file is read once: whole if small, in splits if large."""
        listing_df = materialize(
            listing_df.select("path", *_file_identity(), "content")
        )
        small_files = cls.from_uploads(listing_df.where("content IS NOT NULL"))
        files_df = materialize(small_files.files)
        records_df = small_files.records
        # Safe to collect: Spark has just listed the same paths on the driver.
        if paths := [
            path
            for (path,) in listing_df.where("content IS NULL").select("path").collect()
        ]:
            large_files = cls._from_large_files(listing_df.sparkSession, paths)
            files_df = files_df.unionByName(large_files.files)
            records_df = records_df.unionByName(large_files.records)
        return cls(files_df, records_df)

    @classmethod
    def _from_large_files(cls, spark: SparkSession, paths: Sequence[str]) -> "CsvFiles":
        """Read files line by line, so that no task has to hold a whole file in memory.

        Spark reads a large file as several splits, and only the first contains the header. Each split is therefore
        aggregated to one row, and those rows are used to derive every split's header and line offset.
        """
        lines_df = materialize(_read_lines_with_position(spark, paths))
        file_window = Window.partitionBy("path")
        cumulative_window = file_window.orderBy("split")
        splits_df = materialize(
            lines_df.groupBy("path", "modified", "split", "ending")
            .agg(
                F.min("position").alias("start"),
                count("*").alias("line_count"),
                min_by("text", "position").alias("first_line"),
            )
            .select(
                "path",
                "split",
                "start",
                "ending",
                *_file_identity(),
                first("first_line").over(cumulative_window).alias("header"),
                (F.sum("line_count").over(cumulative_window) - col("line_count")).alias(
                    "lines_before"
                ),
                (F.sum("line_count").over(file_window) - 1).alias("record_count"),
            )
            .withColumn(
                "header", expr("IF(record_count = 0, header || ending, header)")
            )
        )
        files_df = splits_df.where("lines_before = 0").select(
            *_FILE_COLUMNS, "record_count"
        )
        numbered_df = lines_df.join(splits_df, ["path", "split", "ending"]).selectExpr(
            *_FILE_COLUMNS,
            "lines_before + position - start AS record_no",
            "IF(record_no = record_count, text || ending, text) AS record_text",
        )
        return cls(files_df, numbered_df.where("record_no > 0"))

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "CsvFiles":
        """Return a subset of the files. ``filter_fn`` filters both DataFrames on their shared columns."""
        return CsvFiles(filter_fn(self.files), filter_fn(self.records))

    def texts(self, column_mapping: Mapping[str, str]) -> DataFrame:
        """Return the records with one string column per entry of ``column_mapping`` (header name to column name).

        ``_names`` holds the lowercase header names, and ``_surplus`` the record's field count minus the header's.
        Parse the strings in a separate ``select``: in a single step, Spark's generated code is too large for the
        JVM to compile and runs five times slower. Field positions are resolved once per distinct header.
        """
        headers_df = (
            self.files.select("header")
            .distinct()
            .withColumn("_names", header_names("header"))
        )
        layouts_df = materialize(
            headers_df.withColumn(
                "_places", field_places("_names", list(column_mapping))
            )
        )
        fields_df = lookup_join(self.records, layouts_df, ["header"]).withColumn(
            "_fields", split_fields("record_text")
        )
        return fields_df.select(
            *self.records.columns,
            "_names",
            (array_size("_fields") - array_size("_names")).alias("_surplus"),
            *[
                field_at("_fields", get("_places", index)).alias(name)
                for index, name in enumerate(column_mapping.values())
            ],
        )

    def faults(self, numeric_types: Mapping[str, str]) -> DataFrame:
        """Return the records with their ``surplus`` field count and ``bad_columns`` (invalid numbers, in header order)."""
        checks = [
            when(is_bad_number(col(name), data_type), name)
            for name, data_type in numeric_types.items()
        ]
        checked_df = self.texts({name: name for name in numeric_types}).withColumn(
            "_bad", concat_ws(",", *checks)
        )
        bad_columns_expr = (
            "IF(_bad = '', array(), array_intersect(_names, split(_bad, ',')))"
        )
        return checked_df.selectExpr(
            *self.records.columns,
            "_surplus AS surplus",
            f"{bad_columns_expr} AS bad_columns",
        )


def watch_folder(
    spark: SparkSession, folder: str, max_files_per_batch: int = 100_000
) -> DataFrame:
    """Return a stream of the files arriving in a folder, for use with ``CsvFiles.from_listing``."""
    # By default Spark ignores files modified more than a week before the newest file.
    options = {
        **_FOLDER_OPTIONS,
        "maxFilesPerTrigger": max_files_per_batch,
        "maxFileAge": "36500d",
    }
    return _with_small_contents(
        spark.readStream.load(
            escaped(folder), "binaryFile", _BINARY_FILE_SCHEMA, **options
        )
    )


def without_listing_jobs(
    spark: SparkSession, folder: str
) -> AbstractContextManager[None]:
    """Return a context manager that disables parallel file listing for a ``watch_folder`` stream on a mounted folder.

    Spark lists each batch's files again (and the previous batch's after a restart) with a job that collects every
    file status on the driver. That helps when each lookup is a remote request, but not for a mounted folder.
    """
    if not HadoopFiles(spark, folder).mounted(folder):
        return nullcontext()
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", str(2**31 - 1)
    )


def _with_small_contents(binary_files_df: DataFrame) -> DataFrame:
    """Return each file's ``path``, ``modified`` and ``length``, loading ``content`` only for small files."""
    files_df = binary_files_df.selectExpr(
        "path", "modificationTime AS modified", "length", "string(content) AS content"
    )
    is_small = col("length") <= SMALL_FILE_BYTES
    return files_df.where(is_small).unionByName(
        files_df.where(~is_small).drop("content"), allowMissingColumns=True
    )


def find_unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_id``, ``arrived_at``, ``path`` and ``reason`` for each CSV file under a folder that Spark skips.

    Spark skips empty files, and files whose name or subfolder name starts with ``_`` or ``.``.
    """
    fs = HadoopFiles(spark, folder)
    files_df = spark.read.load(escaped(folder), "binaryFile", **_FOLDER_OPTIONS)
    listing_df = literal_df(
        spark, [(uri,) for uri in fs.read_by(files_df)], "uri string"
    )
    non_empty_df = files_df.selectExpr("_metadata.file_path AS uri")
    uri_col = regexp_replace("uri", ":///", ":/")
    empty_paths = [
        unquote(uri)
        for (uri,) in listing_df.select(uri_col)
        .subtract(non_empty_df.select(uri_col))
        .collect()
    ]
    reasons = dict.fromkeys(empty_paths, "The file is empty") | dict.fromkeys(
        list_hidden_files(spark, folder), _HIDDEN_FILE_REASON
    )
    rows = [(path, fs.modified(path), reason) for path, reason in reasons.items()]
    unreadable_df = literal_df(
        spark, rows, "path string, modified timestamp, reason string"
    )
    return unreadable_df.select(*_file_identity(), "path", "reason")


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the CSV files whose name or parent subfolder name starts with ``_`` or ``.``."""
    fs = HadoopFiles(spark, folder)
    hidden_paths = []
    glob_prefix = ""
    if local_path := fs.mounted(folder):
        return sorted(
            f"file:{path}" for path in _list_hidden_in_mounted_folder(local_path)
        )
    while fs.last_matching(folder, f"{glob_prefix}*"):
        hidden_paths += fs.matching(
            folder, f"{glob_prefix}[_.]{_CSV_GLOB}"
        ) + fs.matching(folder, f"{glob_prefix}[_.]*/{_CSV_GLOB}")
        glob_prefix += "*/"
    return sorted(set(hidden_paths))


def _list_hidden_in_mounted_folder(folder: str) -> Iterator[str]:
    """Reads only names, and those once. Hadoop would fetch the status of every file again for each pattern."""
    for parent, subfolders, file_names in os.walk(folder, followlinks=True):
        is_parent_hidden = parent != folder and os.path.basename(parent)[0] in "_."
        for name in subfolders + file_names:
            if (is_parent_hidden or name[0] in "_.") and fnmatchcase(name, _CSV_GLOB):
                yield os.path.join(parent, name)


def _read_lines_with_position(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read non-empty lines with their file, split and ``position``, which increments within a split.

    Spark's text reader strips the byte-order mark, but does not report whether the last line ended in a line feed. A
    carriage return without one belongs to that line, so it is read separately and returned as the file's ``ending``.
    """
    paths_by_ending = defaultdict(list)
    for path in paths:
        tail = HadoopFiles(spark, path).tail(path, len(BOM_UTF8) + 2)
        last_line_is_cr = tail.endswith(b"\n\r") or tail.removeprefix(BOM_UTF8) == b"\r"
        paths_by_ending["\r" if tail.endswith(b"\r") else "", last_line_is_cr].append(
            escaped(path)
        )
    dfs = []
    for (ending, last_line_is_cr), group_paths in paths_by_ending.items():
        file_exprs = [
            "_metadata.file_path AS path",
            "_metadata.file_modification_time AS modified",
            f"'{ending}' AS ending",
        ]
        text_df = spark.read.text(group_paths, lineSep="\n")
        lines_df = text_df.where(~col("value").isin("", "\r")).selectExpr(
            *file_exprs,
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS text",
        )
        last_lines_df = text_df.selectExpr(
            *file_exprs, "_metadata.file_size", "0L", "''"
        ).distinct()
        dfs.append(lines_df.union(last_lines_df) if last_line_is_cr else lines_df)
    return reduce(DataFrame.union, dfs)


def _file_identity() -> list[Column]:
    """Parse ``file_id`` and ``arrived_at`` from the file name, or derive them from the path and modification time."""
    parsed_id = regexp_extract("path", _FILE_IDENTITY_PATTERN, 1).try_cast("bigint")
    parsed_time = regexp_replace(
        "path", _FILE_IDENTITY_PATTERN, "$2 $3:$4:$5"
    ).try_cast("timestamp_ntz")
    return [
        coalesce(parsed_id, xxhash64("path", "modified")).alias("file_id"),
        coalesce(parsed_time, col("modified").cast("timestamp_ntz")).alias(
            "arrived_at"
        ),
    ]


def write_uploads(uploads_df: DataFrame, folder: str) -> None:
    """Write each upload's ``content`` to the landing folder as one UTF-8 file, from the executors.

    Spark's built-in writer supports any file system, but commits one folder per file. A mounted folder is
    written directly, which is much faster. Either way, readers never see a partially written file.
    """
    fs = HadoopFiles(uploads_df.sparkSession, folder)
    fs.make_folder(folder)
    file_name = format_string(
        "%s_%s.csv", "file_id", translate(col("arrived_at").cast("string"), " :", "T.")
    )
    files_df = uploads_df.where(col("content").isNotNull()).select(
        file_name.alias("name"), "content"
    )
    if local_path := fs.mounted(folder):
        _write_to_mounted_folder(files_df, local_path)
    else:
        files_df.write.mode("append").partitionBy("name").text(folder)


def _write_to_mounted_folder(files_df: DataFrame, folder: str) -> None:
    def write_files(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                temp_path = Path(folder, f".{uuid.uuid4().hex}")
                target_path = Path(folder, name.as_py())
                # On a task retry, some of the files may already exist.
                if not target_path.exists():
                    temp_path.write_bytes(content.as_buffer())
                    temp_path.rename(target_path)
            yield batch.select(["name"])

    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read files that share one header with Spark's built-in CSV reader, inferring the schema if none is given."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        inferSchema=schema is None,
        encoding="UTF-8",
        escape='"',
    )
