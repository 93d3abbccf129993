"""Pre-ingestion checks on CSV files in the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from orderflow.columns import NUMBER_TYPES, SOURCE_COLUMNS
from orderflow.functions.csv import common_type, header_names, split_fields, type_level
from orderflow.functions.fingerprints import group_fingerprint
from orderflow.operators.joins import lookup_join
from orderflow.sources.landing import CsvFiles
from orderflow.sources.scratch import materialize


def infer_column_types(csv_files: CsvFiles) -> DataFrame:
    """Infer the narrowest compatible type for each column of each file, and count its non-empty values."""
    column_stats_df = (
        csv_files.records.select(
            "file_id", posexplode(split_fields("record_text")).alias("index", "value")
        )
        .where("value <> ''")
        .withColumn("level", type_level("value"))
        .groupBy("file_id", "index")
        .agg(common_type("level").alias("kind"), count("*").alias("filled"))
    )
    columns_df = csv_files.files.select(
        "file_id", posexplode(split_fields("header")).alias("index", "column_name")
    )
    return columns_df.join(column_stats_df, ["file_id", "index"], "left").select(
        "file_id",
        (col("index") + 1).alias("field_no"),
        "column_name",
        coalesce("kind", lit("string")).alias("inferred_type"),
        zeroifnull("filled").alias("filled_count"),
    )


def detect_schema_drift(csv_files: CsvFiles) -> DataFrame:
    """Report each file's missing, added or reordered columns, and numeric columns with non-numeric values."""
    actual_columns = col("names")
    expected_columns = lit(list(SOURCE_COLUMNS))
    reordered_columns = zip_with(
        array_intersect(actual_columns, expected_columns),
        array_intersect(expected_columns, actual_columns),
        lambda actual, expected: when(actual != expected, actual),
    )
    header_drift_df = (
        csv_files.files.select("file_id", header_names("header").alias("names"))
        .select(
            "file_id",
            array_except(expected_columns, actual_columns).alias("missing"),
            array_except(actual_columns, expected_columns).alias("added"),
            array_compact(reordered_columns).alias("moved"),
        )
        .unpivot("file_id", None, "drift", "names")
        .selectExpr(
            "file_id", "explode(names) AS column_name", "drift", "0L AS bad_values"
        )
    )
    type_drift_df = (
        csv_files.faults(NUMBER_TYPES)
        # Exploding the column directly would make Spark infer a size filter that repeats all of the parsing.
        .select("file_id", explode(array_distinct("bad_columns")).alias("column_name"))
        .groupBy("file_id", "column_name")
        .agg(lit("retyped").alias("drift"), count("*").alias("bad_values"))
    )
    return header_drift_df.unionByName(type_drift_df)


def find_duplicate_files(csv_files: CsvFiles) -> DataFrame:
    """Map each file that has records to the earliest file with the same header and records, ignoring record order."""
    fingerprint = group_fingerprint("header", "record_text")
    fingerprints_df = materialize(
        csv_files.records.groupBy("file_id", "arrived_at").agg(
            fingerprint.alias("content"), count("*").alias("record_count")
        )
    )
    earliest_file_id = min_by("file_id", struct("arrived_at", "file_id"))
    originals_df = fingerprints_df.groupBy("content").agg(
        earliest_file_id.alias("original_file_id")
    )
    return lookup_join(fingerprints_df, originals_df, ["content"]).selectExpr(
        "file_id",
        "original_file_id",
        "file_id <> original_file_id AS is_resent",
        "record_count",
    )
