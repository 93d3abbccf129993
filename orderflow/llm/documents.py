"""Shared helpers for document tables. All operators expect ``doc_id`` and ``text`` columns, both nullable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    make_valid_utf8,
    min_by,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from orderflow.functions.basic import quoted


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, treating null as distinct from every other value."""
    column_hashes = [
        coalesce(sha2(concat(column, lit("")), 256), lit("null")) for column in columns
    ]
    return unhex(left(sha2(concat(*column_hashes), 256), lit(32)))


def select_rows_by_key(
    docs_df: DataFrame, key: Column, counts_df: DataFrame
) -> DataFrame:
    """Return the full ``docs_df`` row for each ``key`` in ``counts_df``, repeated ``copies`` times.

    Rows that share a key are deduplicated deterministically. Text is shuffled once, after map-side
    deduplication. ``counts_df`` grows with the corpus, so it is never broadcast.
    """
    metadata_json = to_json(
        struct(*[quoted(name) for name in docs_df.columns if name.lower() != "text"])
    )
    keyed_df = docs_df.select(
        key.alias("key"),
        struct("*").alias("row"),
        xxhash64(metadata_json).alias("draw"),
    )
    deduplicated_df = keyed_df.groupBy("key").agg(min_by("row", "draw").alias("row"))
    selected_df = deduplicated_df.join(
        counts_df.where("copies > 0").select("key", "copies").hint("merge"), "key"
    )
    return selected_df.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
