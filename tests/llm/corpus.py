"""Small synthetic corpora for tests."""

import random

import duckdb
import pyarrow as pa

from orderflow.sources.literal import literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CLASHING_NAMES = (
    "key",
    "row",
    "copies",
    "digest",
    "size",
    "score",
    "found",
    "spans",
    "start",
    "content",
    "a.b",
    "col",
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeioué"
]


def words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    """Generate ``num_words`` random words, grouped into sentences of up to nine words."""
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def documents(spark, rows):
    """Build a three-partition DataFrame from texts (IDs start at 0) or tuples of leading ``DOCUMENT_SCHEMA`` fields."""
    records = [
        (*row, "web")[:3] if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    return literal_df(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_NAMES])


def edge_case_rows():
    """Return rows covering null and empty values, a very long text, duplicates, and different texts sharing an ID."""
    duplicate_row = (4, generate_text(80, "repeated"), "web")
    return [
        (0, None, None),
        (1, "", "web"),
        (2, " \t\n", "books"),
        (3, generate_text(60_000, "long"), "books"),
        duplicate_row,
        duplicate_row,
        (5, generate_text(50, "first"), None),
        (5, generate_text(50, "second"), "web"),
        (None, generate_text(60, "nameless"), "web"),
        (-(2**63), "Ünï 語 📦 \x00 İstanbul <|endoftext|> it's", ""),
        (2**63 - 1, "word", "web"),
    ]


def run_sql(sql, **tables):
    """Run a DuckDB query against the given Spark DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql).arrow())
