"""Helpers for column references, SQL quoting and numeric predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name for Spark's parser, since names from file headers can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return an escaped Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite; null for null input. Spark sorts NaN above infinity."""
    return F.abs(number) < float("inf")


def is_positive(number: Column | str) -> Column:
    """Check that a number is finite and greater than zero; null for null input."""
    return (as_column(number) > 0) & (as_column(number) < float("inf"))
