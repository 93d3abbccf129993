"""Schema comparison, evolution and enforcement. Nullability is ignored because Parquet does not preserve it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderflow.functions.basic import quoted


@dataclass(frozen=True)
class SchemaDrift:
    """A schema difference in one column: ``missing``, ``added``, ``moved`` or ``retyped``."""

    column: str
    kind: str

    def __str__(self) -> str:
        return f"{self.column} {self.kind}"


class SchemaDriftError(ValueError):
    """Raised when data is rejected because of a schema mismatch."""

    def __init__(self, drifts: Sequence[SchemaDrift]):
        super().__init__(format_drifts(drifts))
        self.drifts = list(drifts)


def format_drifts(drifts: Sequence[SchemaDrift]) -> str:
    """Format schema differences as a single line for logs and error messages."""
    return "Schema differs: " + ", ".join(map(str, drifts))


def compare_schemas(expected: StructType, actual: StructType) -> list[SchemaDrift]:
    """Return the differences in column names (case-insensitive), types and the order of common columns."""
    expected_types, actual_types = (
        {field.name.lower(): field.dataType.simpleString() for field in s}
        for s in (expected, actual)
    )
    common_cols = [name for name in expected_types if name in actual_types]
    actual_order = [name for name in actual_types if name in expected_types]
    return [
        *[
            SchemaDrift(name, "missing")
            for name in expected_types
            if name not in actual_types
        ],
        *[
            SchemaDrift(name, "added")
            for name in actual_types
            if name not in expected_types
        ],
        *[
            SchemaDrift(name, "moved")
            for name, actual_name in zip(common_cols, actual_order)
            if name != actual_name
        ],
        *[
            SchemaDrift(name, "retyped")
            for name in common_cols
            if expected_types[name] != actual_types[name]
        ],
    ]


def validate_schema(expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaDriftError`` on any difference."""
    if drifts := compare_schemas(expected, actual):
        raise SchemaDriftError(drifts)


def merge_schemas(schema: StructType, incoming: StructType) -> StructType:
    """Return ``schema`` with the new columns from ``incoming`` appended. Raises if a type would change."""
    drifts = compare_schemas(schema, incoming)
    if type_changes := [drift for drift in drifts if drift.kind == "retyped"]:
        raise SchemaDriftError(type_changes)
    added_cols = {drift.column for drift in drifts if drift.kind == "added"}
    return StructType(
        [*schema, *[field for field in incoming if field.name.lower() in added_cols]]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra columns."""
    existing_cols = {name.lower() for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name) if field.name.lower() in existing_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        ]
    )
