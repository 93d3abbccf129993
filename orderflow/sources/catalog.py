"""Register Parquet folders in the catalog.

Each name is published as a view, since only a view can change both data and schema in one statement: if a job is
interrupted, readers see either the old state or the new one. The view reads external tables in ``<namespace>_files``,
which track the folders and hold the statistics. Dropping an external table does not delete its files.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderflow.functions.basic import quoted, sql_string_literal
from orderflow.operators.merge import CHANGE_COLUMNS
from orderflow.sources.files import escaped
from orderflow.sources.partitioning import Partitioning

_STAMP_PROPERTY = "orderflow.version"
_TABLE_PROPERTY = "orderflow.table"
# Multi-folder tables have one partition per folder; this column holds the folder index.
_FOLDER_COLUMN = "_folder"
# Sentinel partition value for a folder that may contain rows from any partition.
_MIXED = "mixed"


@dataclass(frozen=True)
class Contents:
    """A table's storage layout: base data in ``folders``, plus upserts in ``changes`` that are applied by ``key``.

    ``shown`` holds the name and expression of a partition column that catalog readers can filter on, or is empty.
    """

    schema: StructType
    folders: list[str]
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    shown: list[str] = field(default_factory=list)

    @staticmethod
    def partitioned(
        schema: StructType, folders: list[str], partitioning: Partitioning
    ) -> "Contents":
        """Build ``Contents`` for folders written with the given partitioning."""
        partition_spec = (
            [partitioning.name, partitioning.expression] if partitioning.shown else []
        )
        return Contents(schema, folders, shown=partition_spec)

    @property
    def all_folders(self) -> list[str]:
        """The base data folders followed by the change folders."""
        return [*self.folders, *self.changes]

    @property
    def change_schema(self) -> StructType:
        """The table schema plus the change metadata columns."""
        return StructType([*self.schema, *StructType.fromDDL(CHANGE_COLUMNS)])


class CatalogEntry:
    """A catalog name and its version ``stamp``: None if the name is unused, empty if not managed by orderflow."""

    def __init__(self, spark: SparkSession, name: str):
        self._sql, self._name = spark.sql, name
        exists = spark.catalog.tableExists(name)
        properties = (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()) if exists else {}
        )
        self.stamp = properties.get(_STAMP_PROPERTY, "" if exists else None)
        self.table = properties.get(_TABLE_PROPERTY)

    def switch(self, contents: Contents, table_root: str, version: str) -> None:
        """Point the view at ``contents``. Keep the previous backing tables for running queries and drop older ones."""
        namespace, _, view_name = self._name.lower().rpartition(".")
        backing_namespace = f"{namespace}_files"
        table = f"{backing_namespace}.{view_name}_{uuid.uuid4().hex}"
        self._sql(
            f"CREATE SCHEMA IF NOT EXISTS {backing_namespace} LOCATION {sql_string_literal(table_root.rpartition('/')[0] + '/_files')}"
        )
        self._create(
            table, contents.schema, table_root, contents.folders, contents.shown
        )
        if contents.changes:
            self._create(
                f"{table}_changes", contents.change_schema, table_root, contents.changes
            )
        query = _build_view_query(table, contents)
        properties = _tblproperties_clause(version, table)
        if self.stamp is None:
            self._sql(f"CREATE VIEW {self._name} {properties} AS {query}")
        else:
            self._sql(f"ALTER VIEW {self._name} AS {query}")
            self._sql(f"ALTER VIEW {self._name} SET {properties}")
        for row in self._sql(f"SHOW TABLES IN {backing_namespace}").collect():
            match = re.fullmatch(
                rf"({re.escape(view_name)}_[0-9a-f]{{32}})(_changes)?", row.tableName
            )
            if match and f"{backing_namespace}.{match[1]}" not in (table, self.table):
                self._sql(f"DROP TABLE {backing_namespace}.{match[0]}")

    def extend(self, old: Contents, new: Contents, version: str) -> bool:
        """Try to update from ``old`` to ``new`` by adding partitions for appended folders. Return True on success."""
        if (old.schema, old.key, old.shown) != (new.schema, new.key, new.shown):
            return False
        if old.changes == new.changes and _is_strict_prefix(old.folders, new.folders):
            self._add_partitions(self.table, new.folders, len(old.folders), new.shown)
        elif old.folders == new.folders and _is_strict_prefix(old.changes, new.changes):
            self._add_partitions(f"{self.table}_changes", new.changes, len(old.changes))
        else:
            return False
        self._sql(
            f"ALTER VIEW {self._name} SET {_tblproperties_clause(version, self.table)}"
        )
        return True

    def _create(
        self,
        table: str,
        schema: StructType,
        table_root: str,
        folders: list[str],
        partition_spec: Sequence[str] = (),
    ) -> None:
        ddl = f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet"
        # Spark treats a table location as a glob pattern, but a partition location as a literal path.
        if (
            len(folders) == 1
            and not partition_spec
            and folders[0] == escaped(folders[0])
        ):
            self._sql(f"{ddl} LOCATION {sql_string_literal(folders[0])}")
            return
        partition_cols = ", ".join(
            [
                *[f"{name} STRING" for name in partition_spec[:1]],
                f"{_FOLDER_COLUMN} INT",
            ]
        )
        self._sql(
            f"{ddl} PARTITIONED BY ({partition_cols}) LOCATION {sql_string_literal(table_root)}"
        )
        if folders:
            self._add_partitions(table, folders, 0, partition_spec)

    def _add_partitions(
        self,
        table: str,
        folders: list[str],
        start_index: int,
        partition_spec: Sequence[str] = (),
    ) -> None:
        partitions = []
        for index, folder in enumerate(folders[start_index:], start_index):
            value_clause = (
                f"{partition_spec[0]} = {sql_string_literal(Partitioning(*partition_spec).value_of(folder) or _MIXED)}, "
                if partition_spec
                else ""
            )
            partitions.append(
                f"PARTITION ({value_clause}{_FOLDER_COLUMN} = {index}) LOCATION {sql_string_literal(folder)}"
            )
        self._sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")


def _is_strict_prefix(old: list[str], new: list[str]) -> bool:
    return 1 < len(old) < len(new) and old == new[: len(old)]


def _build_view_query(table: str, contents: Contents) -> str:
    """Build the view's SQL. Any changes are merged on read, matching ``operators.merge.apply_changes``."""
    columns = ", ".join(map(quoted, contents.schema.names))
    if contents.changes:
        key_cols = list(map(quoted, contents.key))
        join_condition = " AND ".join(
            f"stored.{name} <=> changed.{name}" for name in key_cols
        )
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY _change DESC)"
        )
        ranked_query = f"SELECT *, {rank_expr} AS _rank FROM {table}_changes"
        return (
            f"SELECT {columns} FROM {table} stored ANTI JOIN {table}_changes changed ON {join_condition} "
            f"UNION ALL SELECT {columns} FROM ({ranked_query}) WHERE _rank = 1 AND NOT _removed"
        )
    if contents.shown:
        name, expression = contents.shown
        return (
            f"SELECT {columns}, {name} FROM {table} WHERE {name} <> '{_MIXED}' "
            f"UNION ALL SELECT {columns}, string({expression}) AS {name} FROM {table} WHERE {name} = '{_MIXED}'"
        )
    return f"SELECT {columns} FROM {table}"


def _tblproperties_clause(version: str, table: str) -> str:
    return f"TBLPROPERTIES ({_STAMP_PROPERTY} = {sql_string_literal(version)}, {_TABLE_PROPERTY} = {sql_string_literal(table)})"
