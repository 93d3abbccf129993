"""Merge-on-read upserts whose cost scales with the batch size, not the table size.

Corrections are spread across all order blocks, so rewriting the affected partitions would rewrite most of the
table. Instead, each batch is appended to a change log, which is merged with the base rows at read time.
Compaction runs as a separate job.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderflow.columns import CLEAN_KEY, RAW_KEY
from orderflow.operators.joins import lookup_join
from orderflow.operators.merge import apply_changes
from orderflow.operators.schema import conform_to_schema, merge_schemas
from orderflow.sources.catalog import Contents
from orderflow.sources.files import HadoopFiles
from orderflow.sources.partitioning import Partitioning, order_block_partitioning
from orderflow.sources.table import Progress, Table, Version

_COMPACT_ACTION = "fold"
# Between these counts of uncompacted folders, compaction runs once they hold a third of the table's bytes.
LEAST_LOOSE_FOLDERS, MOST_LOOSE_FOLDERS = 16, 1024


@dataclass(frozen=True)
class KeyedTable:
    """A table with lookups and upserts by ``key``, whose first column is an order number. Keys match null-safely."""

    table: Table
    key: Sequence[str]

    @property
    def blocks(self) -> Partitioning:
        """The order-block partitioning used for compacted rows."""
        return order_block_partitioning(
            self.table.spark,
            [name for name in self.key if name in (*RAW_KEY, *CLEAN_KEY)],
        )

    def rows_of(self, batch_df: DataFrame, version: Version | None = None) -> DataFrame:
        """Return the rows matching the keys in ``batch_df``. A new table returns no rows, with the batch's schema.

        Order blocks without these keys are pruned. ``batch_df`` should be materialized: if Spark finds it small
        enough to broadcast, rows with other keys are never shuffled.
        """
        version = version or self.table.current()
        keys_df = batch_df.select(*self.key)
        if not version.number:
            return batch_df.limit(0)
        base_df = self.table.read_folders(
            self.blocks.folders_for(keys_df, version.folders), version.schema
        )
        matched_df = lookup_join(base_df, keys_df, self.key, "left_semi")
        if not version.changes:
            return matched_df
        changes_df = self.table.read_folders(version.changes, version.change_schema)
        return apply_changes(
            matched_df,
            lookup_join(changes_df, keys_df, self.key, "left_semi"),
            self.key,
        )

    def upsert(
        self,
        rows: DataFrame,
        action: str,
        progress: Progress | None = None,
        removing: DataFrame | None = None,
    ) -> Version:
        """Replace all rows for the keys in ``rows`` and delete other keys in ``removing``. Writes only the changes."""
        base = self.table.current()
        schema = merge_schemas(base.schema, rows.schema)
        if not base.all_folders:
            return self.rewrite(conform_to_schema(rows, schema), action, progress)
        if base.changes and base.key != list(self.key):
            raise ValueError(
                f"{self.table.name} has changes by the key {base.key}; fold them in first."
            )
        changes_df = conform_to_schema(rows, schema).withColumn("_removed", lit(False))
        if removing is not None:
            changes_df = changes_df.unionByName(
                conform_to_schema(removing.select(*self.key), schema).withColumn(
                    "_removed", lit(True)
                )
            )
        new_folders = self.table.write_folders(
            changes_df.withColumn("_change", lit(base.number + 1))
        )
        contents = Contents(
            schema, base.folders, [*base.changes, *new_folders], list(self.key)
        )
        return self.table.publish(base, action, contents, progress)

    def rewrite(
        self, rows: DataFrame, action: str, progress: Progress | None = None
    ) -> Version:
        """Overwrite the table with ``rows``, partitioned by order block."""
        base = self.table.current()
        folders = self.table.write_folders(rows, self.blocks)
        return self.table.publish(
            base, action, Contents(rows.schema, folders), progress
        )

    def changed_since(self, version_number: int) -> tuple[DataFrame, DataFrame] | None:
        """Return before and after images of keys upserted since a version, or None if the table changed otherwise."""
        current = self.table.current()
        while (
            version_number < current.number
            and self.table.version(version_number + 1).action == _COMPACT_ACTION
        ):
            version_number += 1
        base = self.table.version(version_number)
        if (
            not version_number
            or base.folders != current.folders
            or base.changes != current.changes[: len(base.changes)]
        ):
            return None
        changes_df = self.table.read_folders(
            current.changes[len(base.changes) :], current.change_schema
        )
        before_df = conform_to_schema(self.rows_of(changes_df, base), current.schema)
        return before_df, apply_changes(before_df.limit(0), changes_df, self.key)

    def fold(self) -> Version:
        """Compact the table into order blocks with its change log applied, so that reads need no join."""
        return self.rewrite(
            self.table.read_version(self.table.current().number), _COMPACT_ACTION
        )

    def fold_if_due(self) -> None:
        """Compact once enough data is outside the order blocks. This keeps amortized write amplification low."""
        version = self.table.current()
        partitioning = self.blocks
        uncompacted = [
            folder
            for folder in version.all_folders
            if not partitioning.value_of(folder)
        ]
        if len(uncompacted) >= LEAST_LOOSE_FOLDERS:
            sizes = {
                folder: HadoopFiles(self.table.spark, folder).size(folder)
                for folder in version.all_folders
            }
            if len(uncompacted) >= MOST_LOOSE_FOLDERS or 3 * sum(
                map(sizes.get, uncompacted)
            ) >= sum(sizes.values()):
                self.fold()
