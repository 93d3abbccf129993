"""Named, versioned Parquet tables with atomic write-then-publish commits.

Plain Parquet cannot be overwritten while it is being read, or updated atomically. Every change is therefore
written to a new folder and then published by a small manifest file listing the folders that make up the table.
The table is unchanged until the manifest exists. Nothing is deleted, so earlier versions stay readable.
A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.operators.merge import apply_changes
from orderflow.operators.schema import conform_to_schema, validate_schema, merge_schemas
from orderflow.sources import catalog
from orderflow.sources.catalog import Contents
from orderflow.sources.files import HadoopFiles, escaped
from orderflow.sources.literal import literal_df
from orderflow.sources.partitioning import Partitioning

APPEND = "append"

Progress = Mapping[str, Any]


@dataclass(frozen=True, kw_only=True)
class Version(Contents):
    """A published snapshot of a table. Version 0 is the state before the first write.

    ``progress`` holds the progress markers of jobs. It is committed atomically with the data,
    so a restarted job sees either both its rows and its marker, or neither.
    """

    number: int
    action: str
    published_at: str
    progress: Progress


_INITIAL_VERSION = Version(
    StructType(), [], number=0, action="", published_at="", progress={}
)


class Table:
    """A versioned table stored under ``location`` and registered in the catalog as ``name``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self._files = HadoopFiles(spark, location)
        self.location = self._files.absolute(location)
        self._last_published = _INITIAL_VERSION

    def current(self) -> Version:
        """Return the latest published version."""
        latest_manifest = self._files.last_matching(self.location, "_versions/*.json")
        return self.version(
            _parse_version_number(latest_manifest) if latest_manifest else 0
        )

    def version(self, version_number: int) -> Version:
        """Return the version with the given number."""
        for cached in (_INITIAL_VERSION, self._last_published):
            if cached.number == version_number:
                return cached
        manifest = json.loads(self._files.read_text(self._version_file(version_number)))
        return Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        manifest_paths = self._files.matching(self.location, "_versions/*.json")
        return [self.version(_parse_version_number(path)) for path in manifest_paths]

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current().number > 0

    def read(self) -> DataFrame:
        """Read the table through the catalog, registering it first if the entry is missing or stale."""
        version = self.register()
        return self.spark.table(self.name).drop(*version.shown[:1])

    def read_version(self, version_number: int) -> DataFrame:
        """Read a snapshot of the table at the given version, unaffected by later commits."""
        version = self._written(self.version(version_number))
        base_df = self.read_folders(version.folders, version.schema)
        if not version.changes:
            return base_df
        return apply_changes(
            base_df,
            self.read_folders(version.changes, version.change_schema),
            version.key,
        )

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders, published or not. Columns missing from a folder are read as null."""
        if not folders:
            return literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(escaped, folders))

    def register(self) -> Version:
        """Point the catalog entry at the current version and return that version."""
        version = self._written(self.current())
        manifest_path = self._version_file(version.number)
        entry = catalog.CatalogEntry(self.spark, self.name)
        if entry.stamp is not None and not entry.stamp.startswith(f"{self.location}/"):
            raise ValueError(
                f"The catalog name {self.name} belongs to a table outside {self.location}."
            )
        is_next_version = entry.stamp == self._version_file(version.number - 1)
        if entry.stamp != manifest_path and not (
            is_next_version
            and entry.extend(self.version(version.number - 1), version, manifest_path)
        ):
            entry.switch(version, self.location, manifest_path)
        return version

    def write_folders(
        self, df: DataFrame, partitioning: Partitioning | None = None, **options: Any
    ) -> list[str]:
        """Stage ``df`` in new folders that are not yet visible to readers, and return them for ``publish``."""
        folder = f"{self.location}/{uuid.uuid4().hex}"
        if partitioning is None:
            df.write.options(**options).parquet(folder)
            return [folder]
        partitioning.arrange(df).write.options(**options).partitionBy(
            partitioning.name
        ).parquet(folder)
        return self._files.matching(folder, f"{partitioning.name}=*")

    def publish(
        self,
        base: Version,
        action: str,
        contents: Contents,
        progress: Progress | None = None,
    ) -> Version:
        """Commit ``contents`` as the version after ``base``. Raises ``FileExistsError`` on a commit conflict.

        ``progress`` is merged into the progress markers of ``base``; a value of None removes a marker.
        """
        merged_progress = {
            key: value
            for key, value in {**base.progress, **(progress or {})}.items()
            if value is not None
        }
        now = datetime.now(UTC).isoformat(timespec="seconds")
        commit_info = {
            "number": base.number + 1,
            "action": action,
            "published_at": now,
            "progress": merged_progress,
        }
        version = Version(
            **{**vars(contents), "schema": contents.schema.toNullable(), **commit_info}
        )
        manifest = {**vars(version), "schema": version.schema.jsonValue()}
        self._files.create(
            self._version_file(version.number), json.dumps(manifest).encode()
        )
        self._last_published = version
        self.register()
        return version

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(_INITIAL_VERSION, "create", Contents(schema, []))
        return self

    def adopt(
        self,
        path: str,
        columns: Sequence[str] | None = None,
        for_appending: bool = False,
    ) -> "Table":
        """Create the table from existing unpartitioned Parquet data, unless it exists. The source is never modified.

        ``columns`` selects and orders the table's columns. The data is referenced in place, but a single file is
        copied if ``for_appending`` is set: a catalog table can span several folders, but not a file and a folder.
        """
        if self.exists():
            self.register()
            return self
        source_fs = HadoopFiles(self.spark, path)
        df = self.spark.read.parquet(escaped(path)).select(*columns or "*")
        folders = (
            self.write_folders(df)
            if for_appending and source_fs.is_file(path)
            else [source_fs.absolute(path)]
        )
        self.publish(_INITIAL_VERSION, "adopt", Contents(df.schema, folders))
        return self

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        partitioning: Partitioning | None = None,
    ) -> Version:
        """Append rows without rewriting existing ones. New columns evolve the schema; type changes are rejected."""
        base = self.current()
        if len(base.folders) == 1 and HadoopFiles(self.spark, base.folders[0]).is_file(
            base.folders[0]
        ):
            raise ValueError(
                f"{self.name} is a lone file that was not adopted for appending; compact it first."
            )
        schema = merge_schemas(base.schema, df.schema)
        if base.changes:
            # Pending changes would mask appended rows with the same keys, so compact them in a full rewrite.
            combined_df = self.read_version(base.number).unionByName(
                df, allowMissingColumns=True
            )
            return self.replace(combined_df, progress, new_schema=True)
        new_folders = self.write_folders(conform_to_schema(df, schema), partitioning)
        return self.publish(
            base,
            APPEND,
            replace(base, schema=schema, folders=[*base.folders, *new_folders]),
            progress,
        )

    def replace(
        self, df: DataFrame, progress: Progress | None = None, new_schema: bool = False
    ) -> Version:
        """Overwrite all rows. A schema mismatch is rejected unless ``new_schema`` is set."""
        base = self.current()
        if base.number and not new_schema:
            validate_schema(base.schema, df.schema)
        return self.publish(
            base, "replace", Contents(df.schema, self.write_folders(df)), progress
        )

    def section(self, partitioning: Partitioning, changes_df: DataFrame) -> "Section":
        """Return the partitions affected by ``changes_df``. For a new table they are empty, with that DataFrame's schema.

        If there are uncompacted upserts, the section covers the whole table.
        """
        base = self.current()
        if base.changes:
            return Section(
                self, base, partitioning, base.folders, self.read_version(base.number)
            )
        folders = partitioning.folders_for(changes_df, base.folders)
        existing_df = self.read_folders(
            folders, base.schema if base.number else changes_df.schema
        )
        return Section(self, base, partitioning, folders, existing_df)

    def restore(self, version_number: int) -> Version:
        """Republish an earlier version with its progress markers. This is a metadata-only operation."""
        base = self.current()
        target = self._written(self.version(version_number))
        progress = {**dict.fromkeys(base.progress), **target.progress}
        return self.publish(base, f"restore version {version_number}", target, progress)

    def rewind(self, version_number: int) -> None:
        """Roll back any commits after the given version, such as the partial output of a failed job."""
        if self.current().number != version_number:
            self.restore(version_number)

    def appended_since(
        self, version_number: int, ignored_actions: Collection[str] = ()
    ) -> DataFrame | None:
        """Return the rows appended after a version, or None if any other action outside ``ignored_actions`` occurred."""
        versions = [
            self.version(number)
            for number in range(
                version_number, self._written(self.current()).number + 1
            )
        ]
        if not versions or any(
            version.action not in (APPEND, *ignored_actions) for version in versions[1:]
        ):
            return None
        appends = [
            new.folders[len(old.folders) :]
            for old, new in pairwise(versions)
            if new.action == APPEND
        ]
        return self.read_folders(
            [folder for folders in appends for folder in folders], versions[-1].schema
        )

    def obsolete_folders(self, versions_to_keep: int) -> list[str]:
        """List the folders referenced only by older versions, safe to delete once those no longer need restoring."""
        history = self.history()
        retained = {
            folder
            for version in history[-max(versions_to_keep, 1) :]
            for folder in version.all_folders
        }
        referenced = {folder for version in history for folder in version.all_folders}
        return sorted(
            folder
            for folder in referenced - retained
            if folder.startswith(f"{self.location}/")
        )

    def _written(self, version: Version) -> Version:
        if version.number == 0:
            raise LookupError(f"Table {self.name} has not been written yet.")
        return version

    def _version_file(self, version_number: int) -> str:
        return f"{self.location}/_versions/{version_number:08d}.json"


def _parse_version_number(manifest_path: str) -> int:
    return int(manifest_path.removesuffix(".json").rpartition("/")[2])


@dataclass(frozen=True)
class Section:
    """A set of complete table partitions and the ``rows`` they contain."""

    table: Table
    base: Version
    partitioning: Partitioning
    folders: Sequence[str]
    rows: DataFrame

    def replace(
        self, df: DataFrame, action: str, progress: Progress | None = None
    ) -> Version:
        """Overwrite these partitions with ``df``, leaving the table's other folders untouched."""
        schema = merge_schemas(self.base.schema, df.schema)
        new_folders = self.table.write_folders(
            conform_to_schema(df, schema), self.partitioning
        )
        unchanged_folders = sorted(set(self.base.folders) - set(self.folders))
        contents = Contents.partitioned(
            schema, [*unchanged_folders, *new_folders], self.partitioning
        )
        return self.table.publish(self.base, action, contents, progress)
