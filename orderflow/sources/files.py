"""File operations not covered by the DataFrame API, for any file system that Spark is configured to use."""

import re
import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def escaped(path: str) -> str:
    """Escape glob characters so that a path matches literally. Spark's readers treat every path as a glob."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


class HadoopFiles:
    """Small-file access through the Hadoop FileSystem API, using the session's credentials and default file system."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def mounted(self, path: str) -> str | None:
        """Return the local file system path, or None if the path is only accessible through Hadoop."""
        scheme, _, local_path = self.absolute(path).partition(":")
        return local_path if scheme == "file" else None

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """List the paths under a folder that match a glob pattern, in ascending order."""
        return [status.getPath().toString() for status in self._glob(folder, pattern)]

    def last_matching(self, folder: str, pattern: str) -> str | None:
        """Return the last path that ``matching`` would list, or None, without fetching the others from the JVM."""
        statuses = self._glob(folder, pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._system.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> datetime:
        """Return the file's last modification time in UTC."""
        mtime_ms = self._system.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=mtime_ms)

    def read_by(self, df: DataFrame) -> list[str]:
        """Return the same paths as ``df.inputFiles()``, fetched in one JVM call instead of one per file."""
        return self._jvm.org.apache.hadoop.util.StringUtils.join(
            " ", df._jdf.inputFiles()
        ).split()

    def tail(self, path: str, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of a file."""
        stream = self._system.open(self._path(path))
        try:
            stream.seek(max(0, self.size(path) - num_bytes))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Allocate a unique, randomly named folder path under ``parent``."""
        return OwnFolder(self, parent, prefix)

    def _glob(self, folder: str, pattern: str):
        return self._system.globStatus(self._path(f"{escaped(folder)}/{pattern}")) or []


class OwnFolder:
    """A folder named and written by this process. These are the only paths the library ever deletes."""

    def __init__(self, fs: HadoopFiles, parent: str, prefix: str):
        self.path = fs.absolute(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system, self._handle = fs._system, fs._path(self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application's JVM exits."""
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)
