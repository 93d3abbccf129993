"""Stage checkpointing for long jobs, so that a restarted job reruns only the interrupted stage.

Each stage attempt writes to its own Parquet directory. A commit marker, ``<stage>.json``, then records that directory
and its document count. The marker is written atomically, so partial output is never read and nothing is deleted.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.files import HadoopFiles, escaped
from orderflow.sources.scratch import scratch_folder, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageResults:
    """A job's checkpoints, keyed by stage name and stored in a directory shared by all executors."""

    spark: SparkSession
    folder: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "StageResults":
        """Return a temporary checkpoint store that lasts for the lifetime of the application."""
        return cls(spark, scratch_folder(spark, "stages"))

    @classmethod
    def of_inputs(
        cls, spark: SparkSession, root: str, input_paths: Sequence[str]
    ) -> "StageResults":
        """Return a persistent checkpoint store under ``root``, keyed by the files and directories in ``input_paths``.

        Adding, removing or modifying an input file invalidates the checkpoints. Changes to the stages themselves are
        not detected and require a new ``root``. Input files are listed, not read.
        """
        listing = spark.read.load(
            [escaped(path) for path in input_paths],
            "binaryFile",
            recursiveFileLookup=True,
        )
        (fingerprint,) = listing.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()
        return cls(spark, f"{root}/input-{fingerprint}")

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed result, computing it first unless an earlier run completed it.

        The stage's scratch space is released as soon as its result is written.
        """
        files = HadoopFiles(self.spark, self.folder)
        marker_path = f"{self.folder}/{name}.json"
        if files.exists(marker_path):
            logger.info("Stage %s was finished by an earlier run", name)
        else:
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope():
                compute().write.parquet(f"{self.folder}/{attempt_dir}")
            files.create(
                marker_path,
                json.dumps(
                    {
                        "folder": attempt_dir,
                        "documents": self._read(attempt_dir).count(),
                    }
                ).encode(),
            )
        metadata = json.loads(files.read_text(marker_path))
        logger.info("Stage %s left %d documents", name, metadata["documents"])
        return self._read(metadata["folder"])

    def _read(self, attempt_dir: str) -> DataFrame:
        return self.spark.read.parquet(escaped(f"{self.folder}/{attempt_dir}"))
