"""Tokenize a corpus into bit-packed shard files that support random access from a training data loader.

A store is a folder containing ``shards/`` (in the ``kernels.shards`` format), a Parquet manifest listing the shards in
order, and ``store.json``, which names the manifest and the tokenizer. Each task or job attempt writes uniquely named
files, and ``store.json`` is committed last, atomically. A failure therefore leaves only orphan files, and an
interrupted job can be rerun on the same folder.
"""

import hashlib
import itertools
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from orderflow.llm.documents import doc_id, sanitized_text
from orderflow.llm.kernels.arrays import changes, find_runs
from orderflow.llm.kernels.encoder import Encoder
from orderflow.llm.kernels.shards import ShardReader, ShardWriter, required_bit_width
from orderflow.llm.tasks import Columns, iter_chunks, map_batches, map_partitions
from orderflow.operators.ordered import OrderedGroups
from orderflow.sources.files import HadoopFiles, escaped
from orderflow.sources.scratch import materialize, scratch_scope

_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus in a folder accessible to both Spark and PyArrow: a shared mount, HDFS, S3 or GCS."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        block_tokens: int = 1 << 16,
        shard_tokens: int = 1 << 28,
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write the documents in ascending ``doc_id`` order.

        All rows are stored, including duplicates. Null text is treated as empty and produces only ``end_id``. Null ids
        sort last, and ties are broken by text hash. Shards roll over shortly after ``shard_tokens`` tokens, always
        at a document boundary. Raises ``FileExistsError`` if the folder already contains a store.
        """
        self.require_unused()
        files = HadoopFiles(self.spark, self.folder)
        tokenizer_bytes = Path(tokenizer_file).read_bytes()
        encoder = Encoder(tokenizer_bytes.decode())
        bit_width = required_bit_width(max(encoder.vocabulary_size, end_id + 1))
        shard_dir = self._shard_folder()
        encoder_bc = self.spark.sparkContext.broadcast(encoder)
        files.make_folder(shard_dir)

        def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                for rows in iter_chunks(batch["text"]):
                    ids, bounds = encoder_bc.value.encode(batch["text"][rows])
                    yield batch["doc_id"][rows].to_pylist(), np.insert(
                        ids, bounds[1:], end_id
                    ), np.diff(bounds) + 1

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            fs, path = _resolve_filesystem(shard_dir)
            partition_id = TaskContext.get().partitionId()
            chunks = encode_batches(batches)
            for shard_index, first_chunk in enumerate(chunks):
                filename = (
                    f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.tokens"
                )
                with fs.open_output_stream(f"{path}/{filename}") as stream:
                    writer = ShardWriter(stream, bit_width, block_tokens)
                    for chunk in itertools.chain([first_chunk], chunks):
                        writer.add(*chunk)
                        if writer.token_count >= shard_tokens:
                            break
                    writer.finish()
                yield [
                    [partition_id],
                    [shard_index],
                    [filename],
                    [len(writer.doc_ids)],
                    [writer.token_count],
                ]

        # Sort before encoding, because sampling for range partitioning evaluates the input a second time.
        texts_df = docs.select(doc_id(), sanitized_text().alias("text"))
        sorted_df = texts_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        metadata = {
            "manifest": f"manifest-{uuid.uuid4().hex}",
            "tokenizer": Path(tokenizer_file).name,
            "tokenizer_sha256": hashlib.sha256(tokenizer_bytes).hexdigest(),
            "end_id": end_id,
            "bits": bit_width,
        }
        with scratch_scope():
            schema = "part int, number int, file string, n_docs long, n_tokens long"
            shards_df = materialize(map_partitions(sorted_df, write_shards, schema))
            offsets_df = (
                OrderedGroups.of(shards_df, [], ["part", "number"])
                .running_totals(end="n_tokens")
                .rows()
            )
            manifest = offsets_df.selectExpr(
                "file", "end - n_tokens AS start", "n_docs", "n_tokens"
            )
            manifest.write.parquet(f"{self.folder}/{metadata['manifest']}")
        files.create(self._description_file(), json.dumps(metadata, indent=2).encode())

    def require_unused(self) -> None:
        """Raise ``FileExistsError`` if the folder contains a committed store."""
        if HadoopFiles(self.spark, self.folder).exists(self._description_file()):
            raise FileExistsError(f"{self.folder} holds a token store already.")

    def description(self) -> dict[str, Any]:
        """Return the metadata: ``tokenizer``, ``tokenizer_sha256``, ``end_id``, ``bits`` and ``manifest`` folder."""
        return json.loads(
            HadoopFiles(self.spark, self.folder).read_text(self._description_file())
        )

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, token offset (``start``), ``n_docs`` and ``n_tokens``."""
        return self.spark.read.parquet(
            escaped(f"{self.folder}/{self.description()['manifest']}")
        )

    def read(self, with_ids: bool = True) -> DataFrame:
        """Read each document's ``doc_id``, corpus offset (``start``), ``n_tokens``, ``ids_crc32`` and optional ``ids``.

        The checksum is computed over the unpacked ids as little-endian 32-bit integers, so it can verify the files.
        """
        shard_dir = self._shard_folder()

        def read_shards(manifest_batch: pa.RecordBatch) -> Iterator[Columns]:
            fs, path = _resolve_filesystem(shard_dir)
            for entry in manifest_batch.to_pylist():
                with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                    for columns in _read_shard_documents(
                        ShardReader(stream), entry["start"]
                    ):
                        yield columns if with_ids else columns[:-1]

        manifest = self.manifest()
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
            ", ids array<long>" if with_ids else ""
        )
        return map_batches(
            manifest.repartition(max(1, manifest.count())), read_shards, schema
        )

    def _description_file(self) -> str:
        return f"{self.folder}/store.json"

    def _shard_folder(self) -> str:
        return HadoopFiles(self.spark, self.folder).absolute(f"{self.folder}/shards")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://", 1))


def _read_shard_documents(shard: ShardReader, token_offset: int) -> Iterator[Columns]:
    for first, count in zip(*find_runs(changes(shard.bounds[:-1] // _TOKENS_PER_READ))):
        bounds = shard.bounds[first : first + count + 1]
        ids, local_bounds = (
            shard.tokens(bounds[0], bounds[-1]).astype("<u4", copy=False),
            bounds - bounds[0],
        )
        yield [
            shard.doc_ids[first : first + count],
            token_offset + bounds[:-1],
            np.diff(bounds),
            [
                zlib.crc32(ids[start:end])
                for start, end in itertools.pairwise(local_bounds.tolist())
            ],
            pa.ListArray.from_arrays(local_bounds.astype(np.int32), ids),
        ]
