"""Tests for bit packing, the shard format and token store round trips."""

import hashlib
import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from orderflow.llm import plans
from orderflow.llm.kernels.encoder import Encoder
from orderflow.llm.kernels.shards import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack,
    unpack,
)
from orderflow.llm.token_store import TokenStore
from orderflow.sources.files import HadoopFiles
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import documents, edge_case_rows, generate_text

EDGE_CASE_CHARACTERS = " \t\n\x1c\x85\xa0'sSJ\u0301\u030cΣé1.,`"


def tokenizer_file(name=plans.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[plans.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@pytest.fixture
def store(spark, tmp_path):
    return TokenStore(spark, str(tmp_path / "my store [1]"))


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [
        required_bit_width(size) for size in (1, 2, 3, 32_768, 32_769, 65_536, 100_000)
    ] == [1, 1, 2, 15, 16, 16, 17]


def test_ids_are_packed_least_significant_bit_first():
    assert pack(np.array([0b101, 0b011, 0b111]), 3) == bytes([0b11_011_101, 0b1])
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_round_trips_at_every_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(1 << bits, size=100), (1 << bits) - 1
    )
    packed = pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert unpack(packed, np.arange(len(ids)) * bits, bits).tolist() == ids.tolist()


def test_shard_supports_range_reads_across_blocks():
    ids = np.arange(100, dtype=np.uint32) * 19
    stream = io.BytesIO()
    writer = ShardWriter(stream, bits=11, block_tokens=7)
    writer.add([3, None], ids[:40], np.array([1, 39]))
    writer.add([-8], ids[40:], np.array([60]))
    writer.finish()
    shard = ShardReader(stream)
    assert (
        shard.doc_ids == [3, None, -8]
        and shard.document(1).tolist() == ids[1:40].tolist()
    )
    assert all(
        shard.tokens(a, b).tolist() == ids[a:b].tolist()
        for a in range(0, 101, 3)
        for b in range(a, 101, 5)
    )
    with pytest.raises(IndexError):
        shard.tokens(99, 101)
    with pytest.raises(ValueError, match="no complete"):
        ShardReader(io.BytesIO(stream.getvalue()[:-1]))


@settings(deadline=None, max_examples=300)
@example([" J\u030c It's.'s a,. `", ".b <|ENDOFTEXT|> <|endoftext|>."])
@given(
    st.lists(
        st.text(st.sampled_from(EDGE_CASE_CHARACTERS))
        | st.text(st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == expected


def test_edge_case_rows_round_trip_in_doc_id_order(store, odd_documents):
    store.write(odd_documents, tokenizer_file(), end_id=70_000, block_tokens=1001)
    stored_rows = store.read().orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 70_000])
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        -(2**63),
        0,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        2**63 - 1,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_shards_roll_over_and_orphan_files_are_ignored(spark, store, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    store.write(
        documents(spark, [generate_text(20, seed) for seed in range(12)]),
        tokenizer_file(),
        1,
        shard_tokens=50,
    )
    shard_path = next(Path(store.folder, "shards").glob("*.tokens"))
    shard_path.with_stem("lost-attempt").write_bytes(shard_path.read_bytes())
    assert store.manifest().count() >= 6
    assert [row.doc_id for row in store.read().orderBy("start").collect()] == list(
        range(12)
    )


def test_worker_crash_mid_shard_causes_no_data_loss_or_duplicates(
    spark, store, monkeypatch
):
    class CrashingShardWriter(ShardWriter):
        def finish(self):
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            super().finish()

    monkeypatch.setattr("orderflow.llm.token_store.ShardWriter", CrashingShardWriter)
    texts = [generate_text(20, seed) for seed in range(12)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    store.write(documents(spark, texts), tokenizer_file(), 1)
    assert (
        len(list(Path(store.folder, "shards").glob("*.tokens")))
        > store.manifest().count()
    )
    stored_ids = [row.ids for row in store.read().orderBy("start").collect()]
    assert stored_ids == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_write_can_be_retried_in_same_directory_after_failed_commit(
    spark, store, monkeypatch
):
    original_create = HadoopFiles.create

    def fail_on_metadata_write(files, path, content):
        if path.endswith("store.json"):
            raise ConnectionError("the process was lost")
        original_create(files, path, content)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopFiles, "create", fail_on_metadata_write)
        store.write(documents(spark, [(1, "first try")]), tokenizer_file(), 1)
    store.write(documents(spark, [(2, "second try")]), tokenizer_file(), 7)
    assert_rows_equal(store.read().select("doc_id", "start", "n_tokens"), [(2, 0, 3)])
    checksum = hashlib.sha256(Path(tokenizer_file()).read_bytes()).hexdigest()
    expected_metadata = {
        "tokenizer": plans.TOKENIZER_FILE,
        "tokenizer_sha256": checksum,
        "end_id": 7,
        "bits": 16,
    }
    assert expected_metadata.items() <= store.description().items()


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    store, no_documents
):
    store.write(no_documents, tokenizer_file(), 1)
    assert store.read().isEmpty()
    with pytest.raises(FileExistsError):
        store.write(no_documents, tokenizer_file(), 1)


def test_plan_reports_offset_and_checksum_per_document(spark, small_data):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    offset = 0
    expected = []
    for doc_id, text in sorted(
        to_tuples(
            plans.read_table(spark, small_data, "documents").select("doc_id", "text")
        )
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_rows_equal(plans.packed_token_ids(spark, small_data), expected)
