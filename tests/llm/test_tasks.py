"""Tests for the chunking, grouping and tiling helpers that bound the work per task."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array

from orderflow.llm.tasks import iter_chunks, map_groups
from orderflow.llm.tiles import TILE_KEY, map_tiles, replicate_to_tiles
from tests.comparing import assert_rows_equal, to_tuples


def test_chunks_cover_all_rows_and_split_after_long_text():
    texts = pa.array(["a" * length for length in (4, 0, 4, 50, 4, 4)])
    assert list(iter_chunks(texts, size=10)) == [slice(0, 4), slice(4, 5), slice(5, 6)]


def test_groups_are_complete_and_sorted_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def collect_group_ids(batch, bounds):
        yield [[batch["id"][start:end].to_pylist() for start, end in pairwise(bounds)]]

    df = spark.range(300).withColumn("key", expr("IF(id < 100, 0, id % 40)"))
    expected_df = df.groupBy("key").agg(sort_array(collect_list("id"))).drop("key")
    assert_rows_equal(
        map_groups(df, ["key"], ["id"], collect_group_ids, "ids array<long>", size=100),
        expected_df,
    )


def test_each_cross_family_pair_appears_in_exactly_one_tile(spark):
    def extract_pairs(tile, left, right, pair_mask):
        nodes, (left_idx, right_idx) = tile["node"].to_numpy(), np.nonzero(pair_mask)
        return np.sort([nodes[left[left_idx]], nodes[right[right_idx]]], axis=0)

    members_df = spark.range(90).selectExpr(
        "id AS node", "IF(id < 50, 0, id DIV 2) AS family", "id DIV 85 AS bucket"
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(to_tuples(members_df), 2)
        if a[2] == b[2] and a[1] != b[1]
    ]
    assert_rows_equal(
        map_tiles(
            replicate_to_tiles(members_df, ["bucket"], 8),
            ["bucket"],
            extract_pairs,
            "a long, b long",
        ),
        expected,
    )


def test_skewed_family_is_split_into_small_tiles_with_linear_row_count(spark):
    members_df = spark.range(30_000).selectExpr(
        "id AS node", "least(id, 3) AS family", "0L * id AS bucket"
    )
    tile_sizes_df = (
        replicate_to_tiles(members_df, ["bucket"], 100).groupBy(*TILE_KEY).count()
    )
    max_tile_size, total_rows = tile_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_tile_size < 200 and total_rows < 32_000
