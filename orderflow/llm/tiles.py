"""Pairwise comparison of the members of each bucket, scaling to buckets of any size.

Each bucket is split into blocks, and each pair of blocks forms a tile that can be processed independently. Members
of the same *family* are already known to match. Blocks of a bucket's largest family are never compared with each
other, so the cost of a large group of near-duplicates is linear in its size rather than quadratic.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderflow.llm.tasks import Columns, map_groups
from orderflow.operators.joins import lookup_join

TILE_KEY = ("low_block", "high_block")

TileComparator = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]
]


def replicate_to_tiles(
    members: DataFrame, bucket_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Assign each member (``node``, ``family``) to a ``block`` and replicate it to every tile of that block.

    Any two members of a bucket from different families are compared in exactly one tile. The average block has at
    most ``block_size`` members. Buckets with a single family produce no tiles.
    """
    bucket_layouts = (
        members.groupBy(*bucket_cols, "family")
        .count()
        .groupBy(*bucket_cols)
        .agg(
            F.sum("count").alias("total"),
            F.max(struct("count", "family")).alias("largest"),
        )
        .where("total > largest.count")
        .withColumn(
            "apart",
            expr(
                f"IF(total > {block_size} AND 4 * largest.count > {block_size}, largest.count, 0)"
            ),
        )
        .selectExpr(
            *bucket_cols,
            "IF(apart > 0, largest.family, NULL) AS settled",
            f"ceil((total - apart) / {block_size}) AS open_blocks",
            f"ceil(apart / {block_size}) AS settled_blocks",
        )
    )
    is_settled = expr("family <=> settled")
    node_hash = xxhash64("node")
    n_open = col("open_blocks")
    n_settled = col("settled_blocks")
    block = when(is_settled, n_open + pmod(node_hash, n_settled)).otherwise(
        pmod(node_hash, n_open)
    )
    partner_blocks = sequence(
        lit(0), when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    )
    return (
        lookup_join(members, bucket_layouts, bucket_cols)
        .select(
            *members.columns,
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def map_tiles(
    tiled_df: DataFrame,
    bucket_cols: Sequence[str],
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Apply ``compare(tile, left, right, pair_mask)`` to each tile and concatenate the columns it returns.

    ``left`` and ``right`` are the row indices of the tile's two blocks, and ``pair_mask`` selects the pairs to compare.
    """

    def compare_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[Sequence[np.ndarray]]:
        block, low, high, family = (
            batch[name].to_numpy() for name in ("block", *TILE_KEY, "family")
        )
        for start, end in pairwise(bounds):
            left, right = (
                np.flatnonzero(block[start:end] == side[start]) for side in (low, high)
            )
            pair_mask = family[start + left, None] != family[start + right]
            if low[start] == high[start]:
                pair_mask &= left[:, None] < right
            yield compare(batch.slice(start, end - start), left, right, pair_mask)

    def process_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterable[Columns]:
        yield [np.concatenate(column) for column in zip(*compare_tiles(batch, bounds))]

    return map_groups(
        tiled_df, [*bucket_cols, *TILE_KEY], ["node"], process_batch, schema
    )


def screen_tiles(
    tiled_df: DataFrame, bucket_cols: Sequence[str], find_candidates: TileComparator
) -> DataFrame:
    """Return the tile assignments of the members paired by ``find_candidates(tile, left, right, pair_mask)``.

    This lets callers shuffle a small sketch to every tile, and the full value only to tiles with a candidate match.
    """
    output_cols = [*bucket_cols, *TILE_KEY, "block", "node", "family"]

    def select_candidate_rows(
        tile: pa.RecordBatch, *pair_args: np.ndarray
    ) -> list[np.ndarray]:
        row_indices = np.union1d(*find_candidates(tile, *pair_args))
        return [tile[name].to_numpy()[row_indices] for name in output_cols]

    return map_tiles(
        tiled_df,
        bucket_cols,
        select_candidate_rows,
        ", ".join(f"{name} long" for name in output_cols),
    )
