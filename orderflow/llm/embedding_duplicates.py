"""Detect near-duplicate embeddings with a random-projection forest, cosine verification and connected components.

Each leaf is first screened using 4-bit quantized codes, which produce no false negatives; a full vector is shuffled
only to the leaves where its code has a candidate match. Candidate pairs never leave a task. Each vector carries its
leaf IDs, so a pair is counted only in its first shared leaf, and each leaf emits only link counts and enough edges to
preserve connectivity.

Three optimizations limit the cost of dense clusters: identical vectors are deduplicated, oversized leaves are compared
in tiles, and vectors within half the threshold angle of a cluster centroid are counted without pairwise comparison,
since the triangle inequality guarantees that they match each other.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from orderflow.functions.basic import is_finite
from orderflow.llm.kernels.arrays import (
    lengths_to_bounds,
    build_list_array,
    owners,
    concat_ranges,
)
from orderflow.llm.kernels.forest import (
    TREE_SHIFT,
    Tree,
    assign_leaves,
    fit_forest,
    assign_leaders,
    l2_normalize,
)
from orderflow.llm.kernels.quantizer import (
    UNKNOWN_ERROR_BOUND,
    may_reach_cosine,
    quantize,
)
from orderflow.llm.kernels.words import text_bytes
from orderflow.llm.tasks import Columns, map_batches
from orderflow.llm.tiles import map_tiles, screen_tiles, replicate_to_tiles
from orderflow.operators.components import connected_components
from orderflow.operators.joins import lookup_join
from orderflow.sources.scratch import keeps_only_result, materialize

_LEAF_KEY = ["leaf", "length"]
_MIN_DEPTH = 2
# Minimum number of sampled vectors in a dense cluster, which bounds the number of centroids.
_MIN_CLUSTER_SIZE = 16


@dataclass(frozen=True)
class ForestSearch:
    """Search settings. Vectors are linked if their double-precision cosine similarity is at least ``threshold``.

    Trees are fitted on ``sample_size`` vectors, with a depth chosen for about ``leaf_size`` vectors per leaf; all
    vectors are then routed. Trees are added until a pair exactly at the threshold is found with probability ``recall``.
    More similar pairs have higher recall. Each tree shuffles a copy of the quantized codes, and trees are processed
    in batches of ``trees_at_once``.
    """

    threshold: float = 0.9
    recall: float = 0.98
    leaf_size: int = 512
    spill: float = 0.15
    least_trees: int = 8
    trees_at_once: int = 8
    sample_size: int = 4096
    seed: int = 0


@keeps_only_result
def embedding_components(
    embeddings: DataFrame, search: ForestSearch = ForestSearch()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the smallest
    non-null ID in the connected component, and ``kept`` flags the rows with that ID. Null, empty and zero vectors, and
    those with a null or non-finite element, have no links. Vectors of different lengths are never linked.
    """
    vectors_df = embeddings.select(
        "vec_id",
        when(_is_valid_vector(col("embedding")), col("embedding")).alias("vector"),
    )
    valid_df = vectors_df.where("vector IS NOT NULL")
    result_df = vectors_df.where("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    distinct_df = valid_df.groupBy("vector").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    if node_count := nodes_df.count():
        singletons_df = nodes_df.where("copies = 1").selectExpr(
            "first_id AS vec_id", "node"
        )
        duplicates_df = lookup_join(
            valid_df, nodes_df.where("copies > 1").select("vector", "node"), ["vector"]
        ).drop("vector")
        components_df = _find_links_and_components(nodes_df, node_count, search)
        result_df = result_df.unionByName(
            lookup_join(
                singletons_df.unionByName(duplicates_df), components_df, ["node"]
            ).drop("node")
        )
    return result_df.withColumn("kept", expr("vec_id <=> component_id"))


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, is_finite) & exists(vector, lambda x: x != 0)


def _find_links_and_components(
    nodes_df: DataFrame, node_count: int, search: ForestSearch
) -> DataFrame:
    broadcast_index = nodes_df.sparkSession.sparkContext.broadcast(
        _Index.fit(nodes_df, node_count, search)
    )
    schema = "node long, family long, length int, leaves array<long>, code binary, error float"
    indexed_df = materialize(
        map_batches(
            nodes_df.select("node", "vector"),
            lambda batch: broadcast_index.value.place(batch),
            schema,
        )
    )
    matches_df = _search_forest(
        nodes_df, indexed_df, len(broadcast_index.value.trees), search
    )

    by_family = indexed_df.join(nodes_df, "node").groupBy("family")
    families_df = by_family.agg(
        F.sum("copies").alias("family_size"), F.min("first_id").alias("first_id")
    )
    roots_df = connected_components(matches_df.select("a", "b")).withColumnRenamed(
        "node", "family"
    )
    families_df = materialize(
        families_df.join(roots_df, "family", "left").withColumn(
            "root", coalesce("root", "family")
        )
    )
    families_df = lookup_join(
        families_df,
        families_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    link_counts_df = indexed_df.join(
        matches_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = col("family_size") - 1 + zeroifnull("links")
    return lookup_join(link_counts_df, families_df, ["family"]).select(
        "node", n_links.alias("n_links"), "component_id"
    )


def _search_forest(
    nodes_df: DataFrame, indexed_df: DataFrame, tree_count: int, search: ForestSearch
) -> DataFrame:
    """Return the link counts and edges from ``_compare_tile`` across the leaves of all trees."""
    screened_dfs = [
        _screen_trees(indexed_df, tree_ids, search)
        for tree_ids in batched(range(tree_count), search.trees_at_once)
    ]
    candidates_df = nodes_df.join(
        reduce(DataFrame.union, screened_dfs).select("node").distinct(), "node"
    ).drop("first_id")
    candidates_df = materialize(
        candidates_df.join(indexed_df.select("node", "leaves"), "node")
    )
    compare = partial(_compare_tile, search.threshold)
    schema = "node long, links long, a long, b long"
    match_dfs = [
        map_tiles(
            lookup_join(screened_df, candidates_df, ["node"]),
            _LEAF_KEY,
            compare,
            schema,
        )
        for screened_df in screened_dfs
    ]
    return reduce(DataFrame.union, map(materialize, match_dfs))


def _screen_trees(
    indexed_df: DataFrame, tree_ids: Sequence[int], search: ForestSearch
) -> DataFrame:
    """Return the node-to-tile assignments in the given trees where the node's code has a candidate match."""
    members_df = indexed_df.select(
        "node", "family", "length", explode("leaves").alias("leaf")
    )
    members_df = members_df.where(shiftright("leaf", TREE_SHIFT).isin(*tree_ids))
    tiled_df = replicate_to_tiles(members_df, _LEAF_KEY, 2 * search.leaf_size)
    tiled_codes_df = lookup_join(
        tiled_df, indexed_df.select("node", "code", "error"), ["node"]
    )
    return materialize(
        screen_tiles(
            tiled_codes_df, _LEAF_KEY, partial(_find_candidate_pairs, search.threshold)
        )
    )


@dataclass(frozen=True)
class _Index:
    """Fitted trees, dense-cluster centroids and the minimum cosine similarity for cluster membership."""

    trees: list[Tree]
    centres: np.ndarray
    reach: float

    @classmethod
    def fit(
        cls, nodes_df: DataFrame, node_count: int, search: ForestSearch
    ) -> "_Index":
        """Fit the index on a sample, counting near-duplicates once so that dense clusters do not skew the splits."""
        hash_bucket = pmod(xxhash64(lit(search.seed), "vector"), lit(node_count))
        sample_df = (
            nodes_df.where(hash_bucket < 2 * search.sample_size)
            .orderBy(hash_bucket, "vector")
            .limit(search.sample_size)
        )
        vectors = sample_df.select("vector").toArrow()["vector"].combine_chunks()
        sample = l2_normalize(
            _to_matrix(vectors, int(np.median(vectors.value_lengths())))
        )
        leaders = assign_leaders(sample, search.threshold)
        unique_leaders, cluster_sizes = np.unique(leaders, return_counts=True)
        scale = node_count / len(sample)
        depth = max(
            _MIN_DEPTH,
            math.ceil(math.log2(len(unique_leaders) * scale / search.leaf_size)),
        )
        forest_params = (
            search.threshold,
            search.spill,
            search.recall,
            search.least_trees,
            search.seed,
        )
        dense_clusters = unique_leaders[
            cluster_sizes >= max(_MIN_CLUSTER_SIZE, search.leaf_size / scale)
        ]
        centroids = np.array(
            [sample[leaders == cluster].mean(axis=0) for cluster in dense_clusters]
        ).reshape(-1, sample.shape[1])
        min_similarity = math.cos(math.acos(search.threshold) / 2) + 1e-9
        return cls(
            fit_forest(sample[unique_leaders], depth, *forest_params),
            l2_normalize(centroids),
            min_similarity,
        )

    def place(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each node with its family ID, vector length, leaf IDs, quantized code and error bound.

        Nodes in a dense cluster share a negative family ID; all others use their own node ID.
        """
        dimension = self.centres.shape[1]
        lengths = batch["vector"].value_lengths().to_numpy()
        vectors = l2_normalize(_to_matrix(batch["vector"], dimension))
        family_ids = batch["node"].to_numpy().copy()
        for cluster_id, centroid in enumerate(self.centres, 1):
            family_ids[(vectors @ centroid >= self.reach) & (lengths == dimension)] = (
                -cluster_id
            )
        rows, leaves = assign_leaves(self.trees, vectors)
        codes, errors = quantize(vectors)
        errors[lengths != dimension] = UNKNOWN_ERROR_BOUND
        yield [
            batch["node"],
            family_ids,
            lengths,
            build_list_array(leaves, rows, len(batch)),
            list(map(bytes, codes)),
            errors,
        ]


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a matrix with ``dimension`` columns, truncating or padding other lengths for routing only."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == dimension).all():
        return values.reshape(-1, dimension)
    matrix = np.zeros((len(lengths), dimension))
    value_indices = concat_ranges(
        lengths_to_bounds(lengths)[:-1], np.minimum(lengths, dimension)
    )
    matrix[np.arange(dimension) < lengths[:, None]] = values[value_indices]
    return matrix


def _find_candidate_pairs(
    threshold: float,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
) -> list[np.ndarray]:
    """Return the row pairs that may meet the similarity threshold, based on their quantized codes."""
    codes = text_bytes(tile["code"])[0].reshape(len(tile), -1)
    left_indices, right_indices = np.nonzero(
        wanted
        & may_reach_cosine(codes, tile["error"].to_numpy(), left, right, threshold)
    )
    return [left[left_indices], right[right_indices]]


def _compare_tile(
    threshold: float,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
) -> list[np.ndarray]:
    """Verify a tile's pairs by exact cosine similarity.

    For each node with new links, return its ID, linked row count, family ID and smallest connected family ID.
    """
    vectors = l2_normalize(_to_matrix(tile["vector"], tile["length"][0].as_py()))
    linked = wanted & (vectors[left] @ vectors[right].T >= threshold)
    row_mask = linked.any(axis=1)
    column_mask = linked.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    linked = linked[np.ix_(row_mask, column_mask)]
    linked &= ~_shares_earlier_leaf(tile, left, right)
    node_ids, family_ids, copies = (
        tile[name].to_numpy() for name in ("node", "family", "copies")
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = family_ids.copy()
    link_counts[left] += linked @ copies[right]
    link_counts[right] += copies[left] @ linked
    for row, match_mask in zip(left, linked):
        roots_to_merge = np.append(roots[right[match_mask]], roots[row])
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return [
        column[link_counts > 0] for column in (node_ids, link_counts, family_ids, roots)
    ]


def _shares_earlier_leaf(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that share a leaf with a lower ID than this tile's leaf."""
    leaf_lists = tile["leaves"].take(np.concatenate((left, right)))
    leaves = leaf_lists.flatten().to_numpy()
    rows = owners(lengths_to_bounds(leaf_lists.value_lengths().to_numpy()))
    is_earlier = leaves < tile["leaf"][0].as_py()
    unique_leaves, columns = np.unique(leaves[is_earlier], return_inverse=True)
    membership = np.zeros((len(leaf_lists), len(unique_leaves)), np.float32)
    membership[rows[is_earlier], columns] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0
