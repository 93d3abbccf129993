"""Near-duplicate detection using ProbMinHash signatures, LSH banding, exact verification and connected components.

Exact duplicates are removed first. Texts whose signatures match on a full band share a bucket. No step materializes
all pairs in a bucket:

1. Each text is verified against its most frequent bucket leader (the lowest node id in a bucket). This merges even
   a very large group of near duplicates into one component (``family``) with one comparison per member.
2. Buckets that still span several components are compared in tiles, first by signature and then exactly for texts
   with a candidate match. A tile emits only edges that connect two components.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from orderflow.llm.documents import digest, doc_id, select_rows_by_key, sanitized_text
from orderflow.llm.kernels.probminhash import Shingles, WeightedSet, probability_jaccard
from orderflow.llm.kernels.words import text_bytes
from orderflow.llm.tasks import iter_chunks, make_text_udf
from orderflow.llm.tiles import map_tiles, screen_tiles, replicate_to_tiles
from orderflow.operators.components import connected_components
from orderflow.operators.joins import lookup_join
from orderflow.session import broadcasting_by_measured_size
from orderflow.sources.scratch import keeps_only_result, materialize

_BUCKET_KEY = ["bucket"]
_SKETCH_BYTES = 1 << 18
_LEADER_STEPS = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their probability Jaccard similarity on shingles of ``shingle_words`` words is at least
    ``threshold``. With the default bands, recall is 99.95% at a similarity of 0.8 and nearly 100% at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 7

    def __post_init__(self):
        if not (1 <= self.band_rows <= 7 and 1 <= self.bands <= 128):
            raise ValueError(
                "A bucket is one 64-bit number, which holds up to 128 bands of up to 7 rows."
            )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature, or null if it has no words."""
        results = []
        for chunk in iter_chunks(texts, size=_SKETCH_BYTES):
            shingles = Shingles.of(texts[chunk], self.shingle_words)
            signatures = shingles.signatures(self.bands * self.band_rows)
            results += [
                row.tobytes() if count else None
                for row, count in zip(signatures, np.diff(shingles.bounds))
            ]
        return pa.array(results, pa.binary())

    def buckets(self, sketches: DataFrame) -> DataFrame:
        """Assign each ``node`` one ``bucket`` per band: the band index in the top byte, its rows in the lower bytes."""
        bands = sketches.where("signature IS NOT NULL").withColumn(
            "band", explode(lit([*range(self.bands)]))
        )
        band_value_sql = f"CAST(conv(hex(substring(signature, band * {self.band_rows} + 1, {self.band_rows})), 16, 10) AS long)"
        return bands.selectExpr(
            "node", f"shiftleft(CAST(band AS long), 56) + {band_value_sql} AS bucket"
        )

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the similarity threshold."""
        return pa.array(
            map(self._linked, self._sets(left_texts), self._sets(right_texts)),
            pa.bool_(),
        )

    def verify(
        self,
        tile: pa.RecordBatch,
        left: np.ndarray,
        right: np.ndarray,
        pair_mask: np.ndarray,
    ) -> np.ndarray:
        """Verify candidate pairs exactly and return the edges of a spanning forest over the tile's components."""
        shingle_sets = self._sets(tile["text"])
        component_ids = tile["family"].to_numpy().copy()
        edges = []
        for i, j in zip(*self.plausible(tile, left, right, pair_mask)):
            if component_ids[i] != component_ids[j] and self._linked(
                shingle_sets[i], shingle_sets[j]
            ):
                low, high = sorted((component_ids[i], component_ids[j]))
                component_ids[component_ids == high] = low
                edges.append((low, high))
        return np.array(edges, np.int64).reshape(-1, 2).T

    def plausible(
        self,
        tile: pa.RecordBatch,
        left: np.ndarray,
        right: np.ndarray,
        pair_mask: np.ndarray,
    ) -> Sequence[np.ndarray]:
        """Return the candidate pairs that need exact verification.

        These collide in no earlier band, and their estimated similarity is at most four standard errors below the
        threshold.
        """
        size = self.bands * self.band_rows
        band = tile["bucket"][0].as_py() >> 56
        signatures = text_bytes(tile["signature"])[0].reshape(len(tile), size)
        left_rows, right_rows = (
            side[indices] for side, indices in zip((left, right), np.nonzero(pair_mask))
        )
        matches = signatures[left_rows] == signatures[right_rows]
        min_matches = size * self.threshold - 4 * np.sqrt(
            size * self.threshold * (1 - self.threshold)
        )
        candidates = np.flatnonzero(matches.sum(axis=1, dtype=np.uint16) >= min_matches)
        earlier_matches = matches[candidates, : band * self.band_rows].reshape(
            len(candidates), band, self.band_rows
        )
        new_candidates = candidates[~earlier_matches.all(axis=2).any(axis=1)]
        return left_rows[new_candidates], right_rows[new_candidates]

    def _sets(self, texts: pa.Array) -> list[WeightedSet]:
        return [
            shingle_set
            for chunk in iter_chunks(texts)
            for shingle_set in Shingles.of(texts[chunk], self.shingle_words).sets()
        ]

    def _linked(self, left: WeightedSet, right: WeightedSet) -> bool:
        return probability_jaccard(left, right) >= self.threshold


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    A cluster is a connected component of matching rows. Its ``class_id`` is its smallest ``doc_id``, with nulls
    sorted last. Exactly one row with that id is marked ``kept``, even if rows are duplicated. Null text is treated
    as empty, and a text without words matches only its exact duplicates. A tile holds about twice ``block_rows``
    texts; this setting does not affect the result.
    """
    clusters = _cluster_documents(docs, likeness, block_rows).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return clusters.selectExpr(
        "doc_id", "class_id", "class_size", "leads AND copy = 1 AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 256,
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` marks as ``kept``, with all their columns."""
    representatives = _cluster_documents(docs, likeness, block_rows).where("leads")
    keys_to_keep = representatives.select(
        _document_key(col("digest")).alias("key"), lit(1).alias("copies")
    )
    return select_rows_by_key(
        docs, _document_key(digest(sanitized_text())), keys_to_keep
    )


def _document_key(text_digest: Column) -> Column:
    """Build a composite document key that sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("unknown"), doc_id(), text_digest.alias("digest")
    )


def _cluster_documents(
    docs: DataFrame, likeness: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return the cluster and row count (``copies``) of each distinct ``doc_id`` and text ``digest``.

    ``leads`` marks the representative of each cluster.
    """
    # Broadcast by measured size because estimates are too low: each text expands to one row per band, and near
    # duplicates compress extremely well.
    with broadcasting_by_measured_size(docs.sparkSession):
        return _compute_clusters(docs, likeness, block_rows)


@keeps_only_result
def _compute_clusters(
    docs: DataFrame, likeness: SimilarityConfig, block_rows: int
) -> DataFrame:
    hashed_docs = docs.select(doc_id(), sanitized_text().alias("text")).withColumn(
        "digest", digest("text")
    )
    signature = make_text_udf(docs.sparkSession, likeness.signatures, "binary")("text")
    sketches = materialize(
        hashed_docs.select("doc_id", "digest", signature.alias("signature"))
    )
    distinct_sketches = sketches.groupBy("digest").agg(
        first("signature").alias("signature")
    )
    nodes = materialize(
        distinct_sketches.withColumn("node", monotonically_increasing_id())
    )
    components = nodes.join(
        _find_components(nodes, hashed_docs, likeness, block_rows), "node", "left"
    )
    components = components.select("digest", coalesce("family", "node").alias("family"))
    copy_counts = sketches.groupBy("doc_id", "digest").agg(F.count("*").alias("copies"))
    members = materialize(lookup_join(copy_counts, components, ["digest"])).withColumn(
        "key", _document_key(col("digest"))
    )
    clusters = members.groupBy("family").agg(
        F.min("key").alias("first"), F.sum("copies").alias("class_size")
    )
    return lookup_join(members, clusters, ["family"]).selectExpr(
        "doc_id",
        "digest",
        "copies",
        "first.doc_id AS class_id",
        "class_size",
        "key = first AS leads",
    )


def _find_components(
    nodes: DataFrame,
    hashed_docs: DataFrame,
    likeness: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Map each ``node`` connected to a lower one to its component id (``family``), the component's lowest node."""
    buckets = likeness.buckets(nodes)
    shared_buckets = (
        buckets.groupBy(*_BUCKET_KEY)
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
    )
    members = materialize(
        lookup_join(buckets, shared_buckets.drop("size"), _BUCKET_KEY)
    )
    candidates = nodes.join(members.select("node").distinct(), "node")
    texts = materialize(
        hashed_docs.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(candidates, "digest")
    )

    leader_edges = _link_to_leaders(members, texts, likeness)
    components = _propagate_leaders(texts.select("node"), leader_edges)
    tiled = replicate_to_tiles(
        materialize(members.drop("leader").join(components, "node")),
        _BUCKET_KEY,
        block_rows,
    )
    screened = screen_tiles(
        lookup_join(tiled, texts.select("node", "signature"), ["node"]),
        _BUCKET_KEY,
        likeness.plausible,
    )
    edges = map_tiles(
        lookup_join(screened, texts.drop("digest"), ["node"]),
        _BUCKET_KEY,
        likeness.verify,
        "a long, b long",
    )
    return connected_components(edges.union(leader_edges)).withColumnRenamed(
        "root", "family"
    )


def _link_to_leaders(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    collision_counts = members.where("node <> leader").groupBy("node", "leader").count()
    pairs = collision_counts.groupBy("node").agg(
        F.min(struct(-col("count"), "leader"))["leader"].alias("leader")
    )
    pairs = pairs.join(texts.select("node", "text"), "node")
    pairs = lookup_join(
        pairs, texts.selectExpr("node AS leader", "text AS leader_text"), ["leader"]
    )
    is_match = make_text_udf(members.sparkSession, likeness.are_linked, "boolean")(
        "text", "leader_text"
    )
    return materialize(
        pairs.select(col("node").alias("a"), when(is_match, col("leader")).alias("b"))
    )


def _propagate_leaders(nodes: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Assign each node a provisional component (``family``) by following leader edges for a few hops.

    Leaders are the lowest nodes in their buckets, so a few hops merge a dense cluster. Longer chains are resolved
    by the final connected components step.
    """
    components = nodes.withColumn("family", col("node"))
    leader_lookup = leader_edges.toDF("family", "leader")
    for _ in range(_LEADER_STEPS):
        components = lookup_join(
            components, leader_lookup, ["family"], "left"
        ).selectExpr("node", "coalesce(leader, family) AS family")
    return components
