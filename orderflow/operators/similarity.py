"""Exact Jaccard similarity between sets, without comparing all pairs.

Identical sets are deduplicated first. The distinct sets are matched by prefix filtering (Xiao et al., 2008):
with members sorted by ascending frequency, two similar sets must share a member in their prefixes.
Very frequent members sort last, so they generate almost no candidate pairs.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    first,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from orderflow.functions.fingerprints import group_fingerprint
from orderflow.operators.components import connected_components
from orderflow.operators.dedup import earliest_per_key
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordered import OrderedGroups
from orderflow.sources.scratch import materialize

# A member or fingerprint shared by more sets than this is a hot key, whose pairs are not generated in a single task.
SLICE = 64
_SIGNATURE_SIZE = 48
# The MinHash prefilter drops pairs estimated this many standard errors below the threshold. The false negative
# rate is about one in ten thousand for pairs exactly at the threshold.
_PREFILTER_STD_ERRORS = 3.6


@dataclass(frozen=True)
class SimilarSets:
    """An index for finding sets whose Jaccard similarity is at least ``threshold``.

    ``sets`` has every ``set_id`` with its ``size``, MinHash ``signature``, canonical ID in ``original`` (the lowest
    ID among identical sets), and the number of identical sets in ``copies``. ``members`` has the members that occur
    in more than one canonical set, each with its ``position`` in its set.
    """

    sets: DataFrame
    members: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, memberships: DataFrame, threshold: Fraction) -> "SimilarSets":
        """Build the index from ``(set_id, member)`` rows, which may contain duplicates."""
        memberships = materialize(memberships.distinct())
        minhash_sql = ", ".join(
            f"min(hash(draw, {seed}))" for seed in range(_SIGNATURE_SIZE)
        )
        aggs = count("*").alias("size"), group_fingerprint("member").alias("content")
        hashed = memberships.withColumn("draw", xxhash64("member"))
        summaries = materialize(
            hashed.groupBy("set_id").agg(
                *aggs, expr(f"array({minhash_sql}) AS signature")
            )
        )
        canonical_ids = summaries.groupBy("content").agg(
            F.min("set_id").alias("original"), count("*").alias("copies")
        )
        sets = materialize(
            lookup_join(summaries, canonical_ids, ["content"]).drop("content")
        )

        canonical_members = lookup_join(
            memberships,
            sets.where("set_id = original").select("set_id", "size"),
            ["set_id"],
        )
        frequencies = (
            canonical_members.groupBy("member")
            .agg(count("*").alias("holders"))
            .where("holders > 1")
        )
        shared = materialize(lookup_join(canonical_members, frequencies, ["member"]))
        # Members unique to one set are the rarest and sort first. They are not stored, but offset the other positions.
        unique_counts = shared.groupBy("set_id").agg(
            (first("size") - count("*")).alias("unshared")
        )
        ranked = (
            OrderedGroups.of(shared, ["set_id"], ["holders", "member"])
            .running_totals(rank=lit(1))
            .rows()
        )
        members = lookup_join(ranked, unique_counts, ["set_id"]).selectExpr(
            "set_id", "size", "member", "holders", "unshared + rank AS position"
        )
        return cls(sets, materialize(members), threshold)

    def pairs(self) -> DataFrame:
        """Return the similar pairs ``(a, b)`` where ``a < b``, with their ``shared`` member count and ``similarity``.

        Candidate pairs are prefiltered by MinHash signature before their exact overlap is computed.
        """
        self_pairs = self.sets.where("set_id = original AND copies > 1").selectExpr(
            "set_id AS a", "set_id AS b", "size AS shared", "1D AS similarity"
        )
        prefixes_a, prefixes_b = self._prefixes()
        pairs = self._verified(
            _salted_join(prefixes_b, prefixes_a, "member"), screen=True
        ).unionByName(self_pairs)
        for side in ("a", "b"):
            copies = self.sets.selectExpr(
                f"original AS {side}", f"set_id AS copy_{side}", _salt_expr("copies")
            )
            pairs = _salted_join(pairs, copies, side)
        return pairs.where("a <> b OR copy_a < copy_b").selectExpr(
            "least(copy_a, copy_b) AS a",
            "greatest(copy_a, copy_b) AS b",
            "shared",
            "similarity",
        )

    def groups(self) -> DataFrame:
        """Return every ``set_id`` with its ``root``, the lowest ID in its connected component of similar sets."""
        prefixes_a, prefixes_b = self._prefixes()
        if prefixes_a.where(col("holders") > SLICE).isEmpty():
            edges = self._verified(prefixes_a.join(prefixes_b, "member"))
        else:
            edges = self._links_among_crowds(prefixes_a, prefixes_b)
        return _with_root(self.sets, "original", connected_components(edges)).select(
            "set_id", "root"
        )

    def _links_among_crowds(
        self, prefixes_a: DataFrame, prefixes_b: DataFrame
    ) -> DataFrame:
        """Return edges spanning the similarity graph, without enumerating all pairs in large near-duplicate clusters.

        Each set is first compared with a single pivot set per prefix member, which connects such clusters.
        After that, only sets in different components are compared.
        """
        pivots = earliest_per_key(prefixes_a, ["member"], ["size_a", "a"])
        roots = connected_components(
            self._verified(lookup_join(prefixes_b, pivots, ["member"]))
        )
        prefixes_a = (
            _with_root(prefixes_a, "a", roots)
            .withColumn("slice", struct("root", "slice"))
            .drop("root")
        )
        cross_component = _salted_join(
            _with_root(prefixes_b, "b", roots),
            prefixes_a,
            "member",
            "root <> slice.root",
        )
        return self._verified(cross_component).select("a", "b").union(roots)

    def _prefixes(self) -> tuple[DataFrame, DataFrame]:
        """Return each set's prefix members, both as the smaller set ``a`` of a pair and as the larger set ``b``.

        At threshold t, the overlap is at least 2t / (1 + t) of the smaller set and t of the larger one. At least
        that many members (``rest``) must remain, counting from the first shared member.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        members = self.members.withColumn("rest", expr("size - position + 1"))
        prefixes_a = members.where(
            f"rest * {numerator + denominator} >= size * {2 * numerator}"
        ).selectExpr(
            "member",
            "set_id AS a",
            "size AS size_a",
            "rest AS rest_a",
            "holders",
            _salt_expr("holders"),
        )
        prefixes_b = members.where(f"rest * {denominator} >= size * {numerator}")
        return prefixes_a, prefixes_b.selectExpr(
            "member", "set_id AS b", "size AS size_b", "rest AS rest_b"
        )

    def _verified(self, prefix_matches: DataFrame, screen: bool = False) -> DataFrame:
        """Compute the exact overlap of pairs that share a prefix member, and return those that meet the threshold."""
        smaller_first = expr("size_a < size_b OR size_a = size_b AND a < b")
        candidates = prefix_matches.where(
            smaller_first & self._suffices(least("rest_a", "rest_b"))
        )
        candidates = candidates.select("a", "b", "size_a", "size_b").distinct()
        overlaps = (
            (self._screened(candidates) if screen else candidates)
            .join(self.members.selectExpr("set_id AS a", "member"), "a")
            .join(self.members.selectExpr("set_id AS b", "member"), ["b", "member"])
            .groupBy("a", "b", "size_a", "size_b")
            .agg(count("*").alias("shared"))
        )
        similar = overlaps.where(self._suffices(col("shared")))
        return similar.selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS similarity"
        )

    def _screened(self, pairs: DataFrame) -> DataFrame:
        df, threshold = pairs, float(self.threshold)
        for side in ("a", "b"):
            df = lookup_join(
                df,
                self.sets.selectExpr(
                    f"set_id AS {side}", f"signature AS signature_{side}"
                ),
                [side],
            )
        min_matches = _SIGNATURE_SIZE * threshold - _PREFILTER_STD_ERRORS * math.sqrt(
            _SIGNATURE_SIZE * threshold * (1 - threshold)
        )
        return df.where(
            size(array_intersect("signature_a", "signature_b")) >= min_matches
        ).select(*pairs.columns)

    def _suffices(self, overlap: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (col("size_a") + col("size_b")) * numerator
        )


def _salt_expr(count_col: str) -> str:
    return f"pmod(xxhash64(set_id), {count_col} div {SLICE} + 1) AS slice"


def _salted_join(
    left: DataFrame, salted: DataFrame, key: str, condition: str = "true"
) -> DataFrame:
    """Inner join with salting: replicate each left row to every salt (``slice``) of its key that meets ``condition``."""
    replicated = left.join(salted.select(key, "slice").distinct(), key).where(condition)
    return (
        replicated.hint("rebalance", key, "slice")
        .join(salted, [key, "slice"])
        .drop("slice")
    )


def _with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, roots.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn("root", coalesce("root", node_col))
