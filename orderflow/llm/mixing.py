"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame functions.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and split into blocks with a
fixed word count. Each output slot (``seat``) holds one block. A source's k-th candidate block (``claim``, zero-based)
has the quotient target / (2k + 1), and slots go to the highest quotients. Slots fill shards in allocation order, so
each shard has integer quotas and a training run that stops early still sees the target proportions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from orderflow.functions.basic import is_positive
from orderflow.llm.documents import digest, doc_id, select_rows_by_key, sanitized_text
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordered import OrderedGroups
from orderflow.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CLAIMS_PER_ROW = 256


@dataclass(frozen=True)
class MixConfig:
    """Size, epoch and sharding settings for a mix.

    The mix targets ``volume`` times the corpus word count and uses each word at most ``max_epochs`` times. Blocks
    have ``block_words`` words, or fewer if the mix would otherwise have fewer than ``least_blocks`` blocks.
    """

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    least_blocks: int = 16_384
    blocks_per_shard: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A data mix in which each source meets its target to within about one block.

    Null text counts as zero words, and documents without words are never sampled. A null source is treated as a
    regular source. Duplicate rows and rows with a null id count as separate documents. The result is deterministic
    for a given seed.
    """

    docs: DataFrame
    recipe: MixConfig
    block_words: int
    tape: DataFrame
    seats: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
    ) -> "Mix":
        """Build a mix from ``weights`` (``source``, ``weight``), redistributing any shortfall from small sources.

        Sources without a positive, finite weight are not sampled. Duplicate weights for a source are summed.
        """
        word_count = (
            regexp_count(sanitized_text(), lit(_WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        doc_sizes = materialize(
            docs.select(
                doc_id(), _source_column(), word_count, _document_key().alias("key")
            )
        )
        targets = materialize(_compute_source_targets(doc_sizes, weights, config))
        with_sort_key = doc_sizes.withColumn("draw", xxhash64(lit(config.seed), "key"))
        cumulative = OrderedGroups.of(
            with_sort_key, ["source"], ["draw", "key"]
        ).running_totals(end="size", place=lit(1))
        doc_offsets = materialize(
            lookup_join(cumulative.rows().drop("draw"), targets, ["source"])
        )
        target_words = targets.agg(F.sum("target")).first()[0] or 0
        block_words = max(
            1, min(config.block_words, round(target_words) // config.least_blocks)
        )
        return cls(
            docs,
            config,
            block_words,
            doc_offsets,
            materialize(_allocate_slots(targets, block_words, config)),
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def pieces(self) -> DataFrame:
        """Return the document spans (``first_word``, ``n_words``) a loader reads for each ``shard`` and ``seat``."""
        return self._pieces().select(
            "shard", "seat", "source", "epoch", "doc_id", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, words ``taken``, ``source``, ``source_size`` and ``target``."""
        return self._usage().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix as complete input rows, each repeated by its rounded sample count.

        Rounding affects at most a few documents per source: those at the boundaries of its sampled block range.
        """
        copy_counts = (
            self._usage()
            .where("size > 0")
            .groupBy("key")
            .agg(expr("int(round(sum(taken / size))) AS copies"))
        )
        return select_rows_by_key(self.docs, _document_key(), copy_counts)

    def _pieces(self) -> DataFrame:
        block_words = self.block_words
        doc_epochs = self.tape.where("size > 0").selectExpr(
            "*", f"explode(sequence(0, {self.recipe.max_epochs - 1})) epoch"
        )
        doc_epochs = doc_epochs.withColumn(
            "start", expr("epoch * source_size + end - size")
        )
        spans = doc_epochs.selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block",
        )
        spans = spans.withColumn(
            "first_word", expr(f"greatest(block * {block_words} - start, 0)")
        )
        spans = spans.withColumn(
            "n_words",
            expr(f"least((block + 1) * {block_words} - start, size) - first_word"),
        )
        return lookup_join(spans, self.seats, ["source", "block"])

    def _usage(self) -> DataFrame:
        sampled_words = (
            self._pieces()
            .groupBy("source", "place")
            .agg(F.sum("n_words").alias("taken"))
        )
        return lookup_join(
            self.tape, sampled_words, ["source", "place"], "left"
        ).fillna({"taken": 0})


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and nulls last."""
    sources = materialize(docs.select(_source_column()).distinct()).withColumn(
        "unnamed", isnull("source")
    )
    ranked = (
        OrderedGroups.of(sources, [], ["unnamed", "source"])
        .running_totals(rank=lit(1))
        .rows()
    )
    weights = array(*[lit(float(weight)) for weight in pattern])
    return ranked.select(
        "source",
        weights[((col("rank") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _document_key() -> Column:
    return digest(col("doc_id").cast("string"), _source_column(), sanitized_text())


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count by water-filling.

    A target is the source's weight times a common scale factor, capped at its ``supply``. Sources are exhausted in
    order of supply / weight. Each source gives a candidate factor, assuming all earlier sources are exhausted and
    the others split the remaining words by weight. The largest candidate is the correct factor.
    """
    weights = (
        weights.where(is_positive("weight"))
        .groupBy(_source_column())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = lookup_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
        "left",
    )
    sources = materialize(
        sources.selectExpr("*", f"source_size * {config.max_epochs} AS supply")
    )
    total_words, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    weighted = sources.where("weight > 0").selectExpr("*", "supply / weight AS reach")
    cumulative = OrderedGroups.of(weighted, [], ["reach", "source"]).running_totals(
        supplied="supply", spent="weight"
    )
    remaining_words = lit(config.volume * total_words) - col("supplied") + col("supply")
    remaining_weight = greatest(lit(total_weight) - col("spent"), lit(0)) + col(
        "weight"
    )
    scale = (
        cumulative.rows().agg(F.max(remaining_words / remaining_weight)).first()[0]
        or 0.0
    )
    target = least(col("supply").cast("double"), zeroifnull("weight") * float(scale))
    return sources.select("source", "source_size", target.alias("target"))


def _allocate_slots(
    targets: DataFrame, block_words: int, config: MixConfig
) -> DataFrame:
    """Assign a ``shard``, ``source`` and ``block`` to each output slot (``seat``, zero-based)."""
    available_words = col("source_size") * config.max_epochs
    block_count = ceil(available_words / block_words)
    # Count an exhausted source's partial last block as a full block so that very small sources are not dropped.
    quota = when(col("target") >= available_words, block_count).otherwise(
        col("target") / block_words
    )
    sources = targets.where("target > 0").select(
        "source", "source_size", block_count.alias("blocks"), quota.alias("votes")
    )
    source_count, total_quota = sources.agg(
        count("*"), zeroifnull(F.sum("votes"))
    ).first()
    total_slots = math.floor(round(total_quota, 6) + 0.5)
    max_slots = least(
        "blocks",
        ceil(col("votes") * ((total_slots + source_count) / (total_quota or 1))) + 1,
    )
    candidates = (
        sources.withColumn("last", max_slots - 1)
        .selectExpr("*", f"explode(sequence(0L, last, {_CLAIMS_PER_ROW}L)) AS first")
        .repartition(
            int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "source",
            "first",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_CLAIMS_PER_ROW - 1}, last))) AS claim",
        )
        .selectExpr(
            "source",
            "source_size",
            "claim",
            "-votes / (2 * claim + 1) AS negated_quotient",
        )
    )
    ranked = OrderedGroups.of(
        materialize(candidates), [], ["negated_quotient", "source"]
    ).running_totals(rank=lit(1))
    allocated = (
        ranked.rows()
        .where(col("rank") <= total_slots)
        .withColumn("seat", col("rank") - 1)
    )
    shard = expr(f"seat DIV {config.blocks_per_shard} AS shard")
    return allocated.select(
        "seat", shard, "source", _select_block(block_words, config.seed).alias("block")
    )


def _select_block(block_words: int, seed: int) -> Column:
    """Map a source's ``claim`` index to a block, starting each epoch at a seeded offset and wrapping around.

    A block that crosses the end of its epoch is selected last.
    """
    candidate_index = col("claim")
    epoch = f"(claim * {block_words} DIV source_size)"
    first_block = expr(f"({epoch} * source_size + {block_words - 1}) DIV {block_words}")
    full_blocks = expr(f"({epoch} + 1) * source_size DIV {block_words}") - first_block
    offset = shiftrightunsigned(xxhash64(lit(seed), "source", expr(epoch)), 2)
    return when(
        candidate_index - first_block < full_blocks,
        first_block + pmod(candidate_index + offset, full_blocks),
    ).otherwise(candidate_index)
