"""Convert logged conversations into training text using only DataFrame functions.

A chat service logs the full history with every request, so most logged conversations are prefixes of a longer
one. Each turn gets a rolling hash of the conversation up to that turn. A conversation whose final hash matches an
intermediate hash of another is such a prefix, and an anti-join drops it. This step shuffles only hashes; the text
is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from orderflow.llm.documents import digest, sanitized_text
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordered import OrderedGroups
from orderflow.sources.scratch import keeps_only_result, materialize

_TURN_KEY = ["conv_id", "turn", "content"]
_PREFIX_KEY = ["position", "high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turn: Column) -> Column:
        """Render a turn as a struct of its formatted ``text`` and ``tail``, the trailing character count to train on."""
        text = concat(
            lit(self.opening),
            turn.role,
            lit(self.separator),
            turn.text,
            lit(self.closing),
        )
        trained_length = when(
            turn.role == self.trained_role, F.length(turn.text) + len(self.closing)
        )
        return struct(text.alias("text"), trained_length.alias("tail"))


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Render conversations from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), dropping prefixes of longer ones.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``: the character offsets
    (``start``, ``end``) of each response and its closing marker, for use as a loss mask. Identical conversations are
    deduplicated to the smallest id and counted in ``n_copies``. Conversations longer than ``turns_per_part`` turns
    are split into parts, which bounds row size without losing turns.

    Turn numbers are used only for ordering. Nulls sort last, and ties are broken by the turn's digest.
    Duplicate rows count once. A null text is treated as empty, a null role becomes ``unknown_role``, and rows with a
    null ``conv_id`` form one conversation.
    """
    role = coalesce(col("role").cast("string"), lit(template.unknown_role))
    normalized_df = turns.select(
        "conv_id", "turn", role.alias("role"), sanitized_text().alias("text")
    )
    normalized_df = normalized_df.withColumn("content", digest("role", "text"))
    indexed_df = _index_turns(normalized_df.select(*_TURN_KEY)).withColumn(
        "part", expr(f"(position - 1) DIV {turns_per_part}")
    )
    part_key = struct("conv_id", zeroifnull("part").alias("part")).alias("key")
    retained_keys_df = (
        indexed_df.where("n_copies IS NOT NULL").select(part_key, "n_copies").distinct()
    )
    # Few turns fall beyond the first part. As long as Spark can broadcast them, this join shuffles no text.
    overflow_df = materialize(indexed_df.where("part > 0").select(*_TURN_KEY, "part"))
    turn_struct = struct(isnull("turn"), "turn", "content", "role", "text")
    parts_df = (
        lookup_join(normalized_df, overflow_df, _TURN_KEY, "left")
        .groupBy(part_key)
        .agg(sort_array(collect_set(turn_struct)).alias("turns"))
    )
    rendered_df = parts_df.join(retained_keys_df, "key").withColumn(
        "turns", transform("turns", template.render)
    )
    return rendered_df.select(
        "key.*",
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        array_join("turns.text", "").alias("text"),
        _training_spans(col("turns")).alias("trained_spans"),
    )


@keeps_only_result
def _index_turns(turns: DataFrame) -> DataFrame:
    """Return distinct turns with a 1-based ``position`` and ``n_copies``, which is null for dropped conversations."""
    distinct_df = materialize(turns.distinct()).withColumn("unnumbered", isnull("turn"))
    # The rolling hash is a 128-bit sum of one term per turn and position. Unlike a hash chain, a sum can be
    # computed in chunks, so even a very long conversation is distributed across many tasks.
    hash_high, hash_low = (
        xxhash64(lit(salt), "position", "content").cast("decimal(20,0)")
        for salt in range(2)
    )
    ordered_turns = OrderedGroups.of(
        distinct_df, ["conv_id"], ["unnumbered", "turn", "content"]
    )
    prefixes_df = materialize(
        ordered_turns.running_totals(position=lit(1))
        .running_totals(high=hash_high, low=hash_low)
        .rows()
    )

    final_hashes_df = prefixes_df.groupBy("conv_id").agg(
        *[max_by(name, "position").alias(name) for name in _PREFIX_KEY]
    )
    deduplicated_df = final_hashes_df.groupBy(*_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes_df = prefixes_df.select(
        col("position") - 1, col("high") - hash_high, col("low") - hash_low
    ).toDF(*_PREFIX_KEY)
    retained_df = deduplicated_df.join(
        proper_prefixes_df.distinct(), _PREFIX_KEY, "left_anti"
    ).select("conv_id", "n_copies")
    return lookup_join(
        prefixes_df.select(*_TURN_KEY, "position"), retained_df, ["conv_id"], "left"
    )


def _training_spans(turns: Column) -> Column:
    """Return the offsets of each turn's last ``tail`` characters in the concatenated text, skipping null tails."""
    empty_offsets = array().cast("array<int>")
    lengths = transform(turns, lambda turn: F.length(turn.text))
    end_offsets = aggregate(
        lengths,
        empty_offsets,
        lambda acc, length: array_append(acc, zeroifnull(array_max(acc)) + length),
    )
    spans = zip_with(
        turns,
        end_offsets,
        lambda turn, end: struct((end - turn.tail).alias("start"), end.alias("end")),
    )
    return F.filter(spans, lambda span: span.start.isNotNull())
