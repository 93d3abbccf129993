"""Tests for conversation deduplication and chat template rendering. All turns are synthetic."""

import re

from orderflow.llm import plans
from orderflow.llm.chats import ChatTemplate, format_chats
from orderflow.llm.plans_sql import MAXIMAL_CHATS
from orderflow.sources.literal import literal_df
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import run_sql, with_clashing_columns

SHORT_TEMPLATE = ChatTemplate("<", ":", ">", trained_role="bot", unknown_role="?")


def make_turns_df(spark, rows):
    return with_clashing_columns(
        literal_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def make_alternating_turns(conversations, roles=("me", "bot")):
    """Build one turn per character, with alternating roles."""
    return [
        (conv_id, position * (conv_id + 1), roles[position % 2], char)
        for conv_id, conversation in enumerate(conversations)
        for position, char in enumerate(conversation)
    ]


def test_removes_duplicate_and_prefix_conversations(spark):
    rows = make_alternating_turns(["a", "ab", "abc", "abd", "abd", "ba", "bc"]) + [
        (7, 0, "bot", "a")
    ]
    expected = [
        (2, 1, "<me:a><bot:b><me:c>"),
        (3, 2, "<me:a><bot:b><me:d>"),
        (5, 1, "<me:b><bot:a>"),
        (6, 1, "<me:b><bot:c>"),
        (7, 1, "<bot:a>"),
    ]
    assert_rows_equal(
        format_chats(make_turns_df(spark, rows), SHORT_TEMPLATE).select(
            "conv_id", "n_copies", "text"
        ),
        expected,
    )


def test_splits_long_conversations_and_marks_responses_as_trained_spans(spark):
    parts = (
        format_chats(
            make_turns_df(spark, make_alternating_turns(["📦é語abc"])),
            SHORT_TEMPLATE,
            turns_per_part=4,
        )
        .orderBy("part")
        .collect()
    )
    assert [
        (part.n_turns, [part.text[start:end] for start, end in part.trained_spans])
        for part in parts
    ] == [
        (4, ["é>", "a>"]),
        (2, ["c>"]),
    ]


def test_handles_nulls_and_duplicate_turns(spark):
    rows = [
        (None, None, "bot", "x" * 500_000),
        (None, 5, None, None),
        (None, 5, None, None),
    ]
    assert to_tuples(
        format_chats(make_turns_df(spark, rows), SHORT_TEMPLATE).select(
            "conv_id", "text"
        )
    ) == [(None, f"<?:><bot:{'x' * 500_000}>")]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    chats = format_chats(make_turns_df(spark, []))
    assert chats.isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", chats._jdf.queryExecution().analyzed().toString()
    )


def assert_plan_matches_sql(spark, data_dir):
    expected = run_sql(
        MAXIMAL_CHATS, conversations=plans.read_table(spark, data_dir, "conversations")
    )
    actual = plans.formatted_chats(spark, data_dir)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, to_tuples(expected))


def test_plan_matches_reference_sql(spark, medium_data):
    assert_plan_matches_sql(spark, medium_data)


def test_chunked_hashing_handles_long_conversations_and_tied_turns(
    spark, folder_of, cut_small_tables
):
    rows = make_alternating_turns(
        ["abc" * 400, "abc" * 300, "abc" * 300 + "x", "ab"], ("user", "assistant")
    )
    rows += [(9, turn, "user", str(i)) for i in range(40) for turn in (1, None)]
    assert_plan_matches_sql(
        spark, folder_of(conversations=make_turns_df(spark, rows * 2))
    )
