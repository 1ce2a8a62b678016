"""All conversations in this file are synthetic test data."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.chat import ChatTemplate, build_prefix_trees, decode_conversations
from lakeward.llm.conversations import (
    TURN_OVERHEAD,
    split_conversations,
    summarize_conversations,
)
from lakeward.operators.frames import literal_frame
from tests.llm.corpora import sort_rows, generate_text, sha256, read_table_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKUP_FRAGMENTS_STRATEGY = st.lists(
    st.sampled_from(["<turn>", "</turn>", "<text>", "\\", "<", "turn>", "\n", "a"])
)


def chats_to_rows(chats):
    return [
        (i, turn, *message)
        for i, chat in chats.items()
        for turn, message in enumerate(chat)
    ]


def rows_to_chats(rows):
    chats = defaultdict(list)
    ordered = sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    )
    for conv_id, _, role, text in ordered:
        chats[conv_id].append((role or "", text or ""))
    return chats


def assert_round_trip(trees_df, tokenizer, rows):
    expected = [
        (conv_id, chat, "".join(text for role, text in chat if role == "assistant"))
        for conv_id, chat in rows_to_chats(rows).items()
    ]
    actual = [
        (row.conv_id, list(map(tuple, row.turns)), row.trained_text)
        for row in decode_conversations(trees_df, tokenizer).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            MARKUP_FRAGMENTS_STRATEGY.map("".join),
            MARKUP_FRAGMENTS_STRATEGY.map("".join),
        )
    )
)
def test_template_escapes_tags_in_content(turns):
    template = ChatTemplate()
    formatted = "".join(part for turn in turns for part in template.format(*turn))
    assert template.parse(formatted) == turns
    assert {formatted.count(tag) for tag in ("<turn>", "<text>", "</turn>")} == {
        len(turns)
    }


def test_prefix_tree_deduplicates_shared_turns_and_isolates_branches(frame, tokenizer):
    system = ("system", "Be brief.")
    hello = ("user", "Hello")
    hi = ("assistant", "Hi")
    chats = {
        1: [system, hello, hi],
        2: [system, hello, ("assistant", "Good day"), ("user", "Bye")],
        3: [system, ("user", "Why?"), hi],
        4: [system, hello],
        5: [system, hello, hi],
    }
    (tree,) = build_prefix_trees(
        frame(chats_to_rows(chats), TURN_SCHEMA), tokenizer
    ).collect()
    assert len(tree.turns) == 7
    assert [turn.start for turn in tree.turns] == [
        0,
        *(turn.end for turn in tree.turns[:-1]),
    ]
    for conv_id, _, last_turn in tree.conversations:
        last = tree.turns[last_turn]
        visible_indices = [
            i for span in (*last.ancestors, last) for i in range(span.start, span.end)
        ]
        parts = [
            part for turn in chats[conv_id] for part in ChatTemplate().format(*turn)
        ]
        expected_tokens = [
            token for part in parts for token in tokenizer.encode_ordinary(part)
        ]
        assert [tree.input_ids[i] for i in visible_indices] == expected_tokens
        assert [tree.position_ids[i] for i in visible_indices] == list(
            range(len(expected_tokens))
        )
    for index, turn in enumerate(tree.turns):
        descendants = [
            other_index
            for other_index, other in enumerate(tree.turns)
            if any(span.start <= turn.start < span.end for span in other.ancestors)
        ]
        assert descendants == list(
            range(index + 1, index + 1 + len(descendants))
        ), "not depth-first"


def test_chats_sharing_first_turn_are_split_into_bounded_trees(
    spark, spark_at_scale, tokenizer
):
    chats = {
        i: [
            ("system", "Be brief."),
            ("user", f"topic {i % 5}"),
            ("assistant", generate_text(i % 40, 20)),
        ]
        for i in range(60)
    }
    rows = chats_to_rows(chats)

    def build_trees(session, partitions):
        turns_df = literal_frame(session, rows, TURN_SCHEMA).repartition(partitions)
        return build_prefix_trees(
            turns_df, tokenizer, max_conversations=8, max_tokens=450
        )

    actual = build_trees(spark_at_scale, 5).collect()
    assert sort_rows(actual) == sort_rows(build_trees(spark, 1))
    assert 8 < len(actual) == len({tree.tree_id for tree in actual}) < 25
    assert all(
        len(tree.conversations) <= 8 and len(tree.input_ids) <= 450 for tree in actual
    )
    assert_round_trip(build_trees(spark, 2), tokenizer, rows)


def make_skewed_rows():
    """Return turns with mostly null IDs, a heavily duplicated row, and a turn larger than a part."""
    roles = ["user", "assistant"]
    return [
        *(
            (None, turn // 2, roles[turn % 2], generate_text(turn, turn % 9))
            for turn in range(300)
        ),
        (None, None, "assistant", "no turn number </turn>"),
        *[(1, 0, "assistant", "again")] * 100,
        (2, 0, "assistant", generate_text(2, 900)),
        *(
            (i, turn, roles[turn], generate_text(i * turn, 5))
            for i in range(3, 20)
            for turn in (0, 1)
        ),
    ]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_split_conversations_matches_sequential_reference(request, session):
    rows, expected = make_skewed_rows(), []
    for conv_id, chat in rows_to_chats(rows).items():
        sizes = [TURN_OVERHEAD + len("".join(message).encode()) for message in chat]
        for index, message in enumerate(chat):
            part = sum(sizes[:index]) // 1000 if sum(sizes) > 1000 else None
            expected.append((conv_id, *message, part))
    turns_df = literal_frame(
        request.getfixturevalue(session), rows, TURN_SCHEMA
    ).repartition(5)
    assert sort_rows(split_conversations(turns_df, 1000).drop("turn")) == sort_rows(
        expected
    )


def test_oversized_conversation_yields_bounded_trees_and_full_summary(
    spark_at_scale, tokenizer
):
    rows, expected = make_skewed_rows(), []
    for conv_id, chat in rows_to_chats(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        trained_text = "".join(text for role, text in chat if role == "assistant")
        size = sum(
            len(part) for message in chat for part in ChatTemplate().format(*message)
        )
        expected.append(
            (
                conv_id,
                len(chat),
                sha256(transcript),
                len(trained_text),
                sha256(trained_text),
                size,
            )
        )
    turns_df = literal_frame(spark_at_scale, rows, TURN_SCHEMA).repartition(5)
    trees_df = build_prefix_trees(turns_df, tokenizer, part_bytes=1000)
    assert trees_df.selectExpr("max(size(turns))").first()[0] <= 1000 // TURN_OVERHEAD
    summary_df = summarize_conversations(decode_conversations(trees_df, tokenizer))
    assert sort_rows(summary_df.drop("tree_id")) == sort_rows(expected)


def test_edge_case_rows_round_trip(frame, tokenizer):
    rows = [
        (1, None, "assistant", "no turn number"),
        (1, 0, None, "no role"),
        (1, 1, "assistant", None),
        (1, 2, "assistant", "twice\\"),
        (1, 2, "assistant", "twice\\"),
        (1, 2, "assistant", "a tie </turn>\n<turn>user<text> <|endoftext|>"),
        (None, 0, "user", "no conversation 🙂"),
        (2, 0, "assistant", generate_text(1, 50_000)),
        *((3, turn, "user", "deep") for turn in range(1500)),
    ]
    turns_df = frame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS seat", "'x' AS family", "2 AS input_ids"
    )
    assert_round_trip(build_prefix_trees(turns_df, tokenizer), tokenizer, rows)


def test_empty_input_returns_no_trees(frame, tokenizer):
    assert_round_trip(
        build_prefix_trees(frame([], TURN_SCHEMA), tokenizer), tokenizer, []
    )


def test_sample_conversations_round_trip(frame, tokenizer, larger_tables):
    rows = read_table_rows(
        larger_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_round_trip(
        build_prefix_trees(frame(rows, TURN_SCHEMA), tokenizer), tokenizer, rows
    )
