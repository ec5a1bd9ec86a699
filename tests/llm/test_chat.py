"""Tests for reply trees and the chat template. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from playlake.llm import chat
from playlake.llm.reply_trees import turns_to_messages
from tests.llm.support import table

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def parse_formatted_chats(formatted_df) -> dict:
    turns = chat.parse_turns(F.col("formatted"))
    loss_texts = chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
    rows = formatted_df.select("conv_id", "branch", turns, loss_texts).collect()
    return {
        (conv_id, branch): (list(map(tuple, turns)), loss_texts)
        for conv_id, branch, turns, loss_texts in rows
    }


def test_top_branches_match_reference_tree_traversal(spark):
    rng, messages, expected = random.Random(6), [], {}
    for conv_id, size in enumerate([1, 2, 9, 60]):
        paths = {}
        for message_id in rng.sample(range(1_000), size):
            parent_id = rng.choice(list(paths)[-4:]) if paths else None
            role = rng.choice(["user", "assistant"])
            messages.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    role,
                    f"text {message_id}",
                    float(rng.randrange(3)),
                )
            )
            paths[message_id] = [*paths.get(parent_id, []), messages[-1]]
        leaf_paths = [
            paths[leaf]
            for leaf in paths.keys() - {path[-1][2] for path in paths.values()}
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(msg[5] for msg in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        for branch, path in enumerate(leaf_paths[:3], 1):
            expected[conv_id, branch] = [msg[3:5] for msg in path], [
                msg[4] for msg in path if msg[3] == "assistant"
            ]
    assert (
        parse_formatted_chats(
            chat.format_conversations(
                table(spark, messages, MESSAGE_SCHEMA), branches=3
            )
        )
        == expected
    )


def test_handles_orphans_duplicates_cycles_and_nulls(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse copy", 1.0),
        (1, 2, 1, "assistant", "better copy", 2.0),
        (2, 1, 2, "user", "circle", 0.0),
        (2, 2, 1, "user", "circle", 0.0),
        (2, 3, 2, "user", "below the circle", 0.0),
        (None, 1, None, None, None, float("nan")),
        (None, None, 1, "assistant", "", 0.0),
    ]
    assert parse_formatted_chats(
        chat.format_conversations(
            table(spark, messages, MESSAGE_SCHEMA, "branch", "node")
        )
    ) == {
        (1, 1): ([("user", "orphan"), ("assistant", "better copy")], ["better copy"]),
        (None, 1): ([("", ""), ("assistant", "")], [""]),
    }


def test_turns_round_trip_with_arbitrary_content(spark):
    rng = random.Random(7)
    fragments = [
        "<",
        "\\",
        "turn>",
        "/turn>",
        "says>",
        "<turn>",
        "</turn>\n",
        "<says>",
        "\n",
        "🎈",
        "$1",
        "### ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(12)
    ] + ["long 🎈" * 50_000]
    turns = [
        (7, turn, "assistant" if turn % 3 == 0 else text[:9], text)
        for turn, text in enumerate(texts)
    ]
    turns += [
        (7, 20, "user", "twice"),
        (7, 20, "user", "twice"),
        (7, None, "assistant", "last"),
    ]
    turns_df = table(
        spark,
        turns[::-1],
        "conv_id long, turn long, role string, text string",
        "message_id",
        "score",
    )
    formatted_df = chat.format_conversations(turns_to_messages(turns_df))

    loss_texts = [text for _, _, role, text in turns if role == "assistant"]
    assert parse_formatted_chats(formatted_df) == {
        (7, 1): ([turn[2:] for turn in turns], loss_texts)
    }
    output = formatted_df.first().formatted
    assert {output.count(marker) for marker in ("<turn>", "<says>", "</turn>")} == {
        len(turns)
    }


@pytest.mark.parametrize(
    ("text", "escaped"), [(r"a < b \ <b>", r"a < b \ <b>"), (r"<\turn>", r"<\\turn>")]
)
def test_only_markers_are_escaped(spark, text, escaped):
    assert spark.range(1).select(chat.escape_markers(F.lit(text))).first()[0] == escaped


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(table(spark, [], MESSAGE_SCHEMA)).collect() == []
