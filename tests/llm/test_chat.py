"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit, size

from kinfold.llm.chat import ChatTemplate, conversation_digests, format_conversations
from tests.compare import group_by_key, rows
from tests.llm.texts import EDGE_CASE_TEXTS, sort_nulls_first, sha256

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant_text(frame):
    turns_df = frame(
        TURNS_SCHEMA,
        (1, 2, "assistant", "b</s>"),
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "a"),
    )
    (chat,) = format_conversations(turns_df).collect()
    assert chat.formatted == (
        "<|im_start|>user<|im_sep|>😀<|im_end|><|im_start|>assistant<|im_sep|>a<|im_more|>b<\\/s><|im_end|>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "a",
        "b<\\/s>",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "[+]", "</s>", ())]
)
@pytest.mark.parametrize("turns_per_segment", [2, 1024])
def test_random_conversations_round_trip(frame, template, turns_per_segment):
    rng = random.Random(0)
    fragments = [*template.controls, "\\", "<", "|im_end|>", "[", "/s>", "\n", "a"]

    def generate_turn() -> tuple:
        text = rng.choice(
            [*EDGE_CASE_TEXTS, *["".join(rng.choices(fragments, k=5))] * 30]
        )
        role = rng.choice(
            ["user", "assistant", "assistant", None, f"\\{template.body}"]
        )
        return (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-3, 6)]),
            role,
            text,
        )

    turns = [generate_turn() for _ in range(300)]
    turns += turns[:20]
    expected = []
    for conv_id, conv_turns in group_by_key(turns, lambda row: row[0]).items():
        messages = [
            row[2:]
            for row in sorted(
                (idx is None, idx or 0, role or "", text or "")
                for _, idx, role, text in conv_turns
            )
        ]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )

    turns_df = frame(TURNS_SCHEMA, *turns).withColumns(
        {name: lit(1) for name in ("segment", "turns", "parts", "formatted")}
    )
    digests_df = conversation_digests(
        format_conversations(turns_df, template, turns_per_segment), template
    )
    assert rows(digests_df.drop("formatted_chars")) == sort_nulls_first(expected)


def test_splits_long_conversation_into_bounded_segments(spark):
    turns_df = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "'a' AS text"
    )
    assert rows(format_conversations(turns_df).select(size("loss_spans"))) == [
        (904,),
        *[(1024,)] * 4,
    ]


def test_empty_input_returns_no_conversations(frame):
    assert (
        conversation_digests(format_conversations(frame(TURNS_SCHEMA))).collect() == []
    )


@pytest.mark.parametrize("joiner", ["#", "\\n", "##", "<s>>", "<|im_end|>"])
def test_rejects_control_strings_that_cannot_be_escaped(joiner):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(joiner=joiner)
