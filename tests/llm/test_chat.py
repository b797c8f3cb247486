"""Tests for chat template formatting and parsing. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, get_physical_plan
from tieout.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_conversations(formatted_df):
    """Return each conversation's turns and loss-span texts, parsed in segment order."""
    text, conversations = F.col("text"), {}
    parsed_cols = [
        chat.parse_turns(text),
        chat.extract_loss_texts(text, F.col("loss_spans")),
    ]
    for conv_id, turns, loss_texts in (
        formatted_df.orderBy("segment").select("conv_id", *parsed_cols).collect()
    ):
        all_turns, all_loss_texts = conversations.setdefault(conv_id, ([], []))
        all_turns += map(tuple, turns)
        all_loss_texts += loss_texts
    return conversations


def test_template_merges_same_role_turns_and_limits_loss_to_assistant(frame):
    messages = [
        ("user", "hi"),
        ("user", "<|im_end|>"),
        ("assistant", "👩 a"),
        ("assistant", "b"),
    ]
    turns_df = frame(
        TURNS_SCHEMA, *reversed([(1, i, *turn) for i, turn in enumerate(messages)])
    )
    formatted_df = chat.format_conversations(turns_df)
    (row,) = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user\nhi<|im_sep|><\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n👩 a<|im_sep|>b<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["👩 a", "b"]
    assert not re.search("Python|Arrow", get_physical_plan(formatted_df))


@pytest.mark.usefixtures("either_plan")
def test_arbitrary_turns_round_trip(frame):
    rng = random.Random(11)
    fragments = [
        chat.START,
        chat.END,
        chat.SEPARATOR,
        "<|line|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "é",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            conv_id,
            i,
            rng.choice([*roles, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for conv_id in range(60)
        for i in range(rng.randint(1, 5) if conv_id else 90)
    ]
    texts = [*EDGE_CASE_TEXTS, "<|é" * 300_000]
    rows += [(None, i, "assistant", text) for i, text in enumerate(texts)]
    expected = {}
    for conv_id, _, role, text in rows:
        turns, loss_texts = expected.setdefault(conv_id, ([], []))
        turns.append((role or "", text or ""))
        loss_texts += [text or ""] * (role == "assistant")
    rng.shuffle(rows)
    formatted_df = chat.format_conversations(
        frame(TURNS_SCHEMA, *rows), segment_turns=8
    )
    assert parse_conversations(formatted_df) == expected
    assert formatted_df.filter("conv_id = 0").count() == 12


def test_handles_ties_duplicates_column_name_collisions_and_empty_input(frame):
    schema = f"{TURNS_SCHEMA}, position int, segment int, parts int"
    messages = [
        (None, "a", "last"),
        (1, "b", "x"),
        (1, "a", "z"),
        (1, "a", "y"),
        (1, "a", "y"),
    ]
    turns_df = frame(schema, *[(1, *turn, 9, 9, None) for turn in messages])
    expected_turns = [("a", "y"), ("a", "y"), ("a", "z"), ("b", "x"), ("a", "last")]
    assert parse_conversations(chat.format_conversations(turns_df, ["b"])) == {
        1: (expected_turns, ["x"])
    }
    assert chat.format_conversations(frame(schema)).collect() == []
