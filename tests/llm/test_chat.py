"""Tests for chat formatting. All conversations and attachments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import collect_records
from tokentrail.llm.chat import format_conversations
from tokentrail.llm.chat_template import (
    PLACEHOLDERS,
    TURN_MARKERS,
    TokenExpansion,
    ConversationFlattener,
    ContentPart,
    parse_turns,
    unescape,
)
from tokentrail.llm.tokenizing import tokenizer_file

pytestmark = pytest.mark.usefixtures("tokenizer_folder")

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
NEAR_MISSES = [*"\\[]</s>\n é", "INST]", "[\\INST]", "<ima", "ge>"]
FRAGMENTS = [*TURN_MARKERS, *PLACEHOLDERS.values(), *NEAR_MISSES]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
roles = st.sampled_from(["user", "assistant", "system"]) | adversarial_texts


def collect_examples(turns_df, **options) -> list[dict]:
    formatted_df = format_conversations(
        turns_df, tokenizer_file("byte_bpe_50k.json"), **options
    )
    return collect_records(formatted_df.orderBy("conv_id", "section", "example"))


def extract_loss_text(formatted: str, spans) -> str:
    return "".join(unescape(formatted[start:end]) for start, end in spans)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.tuples(roles, st.lists(adversarial_texts, max_size=3)), max_size=4))
def test_text_cannot_inject_turn_markers_or_placeholders(turns):
    flattener = ConversationFlattener(TokenExpansion())
    for role, texts in turns:
        flattener.add_turn(role, [ContentPart(text=text) for text in texts])
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assistant_text = "".join(
        text for role, text in expected_turns if role == "assistant"
    )
    assert list(parse_turns(flattener.formatted())) == expected_turns
    assert (
        extract_loss_text(flattener.formatted(), flattener.loss_spans) == assistant_text
    )
    assert not any(
        placeholder in flattener.formatted() for placeholder in PLACEHOLDERS.values()
    )


def test_multimodal_parts_become_ordered_placeholders_with_token_counts(spark):
    fields = "type string, text string, uri string, width int, height int, seconds float, pages int"
    question = [
        ContentPart(text="Compare"),
        ContentPart("image", uri="cat.png", width=56, height=57),
        ContentPart("audio", uri="purr.wav", seconds=2.0),
        None,
        ContentPart("document", uri="care.pdf", pages=3),
    ]
    answer = [
        ContentPart(text="Same"),
        ContentPart("image"),
        ContentPart("riddle", text=" cat"),
    ]
    rows = [(1, 0, "user", question), (1, 1, "assistant", answer), (1, 2, "user", None)]
    schema = f"conv_id long, turn long, role string, content array<struct<{fields}>>"
    [example] = collect_examples(
        spark.createDataFrame(rows, schema), parts_column="content"
    )

    assert example["formatted"] == (
        "<s>[INST]Compare<image><audio><document>[/INST][ANS]Same<image> cat</s>[INST][/INST]"
    )
    assert [tuple(attachment.values()) for attachment in example["attachments"]] == [
        ("image", "cat.png", 16, 2 * 3),
        ("audio", "purr.wav", 23, 50),
        ("document", "care.pdf", 30, 768),
        ("image", None, 56, 1),
    ]
    assert example["loss_spans"] == [{"start": 52, "end": 56}, {"start": 63, "end": 67}]
    marker_tokens, word_tokens = 7, 3
    assert example["n_tokens"] == marker_tokens + word_tokens + 6 + 50 + 768 + 1


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 5, "assistant", None),
        (1, -1, None, "\U0001f600"),
        (None, 0, "tool", ""),
    ]
    conflicting_columns = {name: lit("x") for name in ("parts", "section", "formatted")}
    examples = collect_examples(
        spark.createDataFrame(rows, TURN_SCHEMA).withColumns(conflicting_columns)
    )
    assert [
        (row["conv_id"], *turn)
        for row in examples
        for turn in parse_turns(row["formatted"])
    ] == [
        (None, "tool", ""),
        (1, "", "\U0001f600"),
        (1, "assistant", ""),
        (1, "user", "a"),
        (1, "user", "a"),
        (1, "user", "b"),
        (1, "user", "last"),
    ]


def test_splits_long_conversation_at_turn_boundaries_without_data_loss(spark):
    texts = [f"{turn} " * (200_000 if turn == 3 else 1) for turn in range(25)]
    rows = [(7, turn, "assistant", text) for turn, text in enumerate(texts)]
    examples = collect_examples(
        spark.createDataFrame(rows[::-1], TURN_SCHEMA), max_turns=10, max_chars=1000
    )
    assert [row["n_turns"] for row in examples] == [4, 6, 10, 5]
    loss_texts = (
        extract_loss_text(row["formatted"], map(dict.values, row["loss_spans"]))
        for row in examples
    )
    assert "".join(loss_texts) == "".join(texts)


def test_handles_empty_input(spark):
    assert not collect_examples(spark.createDataFrame([], TURN_SCHEMA))
