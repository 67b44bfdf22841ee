"""Tests for the chat template. All conversations are synthetic."""

import re

from logtally.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    parse_turns,
    extract_span_text,
)
from logtally.llm.digests import compute_conversation_digests
from logtally.llm.inputs import CORPUS_SCHEMAS
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_colliding_columns


def make_turns_df(spark, rows):
    return with_colliding_columns(make_df(spark, CORPUS_SCHEMAS["conversations"], rows))


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_content(spark):
    rows = [
        (1, 2, "assistant", "😀 </s>"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yes?"),
    ]
    [formatted] = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        formatted.text == "<|user|>\nHi</s>\n<|assistant|>\nYes?<|next|>😀 <\\/s></s>\n"
    )
    assert [formatted.text[slice(*span)] for span in formatted.loss_spans] == [
        "Yes?",
        "😀 <\\/s>",
    ]


def test_adversarial_roles_and_texts_round_trip(spark, chance):
    fragments = [*CONTROL_STRINGS, "<|next|>", "|>\n", "</s>\n", *"<|>/s[\\$1\n"]

    def make_adversarial_text() -> str:
        return "".join(chance.choices(fragments, k=chance.randrange(6)))

    roles = ["assistant", "assistant", "user", "next", "", ">", "<", "|", "a|>\nb"]
    conversations = {
        n: [(chance.choice(roles), make_adversarial_text()) for _ in range(6)]
        for n in range(200)
    }
    conversations[200] = [
        ("assistant", text) for text in EDGE_CASE_TEXTS if text is not None
    ]
    conversations[201] = [("user", "a"), ("user", "\nb"), ("next", "c")]
    rows = [
        (n, index, *turn)
        for n, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, chance.sample(rows, len(rows)))
    )
    parsed_df = formatted_df.select(
        "conv_id", "text", parse_turns("text"), extract_span_text("loss_spans", "text")
    )
    parsed_rows = parsed_df.collect()
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, _, turns, _ in parsed_rows
    } == conversations
    for conv_id, text, _, loss_text in parsed_rows:
        assert loss_text == "".join(
            content for role, content in conversations[conv_id] if role == "assistant"
        )
        assert not re.search(r"\[/?INST]|<s>", text)
    assert "Python" not in parsed_df._jdf.queryExecution().executedPlan().toString()


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [(1, 0, "b", "y"), (1, 0, "b", "x"), (1, 0, "b", "x"), (1, None, None, None)]
    formatted_df = format_conversations(
        make_turns_df(spark, [*rows, (None, 5, "a", "z")])
    )
    assert collect_sorted_rows(formatted_df.select("conv_id", "text")) == [
        (1, "<||>\n</s>\n<|b|>\nx<|next|>x<|next|>y</s>\n"),
        (None, "<|a|>\nz</s>\n"),
    ]
    assert (
        compute_conversation_digests(
            format_conversations(make_turns_df(spark, []))
        ).count()
        == 0
    )


def test_segmenting_large_conversation_preserves_digests(spark):
    rows = [(1, n - 50, ("user", "assistant")[n % 2], f"turn {n}") for n in range(300)]
    turns_df = make_turns_df(spark, rows + [(1, 7, "user", "the same again")] * 300)
    segments_df = format_conversations(turns_df, segment_turns=64, segment_bytes=500)
    assert max(len(row.text) for row in segments_df.collect()) < 600
    segmented, unsegmented = (
        collect_sorted_rows(
            compute_conversation_digests(formatted_df).drop("formatted_chars")
        )
        for formatted_df in (segments_df, format_conversations(turns_df))
    )
    assert segmented == unsegmented and segmented[0][:2] == (1, 600)
