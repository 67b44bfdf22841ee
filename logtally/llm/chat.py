"""Format conversations as training text with a loss mask, using only native Spark expressions.

A message consists of ``<|role|>``, a newline, its text, ``</s>`` and a newline. Consecutive turns
with the same role are merged into one message, separated by ``<|next|>``. Roles and texts are
escaped by inserting a backslash after every backslash and after the first character of every
control string. This prevents marker injection and lets ``parse_turns`` recover each turn exactly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from logtally.functions.columns import column, evaluate_once

ROLE_START = "<|"
ROLE_END = "|>\n"
NEXT_TURN = "<|next|>"
MESSAGE_END = "</s>\n"
# This template's markers, plus those that common chat tokenizers treat as special.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

_CONTROL_START_PATTERN = "|".join(
    f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS
)
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    segment_turns: int = 1024,
    segment_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segment``, ``text`` and ``loss_spans``: the code point offsets of the
    texts from ``trained_role`` (``start`` is zero-based, ``stop`` is exclusive).

    A typical conversation is a single segment. So that no conversation has to fit in one task or
    row, a new segment starts at every turn number that is a multiple of ``segment_turns``, and
    after ``segment_turns`` turns or ``segment_bytes`` bytes. Segments sort in conversation order
    and never split a turn.

    Null roles and texts are treated as empty, and a null turn number sorts just before 0. Ties are
    broken by role, then text, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Empty input returns no rows.
    """
    escaped_turns = turns.select(
        "conv_id",
        "turn",
        *(
            escape_control_strings(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
        floor(coalesce("turn", lit(0)) / segment_turns).alias("range"),
    )
    turn_window = Window.partitionBy("conv_id", "range").orderBy("turn", "role", "text")
    turn_bytes = octet_length("role") + octet_length("text") + len(NEXT_TURN)
    turn_bytes = greatest(turn_bytes, lit(segment_bytes // segment_turns))
    byte_offset = (
        F.sum(turn_bytes).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    segments = (
        escaped_turns.withColumn("part", floor(byte_offset / segment_bytes))
        .groupBy("conv_id", "range", "part")
        .agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))
    )
    pieces = _pieces(_merge_consecutive_turns(col("turns")), trained_role)
    return segments.withColumn("pieces", evaluate_once(pieces)).select(
        "conv_id",
        struct("range", "part").alias("segment"),
        array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role_and_body = _split_on_marker(
            substr(message, lit(len(ROLE_START) + 1)), ROLE_END, 2
        )
        texts = _split_on_marker(role_and_body[1], NEXT_TURN)
        roles = array_repeat(unescape_control_strings(role_and_body[0]), size(texts))
        return zip_with(
            roles,
            texts,
            lambda role, content: struct(
                role.alias("role"), unescape_control_strings(content).alias("text")
            ),
        )

    messages = array_remove(_split_on_marker(column(text), MESSAGE_END), "")
    return flatten(transform(messages, parse_message))


def extract_span_text(spans: Column | str, text: Column | str) -> Column:
    """Extract, unescape and concatenate the substrings covered by ``spans``."""
    span_texts = transform(
        spans,
        lambda span: unescape_control_strings(
            substr(text, span.start + 1, span.stop - span.start)
        ),
    )
    return array_join(span_texts, "")


def escape_control_strings(text: Column) -> Column:
    return regexp_replace(text, rf"\\|{_CONTROL_START_PATTERN}", r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Group ordered turns into messages, merging consecutive turns with the same role."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        is_same_role = last.role == turn.role
        preceding = when(
            is_same_role, F.slice(messages, 1, size(messages) - 1)
        ).otherwise(messages)
        texts = array_append(
            when(is_same_role, last.texts).otherwise(array()), turn.text
        )
        return array_append(
            preceding, struct(turn.role.alias("role"), texts.alias("texts"))
        )

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _pieces(messages: Column, trained_role: str) -> Column:
    """Flatten messages into ordered markers and texts, each with a ``trained`` loss mask flag."""

    def make_piece(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def render_message(message: Column) -> Column:
        header = concat(lit(ROLE_START), message.role, lit(ROLE_END))
        turn_pieces = transform(
            message.texts,
            lambda text, index: array(
                make_piece(when(index == 0, header).otherwise(NEXT_TURN)),
                make_piece(text, message.role == trained_role),
            ),
        )
        return array_append(flatten(turn_pieces), make_piece(lit(MESSAGE_END)))

    return flatten(transform(messages, render_message))


def _compute_loss_spans(pieces: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def update_state(acc: Column, piece: Column) -> Column:
        stop = acc.offset + length(piece.text)
        span = struct(acc.offset.alias("start"), stop.alias("stop"))
        spans = when(piece.trained, array_append(acc.spans, span)).otherwise(acc.spans)
        return make_state(stop, spans)

    return aggregate(
        pieces, make_state(lit(0), array().cast(_SPANS_TYPE)), update_state
    ).spans


def _split_on_marker(text: Column, marker: str, limit: int = -1) -> Column:
    return split(text, re.escape(marker), limit)
