"""Checksums and counts for comparing large operator outputs in audits and regression runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from logtally.functions.columns import evaluate_once
from logtally.llm.bpe import Ranks, decoded
from logtally.llm.chat import parse_turns, extract_span_text


def sha256_concat(values: Column | str, separator: str) -> Column:
    """Return the SHA-256 hex digest of an array of strings joined by ``separator``."""
    return sha2(concat_ws(separator, values), 256)


def with_token_digests(encoded_docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``n_tokens`` and the SHA-256 digests of ``token_ids`` and their decoded bytes."""
    return encoded_docs.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha256_concat(col("token_ids").cast("array<string>"), ",").alias("ids_sha256"),
        sha2(decoded("token_ids", ranks), 256).alias("decoded_sha256"),
        "token_ids",
    )


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and digests of their turns and loss span text.

    Segments are parsed independently. A digest cannot be merged from partial digests, so the final
    step requires each conversation to fit in a single row.
    """
    parsed_segments = segments.withColumn("turns", evaluate_once(parse_turns("text")))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    segment_struct = struct(
        "segment",
        array_join(lines, "").alias("transcript"),
        extract_span_text("loss_spans", "text").alias("trained"),
    )
    conversations = parsed_segments.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(segment_struct)).alias("segments"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha256_concat("segments.transcript", "").alias("turns_sha256"),
        length(array_join("segments.trained", "")).cast("bigint").alias("loss_chars"),
        sha256_concat("segments.trained", "").alias("loss_sha256"),
        "formatted_chars",
    )
