"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm import bpe
from logtally.llm.inputs import resolve_tokenizer_path
from logtally.llm.pre_tokens import SPLIT_PATTERN, make_pre_tokenizer
from logtally.llm.queries import ENCODING_VOCABULARY, bpe_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_table_column,
    make_dirty_documents_df,
)


@pytest.fixture(scope="module")
def ranks() -> bpe.Ranks:
    return bpe.read_ranks(resolve_tokenizer_path(ENCODING_VOCABULARY))


@pytest.fixture(scope="module")
def library(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(deadline=None, database=None, max_examples=300)
@given(word=st.text("aaeeinnrstéß語", min_size=1, max_size=60))
def test_merges_are_applied_in_rank_order(ranks, library, word):
    assert bpe.encode_word(word.encode(), ranks) == library(word)


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    code_points = *range(0xD800), *range(0xE000, sys.maxunicode + 1)
    text = "".join(map(chr, code_points))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    options = {"pat_str": pattern, "mergeable_ranks": byte_ranks, "special_tokens": {}}
    matched = bytes(tiktoken.Encoding("test", **options).encode_ordinary(text)).decode()
    assert set(make_pre_tokenizer(pattern)(text)) ^ set(matched) == set()


def test_word_boundaries_match_tiktoken_for_recent_unicode_characters(
    spark, ranks, library
):
    texts = dict(enumerate(["the \U000323b0's name", "12\U00011de0't é\u088f're"]))
    encoded_df = bpe.encode(make_documents_df(spark, texts), ranks)
    assert collect_by_doc_id(encoded_df, "token_ids") == {
        n: library(text) for n, text in texts.items()
    }


@pytest.mark.parametrize("block_bytes", [1, 5000])
def test_edge_case_texts_round_trip(spark, chance, ranks, library, block_bytes):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(chance, 50_000),
                *[random_text(chance, 300)] * 5,
            ]
        )
    )
    encoded_df = bpe.encode(
        make_dirty_documents_df(spark, texts), ranks, block_bytes=block_bytes
    )
    decoded_df = encoded_df.withColumn("decoded", bpe.decoded("token_ids", ranks))
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded") == {
        doc_id: (library(text or ""), (text or "").encode())
        for doc_id, text in texts.items()
    }


def test_encodes_each_distinct_word_once_across_blocks(spark, ranks, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        bpe, "encode_word", lambda word, _: call_count.add(1) or list(word)
    )
    docs_df = make_documents_df(spark, dict.fromkeys(range(12), "to be or not to be"))
    assert (
        len(collect_by_doc_id(bpe.encode(docs_df, ranks, block_bytes=100), "token_ids"))
        == 12
    )
    assert call_count.value == len({"to", " be", " or", " not", " to"})


def test_sample_documents_round_trip(spark, sample_dir, library):
    def compute_digests(text: str) -> tuple:
        token_ids = library(text)
        serialized_ids = ",".join(map(str, token_ids))
        return len(token_ids), *(
            sha256(value.encode()).hexdigest() for value in (serialized_ids, text)
        )

    texts = read_table_column(sample_dir("sf0.001"), "documents", "text")
    result_df = bpe_round_trip(spark, sample_dir("sf0.001"))
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == dict(
        zip(texts, map(compute_digests, texts.values()))
    )
    # Only the word lookup requests and responses are shuffled, not the materialized blocks.
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"]], [], None, [None], [ranks[b"a"], -1], [len(ranks)]]
    table = pa.table(
        {"doc_id": range(6), "ids": pa.array(id_lists, pa.list_(pa.int32()))}
    )
    decoded_df = spark.createDataFrame(table).withColumn(
        "text", bpe.decoded("ids", ranks)
    )
    assert collect_by_doc_id(decoded_df, "text") == dict(
        enumerate([b"a", b"", None, None, None, None])
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.encode(make_documents_df(spark, {}), ranks).count() == 0


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "small.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        bpe.read_ranks(tmp_path / "small.tiktoken")
