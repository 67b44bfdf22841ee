"""Tests that token counts match those the tokenizer libraries produce on unsplit texts."""

import pytest
from pyspark.sql.functions import lit

from logtally.llm.inputs import resolve_tokenizer_path
from logtally.llm.queries import COUNTING_VOCABULARY, token_counts
from logtally.llm.token_counts import count_tokens, load_tokenizer
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    read_table_column,
)

FRAGMENTS = [
    "word",
    "It's",
    "'ll",
    "é",
    "é",
    "語",
    "42",
    "<|endoftext|>",
    "<s>",
    *"   \n\n\t,.。_",
]


def make_token_counter(name: str):
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    options = {"add_special_tokens": False} if name.endswith(".json") else {}
    return lambda text: len(tokenizer.encode(text or "", **options))


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_at_every_safe_boundary_preserves_counts(spark, chance, name):
    texts = EDGE_CASE_TEXTS + [
        "".join(chance.choices(FRAGMENTS, k=60)) for _ in range(200)
    ]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "no id")]
    counts_df = count_tokens(
        make_documents_df(spark, rows), resolve_tokenizer_path(name), 99, piece_chars=1
    )
    reference_counter = make_token_counter(name)
    assert collect_sorted_rows(counts_df) == [
        (n, len((text or "").encode()), reference_counter(text)) for n, text in rows
    ]


def test_realistic_documents_are_counted_without_a_shuffle(spark, sample_dir):
    texts = read_table_column(sample_dir("sf0.001"), "documents", "text")
    expected = dict(
        zip(texts, map(make_token_counter(COUNTING_VOCABULARY), texts.values()))
    )
    counts_df = token_counts(spark, sample_dir("sf0.001"))
    assert collect_by_doc_id(counts_df, "n_tokens", "over_limit") == {
        n: (c, c > 512) for n, c in expected.items()
    }
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_invalid_utf8_and_empty_input(spark):
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    # This text is deliberately invalid UTF-8.
    invalid_df = make_documents_df(spark, {1: ""}).withColumn(
        "text", lit(b"a\xff").cast("string")
    )
    assert collect_sorted_rows(count_tokens(invalid_df, path)) == [
        (1, 2, make_token_counter(COUNTING_VOCABULARY)("a�"))
    ]
    assert collect_sorted_rows(count_tokens(make_documents_df(spark, {}), path)) == []


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer("vocabulary.txt")
