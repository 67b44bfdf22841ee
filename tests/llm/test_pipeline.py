"""Tests for the corpus pipeline on a synthetic corpus with one case targeting each stage."""

import pytest

import corpus_pipeline
from logtally.llm import bpe
from logtally.llm.inputs import resolve_tokenizer_path
from logtally.llm.queries import ENCODING_VOCABULARY
from logtally.session import map_concurrently
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_words,
    make_dirty_documents_df,
    write_table,
)


def test_applies_each_stage_and_preserves_clean_documents(spark, chance, tmp_path):
    def make_text(length: int = 120) -> str:
        return " ".join(random_words(chance, length))

    clean_texts = [make_text() for _ in range(30)]
    benchmark_item = make_text(20)
    unique_text = make_text(200)
    stage_cases = {
        100: make_text().upper(),
        101: clean_texts[0],
        102: f"{clean_texts[1]} again",
        103: f"{unique_text}\n{clean_texts[2]}",
        104: f"{clean_texts[3]} {clean_texts[4]}",
        105: f"{make_text()} {benchmark_item}",
        106: None,
    }
    texts = (
        dict(enumerate(clean_texts + [make_text().upper() for _ in range(10)]))
        | stage_cases
    )
    write_table(tmp_path, "documents", texts.items())
    write_table(tmp_path, "labels", [(n, int(n < 30)) for n in range(10, 40)])
    write_table(tmp_path, "benchmark", [(1, benchmark_item)])

    ranks = bpe.read_ranks(resolve_tokenizer_path(ENCODING_VOCABULARY))
    encoded_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    decoded_df = encoded_df.withColumn(
        "text", bpe.decoded("token_ids", ranks).cast("string")
    )
    assert collect_by_doc_id(decoded_df, "text") == dict(enumerate(clean_texts)) | {
        103: unique_text
    }


@pytest.mark.parametrize(
    "texts", [dict(enumerate(EDGE_CASE_TEXTS)), {}], ids=["odd", "empty"]
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, texts):
    write_table(tmp_path, "labels", [])
    write_table(tmp_path, "benchmark", [])
    docs_df = (
        make_dirty_documents_df(spark, texts) if texts else make_documents_df(spark, {})
    )

    def run_stage(stage: tuple):
        return stage[1](spark, docs_df, str(tmp_path))

    filtered_df, *unchanged_dfs, encoded_df = map_concurrently(
        spark, run_stage, corpus_pipeline.STAGES
    )
    for df in (filtered_df, *unchanged_dfs):
        assert df.dtypes == docs_df.select(*corpus_pipeline.DOCUMENT_COLUMNS).dtypes
    assert collect_by_doc_id(filtered_df, "text") == {
        n: text for n, text in texts.items() if text and text.strip()
    }
    assert all(collect_by_doc_id(df, "text") == texts for df in unchanged_dfs)
    assert collect_by_doc_id(encoded_df, "n_tokens").keys() == texts.keys()
