"""Tests that corpus queries match their plain SQL equivalents on realistic data."""

import pytest

from logtally.llm import queries
from logtally.llm.statements import load_corpus_sql
from tests.compare import assert_same_table
from tests.llm.corpora import run_corpus_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.nearest_embeddings,
        queries.substring_dedup,
        queries.near_duplicate_classes,
    ],
)
def test_query_matches_plain_sql(spark, sample_dir, query):
    expected = run_corpus_sql(load_corpus_sql(query), sample_dir("sf0.01"))
    assert_same_table(query(spark, sample_dir("sf0.01")).toArrow(), expected)
