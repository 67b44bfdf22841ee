"""Tests for every catalog query against realistic, adversarial and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from logtally.catalog import QUERIES
from logtally.plain_sql import load_partial_sql, load_plain_sql
from tests.builders import write_data_dir
from tests.compare import assert_same_table, run_sql

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
FULL_SQL_QUERIES = [name for name, query in QUERIES.items() if load_plain_sql(query)]
PARTIAL_SQL_QUERIES = [
    name for name, query in QUERIES.items() if load_partial_sql(query)
]
NO_SQL_QUERIES = [
    name for name in QUERIES if name not in FULL_SQL_QUERIES + PARTIAL_SQL_QUERIES
]


@pytest.fixture(scope="module")
def data_dirs(sample_dir, hostile_dir, tmp_path_factory):
    return {
        "realistic": sample_dir("sf0.01"),
        "hostile": hostile_dir,
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, data_dirs, request):
    """Yield futures for the selected tests' queries, run concurrently as small jobs mostly wait."""

    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    test_items = request.session.items
    selected_cases = [
        item.callspec.params for item in test_items if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", FULL_SQL_QUERIES)
@pytest.mark.parametrize("data", ["realistic", "hostile", "empty"])
def test_query_matches_reference_sql(results, data_dirs, name, data):
    result = results[name, data].result()
    assert_same_table(result, run_sql(load_plain_sql(QUERIES[name]), data_dirs[data]))
    assert result.num_rows or data == "empty"


@pytest.mark.parametrize("name", PARTIAL_SQL_QUERIES)
@pytest.mark.parametrize("data", ["realistic", "hostile", "empty"])
def test_deterministic_columns_match_reference_sql(results, data_dirs, name, data):
    expected = run_sql(load_partial_sql(QUERIES[name]), data_dirs[data])
    assert_same_table(
        results[name, data].result().select(expected.column_names), expected
    )
    assert expected.num_rows or data == "empty"


@pytest.mark.parametrize("name", NO_SQL_QUERIES)
@pytest.mark.parametrize("data", ["hostile", "empty"])
def test_approximate_and_model_queries_handle_adversarial_and_empty_data(
    results, name, data
):
    assert bool(results[name, data].result().num_rows) == (data == "hostile")


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_columns_match_documentation(results, name, data):
    [doc_entry] = (
        line
        for line in QUERY_DOCS_PATH.read_text().splitlines()
        if line.startswith(f"| `{name}`")
    )
    assert (
        doc_entry.split("|")[3].strip().split(", ")
        == results[name, data].result().column_names
    )
