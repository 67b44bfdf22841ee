"""Tests for exact top-k vector search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm import vector_search
from logtally.llm.vector_search import quantize, search_top_k
from tests.compare import collect_sorted_rows
from tests.llm.corpora import with_colliding_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_colliding_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema), VECTORS_SCHEMA)
    )


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    def clamped_dot_product(left: list[int], right: list[int]) -> int:
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    results = []
    for query_id, query in sorted(queries.items()):
        ranked = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_values", [1 << 21, 2000])
def test_top_k_matches_brute_force_with_ties_and_duplicates(
    spark, chance, block_values
):
    vectors = {n: chance.choices(range(-3, 4), k=20) for n in range(-100, 300)}
    vectors |= dict.fromkeys(range(300, 500), vectors[0])
    queries = {n: vector for n, vector in vectors.items() if n % 2 == 0}
    input_dfs = table(spark, queries.items()), table(spark, vectors.items())
    assert collect_sorted_rows(
        search_top_k(*input_dfs, block_values=block_values)
    ) == brute_force_top_k(queries, vectors, 5)


def test_handles_edge_case_vectors_and_empty_input(spark):
    valid_vectors = {
        1: [1, 2],
        2: [],
        3: [0, 0, 0],
        4: [5],
        5: [2**62, 1],
        6: [-(2**62), 3],
        7: [1, 3],
    }
    ignored_rows = [(1, [1, 1]), (4, [5]), (8, None), (9, [None]), (None, [9])]
    df = table(spark, [*valid_vectors.items(), *ignored_rows])
    for k in (2, 50):
        assert collect_sorted_rows(search_top_k(df, df, k)) == brute_force_top_k(
            valid_vectors, valid_vectors, k
        )
    assert (
        search_top_k(df, table(spark, [])).count()
        == search_top_k(table(spark, []), df).count()
        == 0
    )


def test_quantize_rounds_down_and_nulls_non_finite_components(spark):
    embeddings = pa.table(
        {"embedding": [[0.5, -0.001, math.nan, math.inf, -math.inf, None]]}
    )
    [[vector]] = (
        spark.createDataFrame(embeddings).select(quantize("embedding")).collect()
    )
    assert vector == [128, -1, None, None, None, None]


def test_bounds_prune_most_candidates_for_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(1).integers(-9, 10, (5000, 64)).cumsum(axis=1)
    arrow_table = pa.table(
        {"vec_id": range(len(random_walks)), "vector": list(random_walks)}
    )
    block = vector_search._Block.of(arrow_table, 64, (16, 4, 2))
    scored_counts = []
    original_exact_scores = vector_search._exact_scores
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[-1]))
        or original_exact_scores(*args),
    )
    results = vector_search._search_block(block[:50], block[50:], 5)
    expected_scores = np.sort(random_walks[:50] @ random_walks[50:].T)[:, :-6:-1]
    assert results["score"].to_pylist() == expected_scores.ravel().tolist()
    assert sum(scored_counts) < 0.03 * 50 * len(random_walks)
