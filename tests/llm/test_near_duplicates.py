"""Tests for T-occurrence search and the Jaccard join against brute-force results."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm.divide_skip import SetIndex, merge_similar_clusters
from logtally.llm.near_duplicates import JaccardJoin
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    make_dirty_documents_df,
)


def make_shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(sets: dict, threshold_pct: int = 75) -> list[tuple]:
    return [
        (left, right)
        for left, right in itertools.combinations(sorted(sets), 2)
        if 100 * len(sets[left] & sets[right])
        >= threshold_pct * len(sets[left] | sets[right])
        > 0
    ]


def expected_component_ids(ids, pairs: list[tuple]) -> dict:
    component_ids = {node: node for node in ids}
    for pair in pairs:
        min_id, max_id = sorted(component_ids[node] for node in pair)
        component_ids = {
            node: min_id if label == max_id else label
            for node, label in component_ids.items()
        }
    return component_ids


@pytest.fixture
def texts(chance) -> dict[int, str | None]:
    """Build duplicates, near-duplicates around the threshold, a transitive chain and shared boilerplate."""
    hot_text = random_text(chance, 100)
    chain_words = random_text(chance, 200).split()
    boilerplate = random_text(chance, 60)
    boundary_words = random_text(chance, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a " * 5,
        "a " * 900,
        *[hot_text] * 10,
        hot_text.upper(),
    ]
    texts += [apply_random_edits(chance, hot_text, 1 + n % 7) for n in range(50)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)]
    texts += [f"{random_text(chance, 5 + n)} {boilerplate}" for n in range(25)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[26:]),
    ]
    return dict(zip(chance.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([1, 50, 75, 100]),
)
def test_divide_skip_matches_brute_force(sets, threshold_pct):
    sets = dict(enumerate(sorted(sets, key=len)))
    index = SetIndex(
        [np.array(sorted(elements)) for elements in sets.values()], threshold_pct
    )
    pairs = find_similar_pairs(sets, threshold_pct)
    overlaps = {
        (left, right): overlap
        for right in sets
        for left, overlap in index.earlier_partners(right)
    }
    assert overlaps == {
        (left, right): len(sets[left] & sets[right]) for left, right in pairs
    }
    component_ids = merge_similar_clusters(index, np.arange(len(sets)))
    assert dict(enumerate(component_ids)) == expected_component_ids(sets, pairs)


def test_near_duplicates_need_one_comparison_each(monkeypatch):
    index = SetIndex([np.append(np.arange(50), 100 + n) for n in range(1000)], 75)
    candidates = []
    original_merge_skip = index._merge_skip
    monkeypatch.setattr(
        index,
        "_merge_skip",
        lambda *args: (
            candidates.append(hit) or hit for hit in original_merge_skip(*args)
        ),
    )
    assert not merge_similar_clusters(index, np.arange(1000)).any()
    assert len(candidates) == 999


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(block_bytes=9000, tile_shingles=2500)]
)
def test_connected_components_match_brute_force(spark, chance, texts, join):
    long_text = random_text(chance, 20_000)
    texts |= {1000: long_text, 1001: apply_random_edits(chance, long_text, 100)}
    sets = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    component_ids = expected_component_ids(sets, find_similar_pairs(sets))
    actual = collect_by_doc_id(
        join.classes(make_dirty_documents_df(spark, texts)),
        "n_shingles",
        "component_id",
    )
    assert actual == {
        doc_id: (len(shingles), component_ids[doc_id])
        for doc_id, shingles in sets.items()
    }


def test_edges_between_distinct_sets_match_brute_force(spark, texts):
    sets = {doc_id: make_shingles(text) for doc_id, text in sorted(texts.items())}
    first_id_by_set = {}
    original_ids = {
        n: first_id_by_set.setdefault(shingles, n) if shingles else n
        for n, shingles in sets.items()
    }
    edges_df, members_df = JaccardJoin(tile_shingles=4000).links(
        make_documents_df(spark, texts)
    )
    assert collect_by_doc_id(members_df, "original_id") == original_ids
    assert collect_sorted_rows(edges_df) == [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in find_similar_pairs(
            {n: sets[n] for n in first_id_by_set.values()}
        )
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(make_documents_df(spark, {})).count() == 0
