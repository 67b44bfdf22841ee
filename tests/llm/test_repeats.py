"""Tests for recompression, and for passage deduplication against brute-force results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm.recompression import compute_window_symbols
from logtally.llm.repeats import remove_duplicate_passages
from logtally.llm.shingles import hash_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    make_dirty_documents_df,
)


def expected_retained_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[bytes]]:
    seen_ngrams, retained = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().split()
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for n in range(window)
        }
        retained[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen_ngrams.update(ngrams)
    return retained


def symbols(words: str, window: int) -> list[int]:
    return compute_window_symbols(hash_words(" ".join(words).encode()), window).tolist()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.text("abc"),
    st.text("aabc", min_size=1, max_size=90),
    st.text("abc"),
    st.integers(1, 3),
)
def test_window_symbol_is_independent_of_context(prefix, passage, suffix, repetitions):
    window = passage * repetitions
    [expected_symbol] = symbols(window, len(window))
    assert (
        symbols(prefix + window + suffix, len(window))[len(prefix)] == expected_symbol
    )


def test_symbols_change_infrequently_and_rarely_collide_across_texts(chance):
    left, right = (
        compute_window_symbols(hash_words(random_text(chance, 50_000).encode()), 50)
        for _ in "ab"
    )
    assert np.count_nonzero(np.diff(left)) < len(left) / 7
    assert np.isin(left, right).mean() < 0.01


@pytest.mark.parametrize(("window", "block_bytes"), [(50, 3000), (4, 1 << 20)])
def test_passage_deduplication_matches_brute_force(spark, chance, window, block_bytes):
    source = random_text(chance, 600)
    hot_passage = random_text(chance, 55)
    texts = [
        *EDGE_CASE_TEXTS,
        source,
        source,
        "a " * 49,
        "a " * 50,
        "a " * 400,
        "a b " * 90,
        "b a " * 26,
    ]
    texts += [apply_random_edits(chance, source, edits) for edits in (1, 5, 12, 30)]
    texts += [
        f"{random_text(chance, n)} {hot_passage} {random_text(chance, 40 - n)}"
        for n in range(40)
    ]
    texts += [
        " ".join(source.split()[n : n + size]) for n, size in enumerate((49, 50, 51))
    ]
    texts += [
        random_text(chance, 30_000) + "\n" + source[:900],
        f"{random_text(chance, 70)} " * 3,
    ]
    texts = dict(zip(chance.sample(range(-500, 500), len(texts)), texts))

    deduplicated_df = remove_duplicate_passages(
        make_dirty_documents_df(spark, texts), window, block_bytes
    )
    actual = collect_by_doc_id(deduplicated_df, "text", "n_words", "n_removed")
    expected = expected_retained_words(texts, window)
    assert {n: text.encode().split() for n, (text, *_) in actual.items()} == expected
    for doc_id, (text, n_words, n_removed) in actual.items():
        assert n_words - n_removed == len(expected[doc_id])
        assert n_removed or text == (texts[doc_id] or "")


def test_preserves_whitespace_and_matches_windows_on_original_text(spark):
    texts = {1: "b c d", 2: "a\n\nb c  d e\tf", 3: "c d e", 4: "a e f"}
    assert collect_by_doc_id(
        remove_duplicate_passages(make_documents_df(spark, texts), 3), "text", "removed"
    ) == {
        1: ("b c d", []),
        2: ("a\n\ne\tf", [{"start": 1, "stop": 4}]),
        3: ("", [{"start": 0, "stop": 3}]),
        4: ("a e f", []),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_documents_df(spark, {})).count() == 0
