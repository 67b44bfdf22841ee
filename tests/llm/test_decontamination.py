"""Tests for phrase search, proximity search and benchmark overlap against brute-force results."""

import re

import pytest
from pyspark.sql.functions import col

from logtally.llm.decontamination import compute_benchmark_overlap
from logtally.llm.postings import PositionalIndex, tokenize_words
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    with_colliding_columns,
    make_documents_df,
    random_text,
    make_dirty_documents_df,
)

ITEMS_SCHEMA = "item_id bigint, text string"
METRIC_COLUMNS = "n_words", "n_hit", "item_ids", "contaminated"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_overlap(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(13, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words)):
            if size and tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_tokenizer_and_index_agree_on_special_characters(spark):
    # Synthetic test data. The last entries are deliberately invalid UTF-8.
    raw = [f"{char}A{char}{char}z{char}".encode() for char in map(chr, range(256))]
    raw += [None, b"", "ÉCOLE İI \u212aK ΟΔΟΣ \U00010400X a\u2028B\u3000c".encode()]
    raw += [b"A\xffB C", b"A\xe2\x82 B\xc3", b"\xf0,A\x80"]
    docs_df = spark.createDataFrame(list(enumerate(raw)), "doc_id bigint, text binary")
    docs_df = docs_df.withColumn("text", col("text").cast("string"))
    expected = [split_words((text or b"").decode(errors="replace")) for text in raw]
    assert collect_sorted_rows(
        docs_df.select("doc_id", tokenize_words("text"))
    ) == list(enumerate(expected))

    index = PositionalIndex.build(docs_df)
    postings_df = index.postings.join(index.lexicon, "term_id").where("term != ''")
    assert collect_sorted_rows(postings_df.select("doc_id", "position", "term")) == [
        (doc_id, *posting)
        for doc_id, words in enumerate(expected)
        for posting in enumerate(words)
    ]
    assert collect_sorted_rows(index.lengths()) == list(enumerate(map(len, expected)))


def test_normalization_runs_per_document_not_per_word(spark, stored_plans):
    PositionalIndex.build(make_documents_df(spark, {1: "Two words"}))
    [postings_plan] = (
        plan for plan in stored_plans if "posexplode" in plan and "Join" in plan
    )
    per_word_plan, _, per_doc_plan = postings_plan.partition("posexplode")
    assert not re.search(r"(translate|lower)\(", per_word_plan)
    assert per_doc_plan.count("translate(") == 1 and "regexp" not in per_doc_plan


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force(spark, chance, slop):
    texts = {doc_id: random_text(chance, 60, vocabulary=7) for doc_id in range(8)}
    phrases = [random_text(chance, size, vocabulary=7) for size in (1, 2, 3, 3, 4, 6)]
    phrases += ["w1 w1", "w1 absent", ""]
    expected = []
    for phrase_id, phrase in enumerate(map(str.split, phrases)):
        for doc_id, words in zip(texts, map(str.split, texts.values())):
            term_positions = [
                [pos for pos, word in enumerate(words) if word == term]
                for term in phrase
            ]
            for start in term_positions[0] if phrase and all(term_positions) else []:
                distances = (
                    min(abs(pos - start - n) for pos in positions)
                    for n, positions in enumerate(term_positions)
                )
                if (distance := max(distances)) <= slop:
                    expected.append((phrase_id, doc_id, start, len(phrase), distance))

    phrases_df = make_df(spark, "phrase_id bigint, text string", enumerate(phrases))
    index = PositionalIndex.build(make_documents_df(spark, texts))
    matches_df = index.search(
        phrases_df.withColumn("words", tokenize_words("text")), slop
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)
    assert {distance for *_, distance in expected} == set(range(slop + 1))


def test_overlap_matches_brute_force_without_python_udfs(spark, chance, stored_plans):
    long_item = random_text(chance, 40)
    ngram_item = random_text(chance, 13)
    items = [
        (10, long_item),
        (9, long_item),
        (9, "Two words"),
        (2, ngram_item),
        (None, "école"),
        (4, "a " * 20),
    ]
    items += [(5, None), (6, "?!"), (7, "x" * 30_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(chance, 20_000)} {long_item.upper().replace(' ', ', ')}",
        " ".join(long_item.split()[:12]),
        f"{ngram_item} {'pad ' * 247}",
        f"{ngram_item} {'pad ' * 248}",
        f"{ngram_item} {ngram_item} gap {long_item}",
        "a " * 500,
    ]
    docs_df = make_dirty_documents_df(spark, dict(enumerate(texts)))
    actual = collect_by_doc_id(
        compute_benchmark_overlap(
            docs_df, with_colliding_columns(make_df(spark, ITEMS_SCHEMA, items))
        ),
        *METRIC_COLUMNS,
    )
    assert actual == {
        doc_id: expected_overlap(text, items) for doc_id, text in enumerate(texts)
    }
    assert [actual[12], actual[13]] == [(260, 13, [2], True), (261, 13, [2], False)]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(stored_plans)
    )


@pytest.mark.parametrize(
    ("texts", "items", "expected"),
    [({}, [(1, "a b")], {}), ({1: "a b"}, [], {1: (2, 0, [], False)})],
)
def test_handles_empty_documents_or_benchmark(spark, texts, items, expected):
    overlap_df = compute_benchmark_overlap(
        make_documents_df(spark, texts), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert collect_by_doc_id(overlap_df, *METRIC_COLUMNS) == expected
