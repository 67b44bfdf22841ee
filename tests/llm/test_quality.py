"""Tests for the co-trained quality classifier. Low-quality texts are deliberately corrupted."""

from statistics import fmean

from logtally.llm.inputs import CORPUS_SCHEMAS
from logtally.llm.quality import score_quality
from logtally.llm.queries import quality_scores
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    with_colliding_columns,
    make_documents_df,
    random_words,
    read_table_column,
    make_dirty_documents_df,
)


def make_labels_df(spark, rows):
    return with_colliding_columns(make_df(spark, CORPUS_SCHEMAS["labels"], rows))


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    labels = read_table_column(sample_dir("sf0.01"), "labels", "quality")
    results = collect_by_doc_id(
        quality_scores(spark, sample_dir("sf0.01")),
        "held_out",
        "keep",
        "metadata_score",
    )
    held_out = [
        (label, *results[doc_id][1:])
        for doc_id, label in labels.items()
        if results[doc_id][0]
    ]
    assert fmean(keep for label, keep, _ in held_out if label) >= 0.99
    assert fmean(keep for label, keep, _ in held_out if not label) <= 0.1
    # Source and language do not predict quality here, so metadata scores must stay near the base rate.
    assert all(abs(score - fmean(labels.values())) < 0.15 for *_, score in held_out)


def test_co_training_learns_unlabelled_spam_pattern_from_metadata_view(spark, chance):
    text_generators = {
        "prose": lambda: " ".join(random_words(chance)),
        "shouted": lambda: " ".join(random_words(chance)).upper(),
        "hashed": lambda: "### ".join(random_words(chance)),
    }
    labelled = [("prose", "news"), ("shouted", "farm")] * 150
    unlabelled = [("prose", "news"), ("hashed", "farm")] * 150
    pages = [*labelled, *unlabelled, ("prose", "new site"), ("hashed", "new site")]
    rows = [
        (n, text_generators[kind](), "en", source, 400)
        for n, (kind, source) in enumerate(pages)
    ]
    docs_df = make_df(spark, CORPUS_SCHEMAS["documents"], rows)
    labels_df = make_labels_df(
        spark, [(n, int(kind == "prose")) for n, (kind, _) in enumerate(labelled)]
    )

    def get_new_site_keep_flags(rounds: int) -> list[bool]:
        keep_flags = collect_by_doc_id(
            score_quality(docs_df, labels_df, rounds), "keep"
        )
        return [keep_flags[len(pages) - 2], keep_flags[len(pages) - 1]]

    assert get_new_site_keep_flags(0) == [True, True]
    assert get_new_site_keep_flags(2) == [True, False]


def test_scores_edge_case_rows_and_rejects_blank_texts(spark, chance):
    clean_texts = [" ".join(random_words(chance)) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *clean_texts,
        *(text.upper() for text in clean_texts),
        clean_texts[0] + " BUY!!" * 50_000,
    ]
    labels = [(n, int(n < 40)) for n in range(10, 70)] + [
        (10, 0),
        (3, None),
        (4, 9),
        (None, 1),
    ]
    docs_df = make_dirty_documents_df(spark, dict(enumerate(texts)))
    results = collect_by_doc_id(
        score_quality(docs_df, make_labels_df(spark, labels), exchanges=1),
        "score",
        "keep",
    )
    assert len(results) == len(texts) and all(
        0 <= score <= 1 for score, _ in results.values()
    )
    assert [results[n] for n in range(3)] == [(0, False)] * 3
    assert [results[n][1] for n in range(10, 71)] == [True] * 30 + [False] * 31


def test_keeps_all_non_blank_texts_without_labels(spark):
    empty_labels_df = make_labels_df(spark, [])
    scored_df = score_quality(
        make_documents_df(spark, {1: "BUY!!", 2: None}), empty_labels_df
    )
    assert collect_by_doc_id(scored_df, "score", "keep") == {
        1: (0.5, True),
        2: (0, False),
    }
    assert score_quality(make_documents_df(spark, {}), empty_labels_df).count() == 0
