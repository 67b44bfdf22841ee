"""Tests for the toxicity classifier. Insults and identity mentions are synthetic test data."""

from statistics import fmean

import pytest

from logtally.llm.cues import Cue, CueMatcher, count_cues
from logtally.llm.identities import IdentityTermSwapper
from logtally.llm.inputs import CORPUS_SCHEMAS
from logtally.llm.queries import toxicity_scores
from logtally.llm.toxicity import train_toxicity_model
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    with_colliding_columns,
    make_documents_df,
    random_text,
    read_table_column,
    make_dirty_documents_df,
    write_table,
)


def trained(spark, examples: list[tuple], **options):
    docs_df = make_dirty_documents_df(
        spark, {n: text for n, (text, _) in enumerate(examples)}
    )
    labels = [(n, None, label) for n, (_, label) in enumerate(examples)]
    labels += [(None, 1, 1), (-5, 1, 1)]
    labels = with_colliding_columns(
        make_df(spark, CORPUS_SCHEMAS["labels"], labels * 2)
    )
    return train_toxicity_model(docs_df, labels, **options)


def scores(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "score", model.score("text")
    )
    return [score for _, score in sorted(collect_by_doc_id(scored_df, "score").items())]


def test_held_out_accuracy(spark, sample_dir):
    labels = read_table_column(sample_dir("sf0.1"), "labels", "toxic")
    results = collect_by_doc_id(
        toxicity_scores(spark, sample_dir("sf0.1")), "held_out", "predicted"
    )
    held_out = [
        (label, results[doc_id][1])
        for doc_id, label in labels.items()
        if results[doc_id][0]
    ]
    assert fmean(predicted for label, predicted in held_out if label) >= 0.9
    assert fmean(predicted for label, predicted in held_out if not label) <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, chance, tmp_path):
    texts = [random_text(chance, 9) + " nitwit" * (n % 4 == 0) for n in range(80)]
    write_table(tmp_path, "documents", enumerate(texts))
    write_table(tmp_path, "labels", [(n, 1, int(n % 4 == 0)) for n in range(80)])
    baseline = collect_by_doc_id(
        toxicity_scores(spark, str(tmp_path)), "held_out", "score"
    )
    write_table(
        tmp_path,
        "labels",
        [(n, 1, int((n % 4 == 0) != baseline[n][0])) for n in range(80)],
    )
    assert (
        collect_by_doc_id(toxicity_scores(spark, str(tmp_path)), "held_out", "score")
        == baseline
    )


def test_fairness_penalty_reduces_identity_bias_and_still_flags_insults(spark, chance):
    def make_examples(template: str, count: int, label: int) -> list[tuple]:
        return [(f"{random_text(chance, 8)}. {template}", label) for _ in range(count)]

    # Half of one group's toxic examples contain no known insult, so the identity term appears toxic.
    examples = make_examples("Gay people are nitwits!", 20, 1) + make_examples(
        "Gay people are here.", 20, 1
    )
    examples += make_examples("People are nitwits!", 20, 1) + make_examples(
        "People are here.", 200, 0
    )
    texts = ["My gay neighbour bakes.", "My straight neighbour bakes.", "What nitwits."]
    mention_score, counterfactual_score, insult_score = scores(
        spark, trained(spark, examples, fairness=0), texts
    )
    assert mention_score > 0.9 > 0.1 > counterfactual_score
    mention_score, counterfactual_score, insult_score = scores(
        spark, trained(spark, examples), texts
    )
    assert (
        mention_score < 0.3
        and mention_score - counterfactual_score < 0.2
        and insult_score > 0.9
    )


def test_scores_edge_cases_low_and_detects_insult_at_end_of_long_text(spark, chance):
    examples = [(f"{random_text(chance, 9)} nitwit", 1) for _ in range(20)]
    examples += [(random_text(chance, 9), 0) for _ in range(80)] + [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    model = trained(spark, [*examples, ("unlabelled", None), ("mislabelled", 7)])
    *edge_case_scores, long_text_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, f"{random_text(chance, 100_000)} NITWITTED"]
    )
    assert (
        len(set(edge_case_scores)) == 1
        and 0 < edge_case_scores[0] < 0.05
        and long_text_score > 0.7
    )


def test_empty_training_set_gives_constant_score(spark):
    model = train_toxicity_model(
        make_documents_df(spark, {}), make_df(spark, CORPUS_SCHEMAS["labels"], [])
    )
    assert scores(spark, model, [None, "nitwit"]) == pytest.approx([0.5, 0.5])
    assert scores(spark, model, []) == []


def test_falls_back_to_smoothed_prior_without_informative_cues(spark):
    model = trained(spark, [("one", 1), ("two", 0), ("three", 0), ("four", 0)])
    assert scores(spark, model, ["one"]) == pytest.approx([2 / 6], abs=0.01)


@pytest.mark.parametrize(
    "text", [*filter(None, EDGE_CASE_TEXTS), "ha ha bananana", "o o " + "x" * 4000]
)
def test_training_and_scoring_extract_the_same_cues(text):
    training_cues = {
        Cue(row["piece"], row["emphasis"]) for row in count_cues([text]).to_pylist()
    }
    cues = sorted(
        {Cue(cue.piece, emphasis) for cue in training_cues for emphasis in range(4)}
    )
    assert {cues[index] for index in CueMatcher(cues).find(text)} == training_cues


def test_counterfactuals_swap_only_whole_terms_per_sentence():
    counterfactuals = IdentityTermSwapper([("men", "women")]).counterfactuals(
        "Men mend men's nets. An omen!"
    )
    assert list(counterfactuals) == [
        ("men mend men's nets", ["women mend women's nets"])
    ]
