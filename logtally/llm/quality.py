"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses the text and the other uses the metadata. In each round, both score all
unlabelled documents, and each is retrained on the *other's* high-confidence predictions. A known
low-quality source thus gives the text classifier examples that no label covers, and vice versa.

Both are calibrated and then combined using out-of-fold predictions on the ground-truth labels. An
uninformative view is thus never confident, yields no pseudo-labels and has no weight in the score.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from logtally.llm.blocks import limit_arrow_batch_size
from logtally.llm.inputs import deduplicate_by_id
from logtally.llm.labelled import sample_by_doc_id, get_valid_labels
from logtally.llm.quality_views import (
    Learner,
    Scorer,
    fit_logistic,
    learn_facts,
    learn_statistics,
    extract_metadata_features,
    probability,
    extract_text_features,
)
from logtally.workspace import intermediate_tables, materialized

_log = logging.getLogger(__name__)

_LEARNERS: dict[str, Learner] = {"text": learn_statistics, "metadata": learn_facts}
_TEACHER_VIEWS = {"text": "metadata", "metadata": "text"}
_SCORE_COLUMNS = ("text_score", "metadata_score", "score")
_NUM_FOLDS = 5


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    exchanges: int = 3,
    confidence: float = 0.99,
    threshold: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) from 0 to 1.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). At most ``max_examples`` labels are used
    for training. ``exchanges`` is the number of co-training rounds. Each round raises the
    pseudo-label limit by the number of ground-truth labels, and samples uniformly from the
    documents that either view classifies with at least ``confidence``. Returns ``doc_id``,
    ``text_score``, ``metadata_score``, the combined ``score`` and ``keep`` (``score >= threshold``).

    Texts are never truncated. Null or blank texts score 0. Null metadata is a separate category.
    Labels other than 0 and 1, or with no matching document, are ignored; conflicting labels resolve
    to 1. If either class has fewer than two labels, training is skipped and every non-blank text
    scores 0.5. Rows with a null id are dropped, and duplicate ids keep the maximum row. Other
    columns are ignored. Empty input produces empty output.
    """
    unique_docs = deduplicate_by_id(
        docs.select("doc_id", "text", "lang", "source", "n_chars")
    )
    with intermediate_tables(docs.sparkSession) as store, limit_arrow_batch_size(
        docs.sparkSession
    ):
        features = unique_docs.select(
            "doc_id",
            extract_text_features(unique_docs.text).alias("text"),
            extract_metadata_features(
                unique_docs.source, unique_docs.lang, unique_docs.n_chars
            ).alias("metadata"),
            coalesce(unique_docs.text.rlike(r"\S"), lit(False)).alias("has_words"),
        )
        features = store(
            features.join(
                get_valid_labels(unique_docs, labels, "quality"), "doc_id", "left"
            )
        )
        scores = _co_train(
            features.filter("has_words"), exchanges, confidence, max_examples
        )
        scored = features.select("doc_id", "has_words", scores.alias("scores"))
        score = when(col("has_words"), col("scores.score")).otherwise(0.0)
        return materialized(
            scored.select(
                "doc_id",
                "scores.text_score",
                "scores.metadata_score",
                score.alias("score"),
                (score >= threshold).alias("keep"),
            )
        )


@dataclass(frozen=True)
class _CoTrainingModel:
    """Calibrated log-odds scorers for both views, and the model that combines them."""

    text: Scorer
    metadata: Scorer
    combine: Callable[[np.ndarray], np.ndarray]

    def scores(self) -> Column:
        @arrow_udf(", ".join(f"{name} double" for name in _SCORE_COLUMNS))
        def score(text: pa.Array, metadata: pa.Array) -> pa.Array:
            view_log_odds = self.text(text), self.metadata(metadata)
            log_odds = *view_log_odds, self.combine(np.column_stack(view_log_odds))
            return pa.StructArray.from_arrays(
                list(map(probability, log_odds)), _SCORE_COLUMNS
            )

        return score("text", "metadata")


def _co_train(
    features: DataFrame, exchanges: int, confidence: float, max_examples: int
) -> Column:
    labelled = (
        sample_by_doc_id(features.filter(isnotnull("label")), max_examples)
        .toArrow()
        .sort_by("label")
    )
    if np.bincount(labelled["label"].to_numpy(), minlength=2).min() < 2:
        return struct(*(lit(0.5).alias(name) for name in _SCORE_COLUMNS))

    def get_pseudo_label(view: str) -> Column:
        score = col(f"scores.{view}_score")
        return when(score >= confidence, 1).when(score <= 1 - confidence, 0)

    pseudo_labelled = {view: labelled.select([view, "label"])[:0] for view in _LEARNERS}
    model = _fit(labelled, pseudo_labelled)
    for round_num in range(1, exchanges + 1):
        # Recompute pseudo-labels every round so that earlier mistakes can be corrected.
        unlabelled = features.filter(isnull("label")).withColumn(
            "scores", model.scores()
        )
        label_columns = {
            f"for_{view}": get_pseudo_label(teacher)
            for view, teacher in _TEACHER_VIEWS.items()
        }
        confident_rows = unlabelled.withColumns(label_columns).dropna(
            how="all", subset=list(label_columns)
        )
        confident_rows = (
            sample_by_doc_id(confident_rows, round_num * len(labelled))
            .select(*_LEARNERS, *label_columns)
            .toArrow()
        )
        for view in _LEARNERS:
            pseudo_labelled[view] = pa.table(
                {view: confident_rows[view], "label": confident_rows[f"for_{view}"]}
            ).drop_null()
            _log.info(
                "exchange %d: %d pseudo-labels for %s",
                round_num,
                len(pseudo_labelled[view]),
                view,
            )
        model = _fit(labelled, pseudo_labelled)
    return model.scores()


def _fit(labelled: pa.Table, pseudo_labelled: dict[str, pa.Table]) -> _CoTrainingModel:
    scorers, oof_log_odds = zip(
        *(
            _fit_calibrated_scorer(view, labelled, pseudo_labelled[view])
            for view in _LEARNERS
        )
    )
    return _CoTrainingModel(
        *scorers,
        fit_logistic(np.column_stack(oof_log_odds), labelled["label"].to_numpy()),
    )


def _fit_calibrated_scorer(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[Scorer, np.ndarray]:
    """Return a view's calibrated scorer and its out-of-fold log-odds for each labelled row."""
    features = pa.concat_arrays(
        [table[view].combine_chunks() for table in (labelled, pseudo_labelled)]
    )
    labels = np.concatenate(
        [table["label"].to_numpy() for table in (labelled, pseudo_labelled)]
    )
    # The ground-truth labels are sorted, so round-robin assignment produces stratified folds.
    folds = np.append(
        np.arange(len(labelled)) % _NUM_FOLDS, np.full(len(pseudo_labelled), -1)
    )
    oof_log_odds = np.zeros((len(labelled), 1))
    for fold in range(_NUM_FOLDS):
        fold_scorer = _LEARNERS[view](
            features.filter(folds != fold), labels[folds != fold]
        )
        oof_log_odds[np.flatnonzero(folds == fold), 0] = fold_scorer(
            features.filter(folds == fold)
        )
    calibrate = fit_logistic(oof_log_odds, labels[: len(labelled)])
    scorer = _LEARNERS[view](features, labels)
    return (lambda column: calibrate(scorer(column)[:, None])), calibrate(oof_log_odds)
