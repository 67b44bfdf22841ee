"""A toxicity classifier trained to avoid flagging text merely for mentioning an identity group.

The model is a noisy-OR: every cue in a text (see ``cues``) adds evidence, and the score is
1 - exp(-evidence). No word lowers the score, so surrounding non-toxic text cannot mask an insult.

Abuse often names its target, so an unconstrained classifier learns to flag identity terms. Training
therefore swaps identity terms in the labelled sentences and penalises the change in evidence
(Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    lit,
    log,
    make_valid_utf8,
    md5,
    when,
)

from logtally.llm.blocks import rebatch_by_bytes
from logtally.llm.cues import Cue, CueMatcher, count_cues
from logtally.llm.identities import IDENTITY_TERMS, IdentityTermSwapper, TermGroups
from logtally.llm.inputs import get_document_texts
from logtally.llm.labelled import sample_by_doc_id, get_valid_labels
from logtally.workspace import intermediate_tables

_COUNT_BATCH_BYTES = 4 << 20
# Minimum log-likelihood ratio for selecting a cue. One in 1,000 non-toxic cues reaches it by chance.
_MIN_SIGNIFICANCE = 5.0
# Pseudocount of non-toxic texts added to every cue (an L1 penalty). It keeps weights finite and
# drives those of redundant cues to zero.
_CUE_PENALTY = 0.05
_NEGLIGIBLE_WEIGHT = 1e-3
_STEPS, _STEP_SIZE = 500, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with baseline evidence ``base`` and additive per-cue ``weights``."""

    base: float
    weights: dict[Cue, float]

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1, without truncation. Null and empty texts match no cues."""
        base = self.base
        cues = list(self.weights)
        weights = list(self.weights.values())

        @arrow_udf("double")
        def sum_cue_weights(texts: pa.Array) -> pa.Array:
            matcher = CueMatcher(cues)
            matches = (matcher.find(text.as_py()) for text in texts)
            return pa.array(
                [
                    math.fsum(weights[cue_id] for cue_id in cue_ids)
                    for cue_ids in matches
                ],
                pa.float64(),
            )

        return -expm1(-base - sum_cue_weights(make_valid_utf8(coalesce(text, lit("")))))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 10.0,
    identity_terms: TermGroups = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Train on the ``toxic`` column of ``labels``, using at most ``max_examples`` documents.

    Spark counts all cues, selects the ``max_cues`` most significant, and swaps identity terms. The
    driver collects cue ids and counts rather than documents. ``fairness`` weights a sentence's mean
    squared change in evidence against the log-likelihood of one label; 0 disables the penalty.

    Labels other than 0 and 1 and labels with no matching document are ignored; conflicting labels
    resolve to 1. Texts are deduplicated, and null text is treated as empty. Documents with a null
    id are dropped; for duplicate ids, the maximum text is used. Other columns are ignored. If
    either class is missing, the model has no cues and gives all texts the same score.
    """
    texts = get_document_texts(docs).withColumn("text", make_valid_utf8("text"))
    sampled_labels = sample_by_doc_id(
        get_valid_labels(texts, labels, "toxic"), max_examples
    )
    with intermediate_tables(docs.sparkSession) as store:
        examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy("text")
        examples = store(examples.agg(F.max("label").alias("label")))
        toxic_count, total_count = examples.agg(
            count_if(col("label") == 1), count("*")
        ).first()
        if toxic_count in (0, total_count):
            return ToxicityModel(
                -math.log1p(-(toxic_count + 1) / (total_count + 2)), {}
            )

        top_cues = _select_top_cues(examples, toxic_count / total_count, max_cues)
        cues = [Cue(row["piece"], row["emphasis"]) for row in top_cues.to_pylist()]
        toxic_cue_ids = _extract_cue_ids(examples.filter(col("label") == 1), cues)
        swap_deltas = _compute_swap_deltas(
            examples, cues, IdentityTermSwapper(identity_terms)
        )
    base, *weights = _fit(
        toxic_cue_ids,
        total_count - toxic_count,
        top_cues["harmless"].to_numpy(),
        swap_deltas,
        fairness,
    )
    cue_weights = {
        cue: weight for cue, weight in zip(cues, weights) if weight > _NEGLIGIBLE_WEIGHT
    }
    return ToxicityModel(base, cue_weights)


def _select_top_cues(
    examples: DataFrame, toxic_prior: float, max_cues: int
) -> pa.Table:
    """Return the cues most associated with toxicity and their non-toxic text counts (``harmless``)."""

    def count_cues_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_bytes(batches, _COUNT_BATCH_BYTES):
            for label in (0, 1):
                counts = count_cues(
                    rows.filter(pc.field("label") == label)["text"].to_pylist()
                )
                yield from counts.append_column(
                    "label", [np.full(len(counts), label)]
                ).to_batches()

    def log_likelihood_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("texts") * prior))
        ).otherwise(0.0)

    toxic_count = col("toxic")
    nontoxic_count = col("texts") - col("toxic")
    significance = log_likelihood_term(toxic_count, toxic_prior) + log_likelihood_term(
        nontoxic_count, 1 - toxic_prior
    )
    return (
        examples.mapInArrow(
            count_cues_by_label,
            "piece string, emphasis bigint, texts bigint, label bigint",
        )
        .groupBy("piece", "emphasis")
        .agg(
            F.sum(col("label") * col("texts")).alias("toxic"),
            F.sum("texts").alias("texts"),
        )
        .filter(
            (toxic_count > col("texts") * toxic_prior)
            & (significance >= _MIN_SIGNIFICANCE)
        )
        .orderBy(significance.desc(), "emphasis", "piece")
        .limit(max_cues)
        .select("piece", "emphasis", nontoxic_count.alias("harmless"))
        .toArrow()
    )


def _extract_cue_ids(examples: DataFrame, cues: Sequence[Cue]) -> pa.ChunkedArray:
    """Collect the cue ids of each example, in an order independent of partitioning."""

    @arrow_udf("array<int>")
    def find_cue_ids(texts: pa.Array) -> pa.Array:
        matcher = CueMatcher(cues)
        return pa.array(
            [sorted(matcher.find(text.as_py())) for text in texts], pa.list_(pa.int32())
        )

    matches = examples.select(
        md5("text").alias("key"), find_cue_ids("text").alias("cues")
    )
    return matches.toArrow().sort_by("key")["cues"]


def _compute_swap_deltas(
    examples: DataFrame, cues: Sequence[Cue], swapper: IdentityTermSwapper
) -> pa.Table:
    """Return the cue ids ``lost`` and ``gained`` by identity term swaps, weighted by ``sentences``.

    Only pieces of identity terms can change, so the term list bounds the size of this table.
    """
    cue_ids_type = pa.list_(pa.int32())
    schema = pa.schema(
        {"lost": cue_ids_type, "gained": cue_ids_type, "sentences": pa.float64()}
    )

    def count_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = CueMatcher(cues)
        delta_counts = Counter()
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            for sentence, variants in swapper.counterfactuals(text):
                original_ids = matcher.find(sentence)
                for swapped_ids in map(matcher.find, variants):
                    delta = tuple(sorted(original_ids - swapped_ids)), tuple(
                        sorted(swapped_ids - original_ids)
                    )
                    delta_counts[delta] += 1 / len(variants)
        if delta_counts:
            yield pa.record_batch(
                [*zip(*delta_counts), list(delta_counts.values())], schema
            )

    deltas = examples.mapInArrow(
        count_deltas, "lost array<int>, gained array<int>, sentences double"
    )
    return (
        deltas.groupBy("lost", "gained")
        .agg(F.sum("sentences").alias("sentences"))
        .toArrow()
    )


class _SparseBinaryMatrix:
    """A sparse binary matrix built from the nonzero column indices of each row."""

    def __init__(self, column_indices: pa.ChunkedArray, column_count: int):
        self._rows = pc.list_parent_indices(column_indices.combine_chunks()).to_numpy()
        self._columns = pc.list_flatten(column_indices).to_numpy()
        self._shape = len(column_indices), column_count

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._shape[0])

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, weights[self._rows], self._shape[1])


def _fit(
    toxic_cue_ids: pa.ChunkedArray,
    nontoxic_count: int,
    nontoxic_cue_counts: np.ndarray,
    swap_deltas: pa.Table,
    fairness: float,
) -> list[float]:
    """Return the base and cue weights that minimise the convex penalised loss.

    The loss of a non-toxic text equals its evidence, so only counts are needed for that class.
    Updates are scaled by the recent gradient magnitude and applied multiplicatively to keep the
    weights positive.
    """
    toxic_features, lost_features, gained_features = (
        _SparseBinaryMatrix(cue_ids, len(nontoxic_cue_counts))
        for cue_ids in (toxic_cue_ids, swap_deltas["lost"], swap_deltas["gained"])
    )
    sentence_counts = swap_deltas["sentences"].to_numpy()
    linear_costs = np.append(nontoxic_count + 1, nontoxic_cue_counts + _CUE_PENALTY)
    params = np.full(len(linear_costs), 0.01)
    gradient_scale = np.zeros(len(linear_costs))
    for step in range(_STEPS):
        base, weights = params[0], params[1:]
        evidence = base + toxic_features.row_sums(weights)
        likelihood_grad = np.exp(-evidence) / -np.expm1(-evidence)
        penalty_grad = (
            2
            * fairness
            * sentence_counts
            * (lost_features.row_sums(weights) - gained_features.row_sums(weights))
        )
        neg_weight_grad = (
            toxic_features.column_sums(likelihood_grad)
            + gained_features.column_sums(penalty_grad)
            - lost_features.column_sums(penalty_grad)
        )
        # Smoothing with one cue-free pseudo-example per class keeps the base positive.
        gradient = linear_costs - np.append(
            likelihood_grad.sum() + 1 / np.expm1(base), neg_weight_grad
        )
        gradient_scale = np.maximum(0.9 * gradient_scale, np.abs(gradient) + 1e-12)
        params *= np.exp(-_STEP_SIZE * (1 - step / _STEPS) * gradient / gradient_scale)
    return params.tolist()
