"""Exact top-k search by inner product, pruned by segment statistics.

Split two vectors into segments of l components with means m and standard deviations s. Their squared
distance is at least the sum of l * ((m - m')**2 + (s - s')**2), and finer segments give a tighter
bound (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding",
2012). The statistics have the same norm as their vector, so this lower bound on the distance is
an upper bound on the inner product: the sum of l * (m * m' + s * s').

A candidate is pruned at the first resolution whose bound cannot beat the query's current k-th
score, and only the remaining candidates are scored exactly. Queries and candidates are compared
block by block, so nothing is broadcast and each block emits at most k rows per query.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from logtally.llm.inputs import deduplicate_by_id

_INT64_INFO = np.iinfo(np.int64)
_QUERY_TILE = 256
_FIRST_TILE = 32
_LAST_TILE = 2048
_GATHER_BATCH_VALUES = 1 << 18
# Bounds are floats. Adding this fraction of the product of the norms covers any rounding error.
_BOUND_TOLERANCE = 1e-9


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Map each component x to the integer floor(scale * x), or null if x is null or not finite."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return when(F.abs(value) < math.inf, floor(scale * value))

    return transform(embedding, quantize_component)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    segment_lengths: Sequence[int] = (16, 4, 2),
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id.
    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``; ties go to the smaller id.
    Each task holds about ``block_values`` components from each input. Neither ``block_values``
    nor ``segment_lengths`` affects the result.

    Rows with a null id, vector or component are dropped. For duplicate ids, the maximum vector is
    used. Shorter vectors, including empty ones, are zero-padded. Scores are clamped to the int64
    range. Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = _get_valid_vectors(queries), _get_valid_vectors(candidates)
    (query_count, query_dim), (candidate_count, candidate_dim) = (
        df.agg(F.count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    # Dimensions missing from either input contribute nothing to any score.
    dim = max(min(query_dim or 0, candidate_dim or 0), 1)
    alignment = math.lcm(*segment_lengths)
    padded_dim = math.ceil(dim / alignment) * alignment
    query_block_count, candidate_block_count = (
        max(math.ceil(count * padded_dim / block_values), 1)
        for count in (query_count, candidate_count)
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        block_pair = query_block, candidate_block
        return _search_block(
            *(_Block.of(rows, padded_dim, segment_lengths) for rows in block_pair), k
        )

    def group_by_block_pair(
        rows: DataFrame,
        block_col: str,
        block_count: int,
        replica_col: str,
        replica_count: int,
    ):
        return rows.select(
            "vec_id",
            F.slice("vector", 1, dim).alias("vector"),
            pmod(xxhash64("vec_id"), block_count).cast("int").alias(block_col),
            explode(sequence(lit(0), lit(replica_count - 1))).alias(replica_col),
        ).groupBy("row", "column")

    block_top_k = (
        group_by_block_pair(
            queries, "row", query_block_count, "column", candidate_block_count
        )
        .cogroup(
            group_by_block_pair(
                candidates, "column", candidate_block_count, "row", query_block_count
            )
        )
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score bigint")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = block_top_k.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Block:
    """Vectors sorted by id, with their segment statistics ordered from coarse to fine."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, dim: int, segment_lengths: Sequence[int]) -> "_Block":
        rows = rows.sort_by("vec_id")
        vectors = np.zeros((len(rows), dim), np.int64)
        value_mask = (
            np.arange(dim) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        )
        vectors[value_mask] = pc.list_flatten(rows["vector"]).to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        levels = []
        for length in segment_lengths:
            segments = vectors.reshape(len(rows), dim // length, length) * math.sqrt(
                length
            )
            statistics = (
                segments.mean(axis=2),
                segments.std(axis=2),
                norms * math.sqrt(_BOUND_TOLERANCE),
            )
            levels.append(np.column_stack(statistics))
        return cls(rows["vec_id"].to_numpy(), vectors, norms, levels)

    def __getitem__(self, rows: slice) -> "_Block":
        levels = [level[rows] for level in self.levels]
        return _Block(self.ids[rows], self.vectors[rows], self.norms[rows], levels)


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return deduplicate_by_id(rows.filter(forall("vector", isnotnull)), "vec_id")


def _search_block(queries: _Block, candidates: _Block, k: int) -> pa.Table:
    tile_starts = range(0, len(queries.ids), _QUERY_TILE)
    tile_results = [
        _compute_top_k(queries[start : start + _QUERY_TILE], candidates, k)
        for start in tile_starts
    ]
    columns = np.hstack([np.zeros((3, 0), np.int64), *tile_results])
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _compute_top_k(queries: _Block, candidates: _Block, k: int) -> np.ndarray:
    """Return the query ids, candidate ids and scores of each query's top ``k`` matches.

    Tiles start small to establish a k-th score for pruning early.
    """
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start, tile_size = 0, _FIRST_TILE
    while start < len(candidates.ids):
        tile = candidates[start : start + tile_size]
        rows, columns = _prune_candidates(queries, tile, thresholds)
        scores = _exact_scores(queries, tile, rows, columns)
        new_matches = np.stack([rows, tile.ids[columns], scores])[
            :, scores >= thresholds[rows]
        ]
        top_k = np.hstack([top_k, new_matches])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - top_k[0].searchsorted(top_k[0]) + 1
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
        start = start + tile_size
        tile_size = min(2 * tile_size, _LAST_TILE)
    return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _prune_candidates(
    queries: _Block, tile: _Block, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that no bound rules out.

    Candidates are processed in ascending id order, so one that can only tie is safe to prune.
    """
    columns = np.arange(len(tile.ids))
    pair_mask = queries.ids[:, None] != tile.ids
    for query_level, tile_level in zip(queries.levels, tile.levels):
        pair_mask &= query_level @ tile_level[columns].T > thresholds[:, None] + 0.5
        column_mask = pair_mask.any(axis=0)
        pair_mask = pair_mask[:, column_mask]
        columns = columns[column_mask]
    rows, column_positions = np.nonzero(pair_mask)
    return rows, columns[column_positions]


def _exact_scores(
    queries: _Block, tile: _Block, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(_GATHER_BATCH_VALUES // tile.vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.vecdot(
            queries.vectors[rows[batch]], tile.vectors[columns[batch]]
        )
    for pair in np.flatnonzero(
        queries.norms[rows] * tile.norms[columns] > _INT64_INFO.max / 2
    ):
        exact_score = (
            queries.vectors[rows[pair]].astype(object) @ tile.vectors[columns[pair]]
        )
        scores[pair] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
    return scores
