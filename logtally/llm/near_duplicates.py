"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

``shingle_lists`` prunes documents whose short posting lists contain no other document. The
remaining shingle sets are deduplicated and grouped by the leaders of their short lists. Within
each group, ``divide_skip`` merges the short lists and probes the long ones. Large groups are
partitioned into tiles, so no task holds more than two tiles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from logtally.llm.blocks import BLOCK_BYTES, materialize_blocks
from logtally.llm.divide_skip import SetIndex, merge_similar_clusters
from logtally.llm.inputs import get_document_texts
from logtally.llm.shingle_lists import build_shingle_sets
from logtally.operators.graph import connected_components
from logtally.operators.joins import join_lookup, with_group_aggregates
from logtally.workspace import Store, intermediate_tables, materialized

# Fixed per-set overhead, measured in shingles, used when sizing tiles.
_SET_WEIGHT = 200


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets reach ``percent`` Jaccard similarity.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash.
    A text with fewer than ``width`` words forms a single shingle. Null or blank texts have no
    shingles and match nothing. Texts are never truncated. The ``percent`` threshold is inclusive.
    Rows with a null id are dropped, and duplicate ids keep the maximum text. Other columns are
    ignored. Empty input produces empty output.

    ``block_bytes`` and ``tile_shingles`` limit per-task memory and do not affect the results.
    """

    width: int = 5
    percent: int = 75
    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the minimum id in the document's connected component. Pairs that are
        already connected are skipped, so the cost is linear in the size of a near-duplicate group.
        """
        with intermediate_tables(docs.sparkSession) as store:
            doc_mapping, members = self._groups(docs, store)
            components = self._components(members, store).toDF(
                "original_id", "component_id"
            )
            component_id = coalesce("component_id", "original_id").alias("component_id")
            clustered = join_lookup(doc_mapping, components, ["original_id"])
            return materialized(clustered.select("doc_id", "n_shingles", component_id))

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct shingle sets, and a document-to-set mapping.

        The first DataFrame has ``left_id`` < ``right_id`` and their ``similarity``. The second maps
        each ``doc_id`` to ``original_id``, the minimum id with the same set, which represents it in
        the first. A group of n distinct near duplicates produces up to n * (n - 1) / 2 pairs.
        """
        percent = self.percent

        def find_pairs(cell: pa.Table) -> pa.Table:
            return _find_similar_pairs(cell, percent)

        with intermediate_tables(docs.sparkSession) as store:
            doc_mapping, members = self._groups(docs, store)
            num_tiles = self._tiles(col("group_weight"))
            cells = _replicate_to_tile_pairs(
                members, _assign_tile(num_tiles), num_tiles
            )
            pairs = cells.groupBy("leader", "cell").applyInArrow(
                find_pairs, "left_id bigint, right_id bigint, similarity double"
            )
            return materialized(pairs.distinct()), materialized(
                doc_mapping.drop("n_shingles")
            )

    def _groups(self, docs: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``original_id``, and the distinct sets keyed by ``leader``."""
        with intermediate_tables(docs.sparkSession) as block_store:
            blocks = materialize_blocks(
                get_document_texts(docs), block_store, self.block_bytes
            )
            sets = store(build_shingle_sets(blocks, self.width, self.percent))
        candidates = sets.filter(isnotnull("digest"))
        set_columns = ("n_shingles", "n_shared", "shingles", "leaders")
        set_aggs = (any_value(name).alias(name) for name in set_columns)
        distinct_sets = store(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *set_aggs)
        )

        original_ids = distinct_sets.select(
            "digest", col("doc_id").alias("original_id")
        )
        mapped_docs = join_lookup(candidates, original_ids, ["digest"]).select(
            "doc_id", "n_shingles", "original_id"
        )
        singletons = sets.filter(isnull("digest")).select(
            "doc_id", "n_shingles", "doc_id"
        )
        return mapped_docs.union(singletons), self._members(distinct_sets, store)

    def _members(self, distinct_sets: DataFrame, store: Store) -> DataFrame:
        """Assign each set to the leader groups where it shares enough shingles for a match."""
        size = col("n_shingles")

        def meets_min_overlap(other_size: Column) -> Column:
            return (100 + self.percent) * col("n_shared") >= self.percent * (
                size + other_size
            )

        members = distinct_sets.withColumn("weight", size + _SET_WEIGHT)
        members = members.withColumn("leader", explode("leaders"))
        groups = members.groupBy("leader").agg(
            F.min(when(meets_min_overlap(size), size)).alias("least_size")
        )
        min_size = col("least_size")
        candidates = join_lookup(
            members.drop("shingles", "leaders", "digest"), groups, ["leader"], "inner"
        )
        candidates = store(
            candidates.filter((size >= min_size) & meets_min_overlap(min_size))
        )
        return (
            with_group_aggregates(candidates, ["leader"], group_weight=F.sum("weight"))
            .filter(col("group_weight") > col("weight"))
            .join(distinct_sets.select("doc_id", "shingles"), "doc_id")
        )

    def _components(self, members: DataFrame, store: Store) -> DataFrame:
        """Find components within tiles, then compare only still-unconnected sets across tiles."""
        num_tiles = self._tiles(col("group_weight"))
        # Tile large groups twice with different salts, so overlapping tiles connect near duplicates.
        tile_ids = when(
            num_tiles > 1,
            array(_assign_tile(num_tiles), num_tiles + _assign_tile(num_tiles, deal=1)),
        )
        cells = members.withColumn("cell", explode(tile_ids.otherwise(array(lit(0)))))
        edges = self._spanning_links(cells.withColumn("component", col("doc_id")))
        components = connected_components(edges, store)

        large_groups = members.filter(num_tiles > 1)
        if large_groups.isEmpty():
            return components
        large_groups = large_groups.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        large_groups = store(
            large_groups.withColumn("component", coalesce("component", "doc_id"))
        )
        edges = store(self._spanning_links(self._unsettled_cells(large_groups)))
        if edges.isEmpty():
            return components
        return connected_components(edges.union(components), store)

    def _unsettled_cells(self, members: DataFrame) -> DataFrame:
        """Build each group's tile pairs, skipping pairs entirely within its largest component."""
        largest_components = (
            members.groupBy("leader", "component")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("leader")
            .agg(F.max(struct("weight", "component")).alias("largest"))
        )
        in_largest = col("component") == col("largest.component")
        num_largest_tiles = self._tiles(col("largest.weight"))
        num_other_tiles = self._tiles(col("group_weight") - col("largest.weight"))
        tile = when(
            in_largest, num_other_tiles + _assign_tile(num_largest_tiles)
        ).otherwise(_assign_tile(num_other_tiles))
        num_partners = when(in_largest, num_other_tiles).otherwise(
            num_other_tiles + num_largest_tiles
        )
        members = join_lookup(members, largest_components, ["leader"]).filter(
            num_other_tiles > 0
        )
        return _replicate_to_tile_pairs(members, tile, num_partners)

    def _spanning_links(self, cells: DataFrame) -> DataFrame:
        percent = self.percent

        def merge_components(cell: pa.Table) -> pa.Table:
            return _merge_cell_components(cell, percent)

        cells = cells.select("leader", "cell", "component", "shingles")
        return cells.groupBy("leader", "cell").applyInArrow(
            merge_components, "source bigint, target bigint"
        )

    def _tiles(self, weight: Column) -> Column:
        return ceil(weight / self.tile_shingles)


def _assign_tile(num_tiles: Column, deal: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(deal)), num_tiles)


def _replicate_to_tile_pairs(
    members: DataFrame, tile: Column, num_partners: Column
) -> DataFrame:
    """Replicate each row to the cells pairing its tile with the first ``num_partners`` tiles."""
    replicated = members.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    return replicated.withColumn(
        "cell", sort_array(array(tile, "partner")).cast("string")
    )


def _build_set_index(cell: pa.Table, percent: int) -> tuple[pa.Table, SetIndex]:
    cell = cell.take(pc.sort_indices(pc.binary_length(cell["shingles"])))
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in cell["shingles"].to_pylist()
    ]
    return cell, SetIndex(sets, percent)


def _merge_cell_components(cell: pa.Table, percent: int) -> pa.Table:
    cell, index = _build_set_index(cell, percent)
    old_ids = cell["component"].to_numpy()
    new_ids = merge_similar_clusters(index, old_ids)
    return pa.table(
        {"source": old_ids[old_ids != new_ids], "target": new_ids[old_ids != new_ids]}
    )


def _find_similar_pairs(cell: pa.Table, percent: int) -> pa.Table:
    cell, index = _build_set_index(cell, percent)
    matches = [
        (query, *hit)
        for query in range(len(cell))
        for hit in index.earlier_partners(query)
    ]
    left, right, overlaps = np.array(matches, np.int64).reshape(-1, 3).T
    ids = cell["doc_id"].to_numpy()
    sizes = cell["weight"].to_numpy() - _SET_WEIGHT
    return pa.table(
        {
            "left_id": np.minimum(ids[left], ids[right]),
            "right_id": np.maximum(ids[left], ids[right]),
            "similarity": overlaps / (sizes[left] + sizes[right] - overlaps),
        }
    )
