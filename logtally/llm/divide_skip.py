"""DivideSkip T-occurrence search over the sets within a single task.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches",
2008. A similar set must occur in at least T of the query's posting lists. The short lists are
merged with a heap to generate candidates, and only those candidates are looked up in the long lists.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from logtally.llm.blocks import lengths_to_offsets

# Coefficient in the paper's formula for the number of long lists: T / (mu * log(max list length) + 1).
_MU = 0.0085


def min_overlap(size: int, percent: int) -> int:
    """Return the minimum overlap, and thus minimum size, of any set at least ``percent`` similar."""
    return -(-size * percent // 100)


def required_overlap(size: int, other_size: int, percent: int) -> int:
    """Return the overlap two sets need to reach a Jaccard similarity of ``percent``."""
    return -(-(size + other_size) * percent // (100 + percent))


class SetIndex:
    """Inverted index over non-empty sets given in ascending size order. A set's ID is its position."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self._percent = percent
        self._sizes = [len(members) for members in sets]
        self._bounds = lengths_to_offsets(self._sizes)
        _, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # Queries are at least as large as the sets they find, so prune sets that have too few shared
        # elements to match even a set of the same size.
        sizes = np.array(self._sizes)
        shared_counts = np.add.reduceat(
            lengths[list_ids] > 1, self._bounds[:-1], dtype=np.int64
        )
        can_match = shared_counts >= required_overlap(sizes, sizes, percent)

        # Store all posting lists in one sorted array, encoded as list ID * set count + set ID.
        self._lists = list_ids * len(sets)
        set_ids = np.repeat(np.arange(len(sets)), sizes)
        postings = np.sort((self._lists + set_ids)[can_match[set_ids]])
        self._postings = np.append(postings, len(lengths) * len(sets))
        self._owners = (self._postings % len(sets)).data

    def earlier_partners(
        self, query_id: int, next_eligible: Callable[[int], int] = lambda set_id: set_id
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each similar set with an ID lower than ``query_id``.

        ``next_eligible`` returns the first set ID to consider at or after a given ID; all others
        are skipped. The caller may change which sets are eligible between results.
        """
        size = self._sizes[query_id]
        min_set_id = bisect_left(self._sizes, min_overlap(size, self._percent))
        threshold = required_overlap(size, self._sizes[min_set_id], self._percent)

        list_keys = self._lists[self._bounds[query_id] : self._bounds[query_id + 1]]
        starts = self._postings.searchsorted(list_keys + min_set_id)
        stops = self._postings.searchsorted(list_keys + query_id)
        lengths = stops - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < threshold:
            return
        long_count = min(
            int(threshold / (_MU * math.log2(lengths.max()) + 1)), threshold - 1
        )
        long_keys = list_keys[longest_first[:long_count]]
        short_indices = longest_first[long_count:]

        cursors = zip(starts[short_indices].tolist(), stops[short_indices].tolist())
        for candidate_id, overlap in self._merge_skip(
            cursors, threshold - long_count, next_eligible
        ):
            probes = long_keys + candidate_id
            probed_postings = self._postings[self._postings.searchsorted(probes)]
            overlap += np.count_nonzero(probed_postings == probes)
            if overlap >= required_overlap(
                size, self._sizes[candidate_id], self._percent
            ):
                yield candidate_id, overlap

    def _merge_skip(
        self,
        cursors: Iterator[tuple[int, int]],
        threshold: int,
        next_eligible: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for each eligible set in at least ``threshold`` posting lists."""
        set_ids = self._owners
        heap = [(set_ids[cursor], cursor, stop) for cursor, stop in cursors]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                if next_eligible(min_id) == min_id:
                    yield min_id, len(popped)
                target_id = next_eligible(min_id + 1)
            else:
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                target_id = next_eligible(heap[0][0])
            for _, cursor, stop in popped:
                if (cursor := bisect_left(set_ids, target_id, cursor, stop)) < stop:
                    heapq.heappush(heap, (set_ids[cursor], cursor, stop))


def merge_similar_clusters(index: SetIndex, cluster_ids: np.ndarray) -> np.ndarray:
    """Merge clusters that contain similar sets, keeping the lower cluster ID.

    Each search skips sets that are already in the query's cluster. With many near-duplicates, it
    therefore stops after the first match instead of visiting them all.
    """
    cluster_ids = cluster_ids.copy()
    eligible_ids = np.arange(0)

    def next_eligible(set_id: int) -> int:
        position = eligible_ids.searchsorted(set_id)
        return (
            int(eligible_ids[position])
            if position < len(eligible_ids)
            else len(cluster_ids)
        )

    for query_id in range(1, len(cluster_ids)):
        eligible_ids = np.flatnonzero(cluster_ids[:query_id] != cluster_ids[query_id])
        if not len(eligible_ids):
            continue
        for match_id, _ in index.earlier_partners(query_id, next_eligible):
            target_cluster, source_cluster = sorted(cluster_ids[[match_id, query_id]])
            cluster_ids[cluster_ids == source_cluster] = target_cluster
            eligible_ids = np.flatnonzero(cluster_ids[:query_id] != target_cluster)
    return cluster_ids
