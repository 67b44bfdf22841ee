"""Prefix filtering of documents using the corpus-wide lengths of shingle posting lists.

Posting lists are never materialized in full. Each document block reports its entry count and first
entry for each list. Each bucket of lists aggregates these reports and responds to every block.

A match must contain T of a document's n shingles, so the document's T - 1 longest lists can be
skipped: under a global ordering of lists, two similar documents share a list that is short for
both. Boilerplate produces long lists and therefore generates no candidate pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from logtally.llm.blocks import lengths_to_offsets, find_run_starts, get_utf8_texts
from logtally.llm.divide_skip import min_overlap
from logtally.llm.shingles import compute_shingle_set

# One row holds all posting lists for a (block, bucket) pair, avoiding the overhead of a row per list.
_ROUTING_SCHEMA = "block bigint, bucket bigint"
_REQUEST_SCHEMA = (
    f"{_ROUTING_SCHEMA}, keys array<int>, lengths array<int>, first_rows array<int>"
)
_RESPONSE_SCHEMA = f"{_ROUTING_SCHEMA}, lengths array<bigint>, leaders array<bigint>"
_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, n_shared bigint, digest binary, shingles binary,"
    " leaders array<bigint>"
)
# Within a bucket, each posting list has a 32-bit key. Collisions merge lists into a longer one,
# which can add candidates but never drops any.
_KEY_BITS, _KEY_MASK = 32, (1 << 32) - 1
_ROW_BITS = 23


def build_shingle_sets(
    blocks: DataFrame, shingle_size: int, threshold_percent: int
) -> DataFrame:
    """Return each document's ``n_shingles`` and how many occur in other documents (``n_shared``).

    Documents that may have a match also get their sorted ``shingles``, a ``digest`` of them, and
    ``leaders``: the first document of each short posting list. Similar documents share a leader.
    """
    # With one bucket per block, a bucket receives as many entries as a block sends, at any corpus size.
    bucket_count = blocks.select("block").distinct().count()

    def build_reports(rows: pa.Table) -> pa.Table:
        return _BlockPostingLists(rows, shingle_size, bucket_count).reports()

    def build_sets(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _BlockPostingLists(rows, shingle_size, bucket_count).sets(
            responses, threshold_percent
        )

    reports = blocks.groupBy("block").applyInArrow(build_reports, _REQUEST_SCHEMA)
    responses = reports.groupBy("bucket").applyInArrow(
        _build_responses, _RESPONSE_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(build_sets, _SHINGLE_SET_SCHEMA)
    )


class _BlockPostingLists:
    """Partial posting lists for one block, sorted by bucket and key."""

    def __init__(self, rows: pa.Table, shingle_size: int, bucket_count: int):
        self._rows = rows.sort_by("doc_id")
        self._sets = [
            compute_shingle_set(text, shingle_size)
            for text in get_utf8_texts(self._rows)
        ]
        self._sizes = [len(shingles) for shingles in self._sets]
        shingles = np.concatenate(self._sets).view(np.int64)
        keys = (
            shingles >> _KEY_BITS
        ) % bucket_count << _KEY_BITS | shingles & _KEY_MASK
        self._lists = _GroupedIndices(keys)

    def reports(self) -> pa.Table:
        posting_lists = self._lists
        first_rows = posting_lists.reduce(
            np.minimum, np.repeat(np.arange(len(self._sets)), self._sizes)
        )
        buckets = posting_lists.keys >> _KEY_BITS
        starts = find_run_starts(buckets)
        offsets = np.append(starts, len(buckets))
        list_columns = {
            "keys": posting_lists.keys,
            "lengths": posting_lists.sizes,
            "first_rows": first_rows,
        }
        return pa.table(
            {
                "block": np.full(len(starts), self._rows["block"][0].as_py()),
                "bucket": buckets[starts],
                **{
                    name: _to_list_array(values.astype(np.int32), offsets)
                    for name, values in list_columns.items()
                },
            }
        )

    def sets(self, responses: pa.Table, threshold_percent: int) -> pa.Table:
        responses = responses.sort_by("bucket")
        lengths = _flatten_to_numpy(responses["lengths"])
        leaders = np.zeros_like(lengths)
        leaders[lengths > 1] = _flatten_to_numpy(responses["leaders"])

        list_ids_per_doc = np.split(
            self._lists.numbers(), lengths_to_offsets(self._sizes)[1:-1]
        )
        leaders_per_doc, serialized_sets = [], []
        for shingles, list_ids in zip(self._sets, list_ids_per_doc):
            short_list_ids = _select_short_shared_lists(
                list_ids, lengths, threshold_percent
            )
            leaders_per_doc.append(np.unique(leaders[short_list_ids]))
            serialized_sets.append(shingles.tobytes() if len(short_list_ids) else None)
        digests = [
            serialized and xxh3_128_digest(serialized) for serialized in serialized_sets
        ]
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_shingles": self._sizes,
                "n_shared": [
                    np.count_nonzero(lengths[list_ids] > 1)
                    for list_ids in list_ids_per_doc
                ],
                "digest": pa.array(digests, pa.binary()),
                "shingles": pa.array(serialized_sets, pa.binary()),
                "leaders": pa.array(leaders_per_doc, pa.list_(pa.int64())),
            }
        )


class _GroupedIndices:
    """Array indices grouped by key, in ascending key order."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        sorted_keys = keys[self._order]
        self._starts = find_run_starts(sorted_keys)
        self.keys = sorted_keys[self._starts]
        self.sizes = np.diff(self._starts, append=len(keys))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[self._order], self._starts)

    def numbers(self) -> np.ndarray:
        """Return the group id of each input element."""
        group_ids = np.empty_like(self._order)
        group_ids[self._order] = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return group_ids


def _select_short_shared_lists(
    list_ids: np.ndarray, lengths: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return a document's short posting lists that have other entries, breaking ties by shingle."""
    list_lengths = lengths[list_ids]
    required_overlap = min_overlap(len(list_ids), threshold_percent)
    singleton_count = np.count_nonzero(list_lengths == 1)
    if len(list_ids) - singleton_count < required_overlap:
        return list_ids[:0]
    return list_ids[
        np.argsort(list_lengths, kind="stable")[
            singleton_count : len(list_ids) - required_overlap + 1
        ]
    ]


def _build_responses(reports: pa.Table) -> pa.Table:
    """For each report, return the global lengths of its lists and the leaders of the shared ones."""
    counts = pc.list_value_length(reports["keys"]).to_numpy()
    posting_lists = _GroupedIndices(_flatten_to_numpy(reports["keys"]))
    block_prefixes = np.repeat(reports["block"].to_numpy(), counts) << _ROW_BITS
    list_ids = posting_lists.numbers()
    leaders = posting_lists.reduce(
        np.minimum, block_prefixes | _flatten_to_numpy(reports["first_rows"])
    )[list_ids]
    lengths = posting_lists.reduce(np.add, _flatten_to_numpy(reports["lengths"]))[
        list_ids
    ]
    offsets = lengths_to_offsets(counts)
    shared_indices = np.flatnonzero(lengths > 1)
    return pa.table(
        {
            "block": reports["block"],
            "bucket": reports["bucket"],
            "lengths": _to_list_array(lengths, offsets),
            "leaders": _to_list_array(
                leaders[shared_indices], shared_indices.searchsorted(offsets)
            ),
        }
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values)


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().astype(np.int64, copy=False)
