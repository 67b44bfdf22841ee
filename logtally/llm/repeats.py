"""Exact substring deduplication: remove long passages that appear in an earlier document.

1. Recompression assigns each window a high-level symbol shared by all identical windows.
   Consecutive windows with the same symbol form a *run*, so only about one row per eight words
   is shuffled.
2. A symbol found in only one document rules out all its windows. Shared symbols mark candidates.
3. Candidates are verified by fingerprinting their words: whole runs first, which resolves the
   interior of a duplicate passage, then individual windows where runs with the same symbol differ.

Passages are considered equal if both their 64-bit symbols and 64-bit fingerprints match. There is
no pairwise comparison: each occurrence is compared with the minimum document id, which is
aggregated before the shuffle.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_64_digest

from logtally.llm.blocks import (
    BLOCK_BYTES,
    rebatch_by_bytes,
    lengths_to_offsets,
    find_run_starts,
    limit_arrow_batch_size,
    materialize_blocks,
    get_utf8_texts,
)
from logtally.llm.inputs import get_document_texts
from logtally.llm.recompression import compute_window_symbols
from logtally.llm.shingles import hash_words
from logtally.operators.joins import join_lookup, with_group_aggregates
from logtally.workspace import Store, intermediate_tables, materialized

# A passage covers the word positions [start, stop) of a document.
_PASSAGE_SCHEMA = "block bigint, doc_id bigint, start bigint, stop bigint, symbol bigint, words bigint"
_PARSE_BATCH_BYTES = 1 << 20
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")


def remove_duplicate_passages(
    docs: DataFrame, window_size: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove any ``window_size`` consecutive words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. All windows are checked against the
    original input, and repeats within the first document containing them are kept. Returns
    ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``, and the
    ``removed`` spans of word positions (``start`` zero-based, ``stop`` exclusive). Retained words
    keep their trailing whitespace, and documents with nothing to remove are unchanged.

    Null text is treated as empty, and text is never truncated. Rows with a null id are dropped;
    for duplicate ids, the maximum text is used. Other columns are ignored. Empty input produces
    an empty result.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    blocks = materialize_blocks(get_document_texts(docs), materialized, block_bytes)
    with intermediate_tables(docs.sparkSession) as store:
        duplicates = _find_duplicate_passages(blocks, window_size, store)
        duplicates = materialized(duplicates.select("block", "doc_id", "start", "stop"))
    output_schema = (
        "doc_id bigint, text binary, n_words bigint, n_removed bigint,"
        " removed array<struct<start: bigint, stop: bigint>>"
    )
    cogrouped = blocks.groupBy("block").cogroup(duplicates.groupBy("block"))
    return cogrouped.applyInArrow(_remove_passages, output_schema).withColumn(
        "text", col("text").cast("string")
    )


def _find_duplicate_passages(
    blocks: DataFrame, window_size: int, store: Store
) -> DataFrame:
    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_bytes(batches, _PARSE_BATCH_BYTES):
            yield from _extract_window_runs(rows, window_size).to_batches()

    def expand_runs(rows: pa.Table, runs: pa.Table) -> pa.Table:
        return _expand_runs_to_windows(rows, runs, window_size)

    with limit_arrow_batch_size(blocks.sparkSession):
        runs = store(blocks.mapInArrow(extract_runs, _PASSAGE_SCHEMA))
    symbol_stats = runs.groupBy("symbol").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("words") < F.max("words")).alias("varied"),
    )
    candidate_runs = store(
        join_lookup(runs, symbol_stats.filter("shared"), ["symbol"], "inner")
    )
    flagged_runs = store(_flag_duplicates(candidate_runs))

    unresolved_runs = flagged_runs.filter(~col("repeated") & col("varied")).select(
        *runs.columns
    )
    windows = blocks.groupBy("block").cogroup(unresolved_runs.groupBy("block"))
    windows = _flag_duplicates(
        store(windows.applyInArrow(expand_runs, _PASSAGE_SCHEMA))
    )
    return flagged_runs.select(*windows.columns).union(windows).filter("repeated")


def _flag_duplicates(passages: DataFrame) -> DataFrame:
    with_first_doc = with_group_aggregates(
        passages, ["words", "symbol"], first_doc=F.min("doc_id")
    )
    return with_first_doc.withColumn("repeated", col("doc_id") > col("first_doc")).drop(
        "first_doc"
    )


def _extract_window_runs(rows: pa.Table, window_size: int) -> pa.Table:
    """Return the runs of consecutive windows that share a symbol within each document.

    Documents are concatenated for parsing, since their neighbours cannot change an interior symbol.
    """
    word_hashes, doc_offsets = _hash_document_words(rows)
    symbols = compute_window_symbols(word_hashes, window_size).view(np.int64)
    doc_indices = np.repeat(np.arange(len(rows)), np.diff(doc_offsets))
    valid_starts = np.flatnonzero(
        doc_indices[: len(symbols)] == doc_indices[window_size - 1 :]
    )
    run_offsets = find_run_starts(symbols[valid_starts], doc_indices[valid_starts])
    starts = valid_starts[run_offsets]
    stops = starts + np.diff(run_offsets, append=len(valid_starts)) + window_size - 1
    return _build_passage_table(
        rows, word_hashes, doc_offsets, starts, stops, symbols[starts]
    )


def _expand_runs_to_windows(
    rows: pa.Table, runs: pa.Table, window_size: int
) -> pa.Table:
    """Expand the given runs of a block into one row per window."""
    rows = rows.filter(pc.is_in(rows["doc_id"], runs["doc_id"]))
    word_hashes, doc_offsets = _hash_document_words(rows)
    doc_indices = pc.index_in(runs["doc_id"], rows["doc_id"]).to_numpy()
    run_starts, run_stops, symbols = (
        runs[name].to_numpy() for name in ("start", "stop", "symbol")
    )
    counts = run_stops - run_starts - window_size + 1
    run_offsets = lengths_to_offsets(counts)
    starts = np.repeat(
        doc_offsets[doc_indices] + run_starts - run_offsets[:-1], counts
    ) + np.arange(run_offsets[-1])
    return _build_passage_table(
        rows,
        word_hashes,
        doc_offsets,
        starts,
        starts + window_size,
        np.repeat(symbols, counts),
    )


def _hash_document_words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all documents and the document offsets."""
    hashes_per_doc = [hash_words(text) for text in get_utf8_texts(rows)]
    return np.concatenate([hash_words(b""), *hashes_per_doc]), lengths_to_offsets(
        [len(hashes) for hashes in hashes_per_doc]
    )


def _build_passage_table(
    rows: pa.Table,
    word_hashes: np.ndarray,
    doc_offsets: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    symbols: np.ndarray,
) -> pa.Table:
    doc_indices = doc_offsets.searchsorted(starts, "right") - 1
    passage_buffers = map(
        word_hashes.data.__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    return pa.table(
        {
            "block": rows["block"].to_numpy()[doc_indices],
            "doc_id": rows["doc_id"].to_numpy()[doc_indices],
            "start": starts - doc_offsets[doc_indices],
            "stop": stops - doc_offsets[doc_indices],
            "symbol": symbols,
            "words": np.fromiter(map(xxh3_64_digest, passage_buffers), "V8").view(
                "<i8"
            ),
        }
    )


def _remove_passages(rows: pa.Table, repeated: pa.Table) -> pa.Table:
    spans_by_doc = _merge_spans(repeated)
    spans = [spans_by_doc.get(doc_id, []) for doc_id in rows["doc_id"].to_pylist()]
    texts = get_utf8_texts(rows)
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            "n_words": [len(text.split()) for text in texts],
            "n_removed": [
                sum(stop - start for start, stop in doc_spans) for doc_spans in spans
            ],
            "removed": pa.array(spans, pa.list_(span_type)),
        }
    )


def _merge_spans(passages: pa.Table) -> dict[int, list[tuple[int, int]]]:
    sorted_passages = passages.sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    columns = (
        sorted_passages[name].to_numpy().tolist()
        for name in ("doc_id", "start", "stop")
    )
    spans_by_doc: dict[int, list[tuple[int, int]]] = {}
    for doc_id, start, stop in zip(*columns):
        spans = spans_by_doc.setdefault(doc_id, [])
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], stop)
        else:
            spans.append((start, stop))
    return spans_by_doc


def _remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    words = _WORD_AND_WHITESPACE.findall(text)
    for start, stop in spans:
        words[start:stop] = [b""] * (stop - start)
    return b"".join(words).rstrip()
