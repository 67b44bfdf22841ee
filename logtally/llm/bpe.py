"""Byte-level BPE tokenization that encodes each distinct word in the corpus only once.

1. Each block of documents is split into pre-tokens ("words") and dictionary-encoded: it stores
   its distinct words and, for every position, the index ("slot") of the word at that position.
2. The distinct words of all blocks are hash-partitioned into buckets. A word is shuffled once per
   block, regardless of its frequency. Each bucket encodes its distinct words and joins their
   token IDs to the requests.
3. The token IDs are shuffled back to the materialized blocks and reassembled in document order.

Decoding looks up token IDs in the token-to-bytes table. That table has a fixed size and is shipped
with the tasks, so the lookup needs neither a shuffle nor a Python UDF.
"""

import base64
import heapq
import itertools
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, get, lit, split, transform, unhex
from xxhash import xxh32_intdigest

from logtally.llm import packing
from logtally.llm.blocks import (
    BLOCK_BYTES,
    enumerate_blocks,
    lengths_to_offsets,
    find_run_starts,
    limit_arrow_batch_size,
    get_utf8_texts,
)
from logtally.llm.inputs import get_document_texts
from logtally.llm.pre_tokens import SPLIT_PATTERN, make_pre_tokenizer
from logtally.workspace import materialized

# Vocabularies are broadcast, so their size is capped. The largest public ones are a quarter of this.
MAX_TOKENS = 1 << 20

_NOT_HEX = "??"
_BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, word_counts binary, slots binary, words binary"
_REQUEST_SCHEMA = "block bigint, bucket bigint, words binary"
_RESPONSE_SCHEMA = "block bigint, bucket bigint, ids binary"

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-ID mapping from a ``.tiktoken`` file (one Base64 token and rank per line)."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    if max(ranks.values()) >= MAX_TOKENS:
        raise ValueError(f"{path} has ids beyond {MAX_TOKENS}")
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents, returning ``doc_id`` and ``token_ids``.

    Special token strings are encoded as ordinary text. Null and empty texts produce no tokens,
    and long texts are never truncated. Invalid UTF-8 is replaced with U+FFFD. Rows with a null ID
    are dropped, and duplicate IDs keep the text that sorts last. Other columns are ignored. Empty
    input returns no rows.
    """

    def pre_tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenize = make_pre_tokenizer(pattern)
        for block, rows in enumerate_blocks(batches, block_bytes):
            yield _pre_tokenize_block(block, rows, pre_tokenize)

    with limit_arrow_batch_size(docs.sparkSession):
        blocks = materialized(
            get_document_texts(docs).mapInArrow(pre_tokenize_partition, _BLOCK_SCHEMA),
            bucket_by="block",
        )
    # With one bucket per block, a bucket receives about one block's worth of words at any corpus size.
    bucket_count = blocks.count()
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    id_dtype = np.min_scalar_type(max(ranks.values()) + 1)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_encode_requests(block, bucket_count)

    def encode_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket(requests, broadcast_ranks.value, id_dtype)

    def reassemble(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _reassemble_token_ids(block, responses, bucket_count, id_dtype)

    requests = (
        blocks.select("block", "words")
        .groupBy("block")
        .applyInArrow(build_requests, _REQUEST_SCHEMA)
    )
    responses = requests.groupBy("bucket").applyInArrow(encode_bucket, _RESPONSE_SCHEMA)
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(reassemble, "doc_id bigint, token_ids array<int>")


def decoded(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode token IDs to bytes. Return null if the array is null or any ID is null or unknown."""
    hex_by_rank = {rank: token.hex() for token, rank in ranks.items()}
    hex_vocab = (
        hex_by_rank.get(rank, _NOT_HEX) for rank in range(max(hex_by_rank) + 1)
    )
    # Spark constant-folds this into a single array indexed by token ID.
    token_bytes = split(lit(",".join(hex_vocab)), ",")
    hex_tokens = transform(token_ids, lambda token_id: get(token_bytes, token_id))
    return unhex(array_join(hex_tokens, "", _NOT_HEX))


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word in O(n log n) by repeatedly merging the leftmost lowest-rank adjacent pair."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Tokens are indexed by start offset. ``ends`` is 0 for a token merged into its predecessor.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    pairs = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := ranks.get(word[start : start + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], start, end))
        if end < size:
            prev_starts[end] = start
            if (rank := ranks.get(word[start : ends[end]])) is not None:
                heapq.heappush(pairs, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _pre_tokenize_block(
    block: int, rows: pa.Table, pre_tokenize: Callable[[str], list[str]]
) -> pa.RecordBatch:
    slot_by_word = defaultdict(itertools.count().__next__)
    texts = (text.decode(errors="replace") for text in get_utf8_texts(rows))
    slots = [
        np.fromiter(map(slot_by_word.__getitem__, pre_tokenize(text)), np.int32)
        for text in texts
    ]
    record = {
        "block": block,
        "doc_ids": rows["doc_id"].to_pylist(),
        "word_counts": packing.pack_numbers(
            np.array([len(doc_slots) for doc_slots in slots])
        ),
        "slots": packing.pack_numbers(np.concatenate(slots)),
        "words": packing.pack_words([map(str.encode, slot_by_word)])[0],
    }
    return pa.RecordBatch.from_pylist([record])


def _assign_word_buckets(
    words: list[bytes], bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash words into buckets. Return the word slots sorted by bucket and the corresponding buckets."""
    buckets = np.fromiter(map(xxh32_intdigest, words), np.int64) % bucket_count
    slots = np.argsort(buckets, kind="stable")
    return slots, buckets[slots]


def _build_encode_requests(block: pa.Table, bucket_count: int) -> pa.Table:
    [record] = block.to_pylist()
    [words] = packing.unpack_words([record["words"]])
    slots, buckets = _assign_word_buckets(words, bucket_count)
    starts = find_run_starts(buckets)
    sorted_words = list(map(words.__getitem__, slots.tolist()))
    bucket_words = (
        sorted_words[start:stop]
        for start, stop in itertools.pairwise([*starts.tolist(), None])
    )
    return pa.table(
        {
            "block": np.full(len(starts), record["block"]),
            "bucket": buckets[starts],
            "words": pa.array(packing.pack_words(bucket_words), pa.binary()),
        }
    )


def _encode_bucket(
    requests: Iterator[pa.RecordBatch], ranks: Ranks, id_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Encode a bucket's requests batch by batch, caching only its distinct words in memory.

    In a response, each word's token IDs end with a sentinel: the maximum value of ``id_dtype``.
    """
    sentinel = np.iinfo(id_dtype).max

    @cache
    def encode_and_pack(word: bytes) -> bytes:
        return array(id_dtype.char, [*encode_word(word, ranks), sentinel]).tobytes()

    for batch in requests:
        word_lists = packing.unpack_words(batch["words"].to_pylist())
        ids = packing.compress_all(
            b"".join(map(encode_and_pack, words)) for words in word_lists
        )
        yield pa.record_batch(
            {"block": batch["block"], "bucket": batch["bucket"], "ids": ids}
        )


def _reassemble_token_ids(
    block: pa.Table, responses: pa.Table, bucket_count: int, id_dtype: np.dtype
) -> pa.Table:
    [record] = block.to_pylist()
    id_buffers = packing.decompress_all(responses.sort_by("bucket")["ids"].to_pylist())
    ids = np.frombuffer(b"".join(id_buffers), id_dtype)
    ends = np.flatnonzero(ids == np.iinfo(id_dtype).max)
    id_counts = np.diff(ends, prepend=-1) - 1
    ids_by_word = pa.ListArray.from_arrays(
        lengths_to_offsets(id_counts), np.delete(ids, ends).astype(np.int32)
    )

    sorted_slots, _ = _assign_word_buckets(
        *packing.unpack_words([record["words"]]), bucket_count
    )
    ids_by_position = ids_by_word.take(np.argsort(sorted_slots)).take(
        packing.unpack_numbers(record["slots"])
    )
    doc_offsets = ids_by_position.offsets.take(
        lengths_to_offsets(packing.unpack_numbers(record["word_counts"]))
    )
    token_ids = pa.ListArray.from_arrays(doc_offsets, ids_by_position.values)
    return pa.table({"doc_id": record["doc_ids"], "token_ids": token_ids})
