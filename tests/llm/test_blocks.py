"""Tests for rebatching by byte size, value packing and deduplication by ID."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm.blocks import rebatch_by_bytes
from logtally.llm.inputs import deduplicate_by_id
from logtally.llm.packing import pack_numbers, pack_words, unpack_numbers, unpack_words
from tests.builders import make_df
from tests.compare import collect_sorted_rows

hypothesis_settings = settings(deadline=None, database=None)


def test_rebatches_by_byte_size_regardless_of_row_count():
    text_sizes = [[1000] * 5, [], [9000], [1000, 1000], [0] * 100]
    batches = [
        pa.record_batch({"text": pa.array(["x" * n for n in sizes], "str")})
        for sizes in text_sizes
    ]
    assert [len(batch) for batch in rebatch_by_bytes(batches, 3000)] == [
        3,
        3,
        16,
        47,
        39,
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_pack_numbers_round_trip(numbers):
    assert unpack_numbers(pack_numbers(np.array(numbers, np.int64))).tolist() == numbers


@hypothesis_settings
@given(st.lists(st.lists(st.text().map(str.encode))))
def test_pack_words_round_trip(word_lists):
    assert list(unpack_words(pack_words(word_lists))) == word_lists


def test_deduplicate_keeps_max_row_per_id(spark):
    rows = [
        (1, "a", 9),
        (1, "b", None),
        (1, "b", 2),
        (2, None, 0),
        (2, None, 0),
        (None, "c", 1),
    ]
    df = make_df(spark, "doc_id bigint, text string, count int", [*rows, (3, "d", 4)])
    assert collect_sorted_rows(deduplicate_by_id(df)) == [
        (1, "b", 2),
        (2, None, 0),
        (3, "d", 4),
    ]
