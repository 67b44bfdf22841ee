"""Size-bounded document blocks, the unit of work for operators that run in Python workers."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from logtally.workspace import Store, held_setting

BLOCK_BYTES = 8 << 20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at 4 MB, since several copies of each are held off-heap."""
    return held_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows by ``text`` size, ending each table with the row that reaches ``batch_bytes``."""
    buffer, remaining_bytes = [], batch_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        offsets, start = lengths_to_offsets(sizes), 0
        while start < len(batch):
            stop = min(
                int(offsets.searchsorted(offsets[start] + remaining_bytes)), len(batch)
            )
            buffer.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], batch_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def enumerate_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Split a partition into blocks, each with an ID below 2**40 that is unique across tasks."""
    return enumerate(
        rebatch_by_bytes(batches, block_bytes), TaskContext.get().partitionId() << 16
    )


def materialize_blocks(texts: DataFrame, store: Store, block_bytes: int) -> DataFrame:
    """Materialize ``doc_id`` and ``text`` with a ``block`` ID, bucketed by that ID.

    Blocks are formed within the existing partitions. Per-document results computed later can be
    shuffled to the matching block, so the texts themselves are never shuffled.
    """

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, table in enumerate_blocks(batches, block_bytes):
            yield from table.append_column(
                "block", [np.full(len(table), block_id)]
            ).to_batches()

    blocks = texts.mapInArrow(
        assign_block_ids, "doc_id bigint, text string, block bigint"
    )
    with limit_arrow_batch_size(texts.sparkSession):
        return store(blocks, bucket_by="block")


def get_utf8_texts(table: pa.Table) -> list[bytes]:
    return table["text"].cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: 0 and every index where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
