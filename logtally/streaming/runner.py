"""Helpers for starting streaming queries that write each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logtally.sinks.stored_table import StoredTable, Transform
from logtally.storage import Storage, join
from logtally.workspace import cached


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start_appending(
    df: DataFrame, folder: str, partition_by: str, every: str | None = None
) -> LiveTable:
    """Append a stream to ``folder/data``. The sink's metadata log hides failed batches' files."""
    spark = df.sparkSession
    location = join(folder, "data")
    Storage(spark).make_folder(location)
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", location)
    )
    return LiveTable(
        start(writer, folder, every),
        lambda: spark.read.schema(df.schema).parquet(location),
    )


def start_merging(
    df: DataFrame,
    table: StoredTable,
    aggregate_batch: Transform,
    merge: Callable[[DataFrame], None],
    every: str | None = None,
    after_merge: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch and ``merge`` the result into ``table`` in one commit.

    Batch n maps to commit n, so a batch replayed after a restart is detected by its ID.
    ``after_merge`` also receives the aggregates of replayed batches, so it must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_count = table.recover()
        if commit_count not in (batch_id, batch_id + 1):
            raise RuntimeError(
                f"the checkpoint in {table.folder} does not belong to its table"
            )
        with cached(aggregate_batch(batch_df)) as updates_df:
            if commit_count == batch_id:
                merge(updates_df)
            if after_merge:
                after_merge(updates_df)

    return start(df.writeStream.foreachBatch(process_batch), table.folder, every)


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start or resume from ``folder/checkpoint`` with trigger interval ``every`` (e.g. '1 minute').

    Without ``every``, the query processes all available data and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = join(folder, "checkpoint")
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
