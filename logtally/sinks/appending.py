"""Append rows to a Parquet folder."""

import secrets

from pyspark.sql import DataFrameWriter


def append_parquet(writer: DataFrameWriter, folder: str) -> None:
    """Append the writer's rows without committing leftover output from an interrupted append.

    Hadoop commits all completed task output under a job's attempt ID, which Spark leaves at 0.
    Without a unique attempt ID, a retried append would duplicate those rows.
    """
    attempt_id = 1 + secrets.randbits(30)
    writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    ).parquet(folder)
