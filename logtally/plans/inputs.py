"""Readers for the common query inputs in a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.filters import filter_valid_traffic
from logtally.sinks.log_files import restore_log_files
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import hourly_requests, read_partitioned_lines
from logtally.sources.parsing import with_time
from logtally.sources.tables import read_table
from logtally.storage import join
from logtally.workspace import scratch_folder


def read_archived_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all requests from ``access_records``, including their ``file_name``."""
    return with_time(read_table(spark, data_dir, "access_records"))


def read_archived_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived requests that count as valid traffic, with their ``date`` and ``hour``."""
    return filter_valid_traffic(read_archived_requests(spark, data_dir))


def read_recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests from all hourly files in ``access_lines``, including their ``file_name``."""
    return hourly_requests(read_table(spark, data_dir, "access_lines"))


def restore_log_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    window: HourWindow | None = None,
) -> DataFrame:
    """Write the window's ``access_lines`` as log files in a new directory and read them back."""
    restore_log_files(read_table(spark, data_dir, "access_lines"), output_dir, window)
    return read_partitioned_lines(spark, output_dir)


@contextmanager
def temporary_log_files(
    spark: SparkSession, data_dir: str, window: HourWindow | None = None
) -> Iterator[DataFrame]:
    """Yield ``restore_log_lines`` from files deleted on exit; the job must write its own result."""
    with scratch_folder(spark) as temp_dir:
        yield restore_log_lines(spark, data_dir, join(temp_dir, "logs"), window)
