"""Reconstruct the original hourly log files from a table of raw lines."""

from pyspark.sql import DataFrame

from logtally.sources.hours import HourWindow
from logtally.sources.log_files import filter_hourly_lines


def restore_log_files(
    lines: DataFrame, folder: str, window: HourWindow | None = None
) -> None:
    """Write all hourly files, or those in ``window``, to a new folder for ``read_partitioned_lines``.

    Each log file becomes the partition ``file_name=<name>``. A small one has a single part file,
    and a large one is split across tasks. Each part file is sorted by ``line_id``.
    """
    (
        filter_hourly_lines(lines, window)
        .hint("rebalance", "file_name")
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .text(folder)
    )
