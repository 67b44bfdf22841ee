"""A typed request table partitioned by day, so reports do not have to reparse raw logs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit, split

from logtally.functions.measures import bytes_total, time_range
from logtally.schema import REQUEST_FIELDS
from logtally.sinks.file_table import FileTable
from logtally.sinks.ledger import Ledger
from logtally.sinks.stored_table import is_stored_table
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import (
    collect_hourly_file_names,
    list_source_file_names,
    read_lines,
)
from logtally.sources.parsing import parse_lines, with_time
from logtally.storage import join

_log = logging.getLogger(__name__)

FIELDS = {"file_name": "string", "origin": "string", **REQUEST_FIELDS}


class LogTable:
    """The request table in ``folder``. Each row's ``origin`` is 'archive' or 'delivery'."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = FileTable(spark, folder, FIELDS)
        self._loaded = Ledger(spark, join(folder, "loaded_files"), "file_name string")

    def read(self, window: HourWindow | None = None) -> DataFrame:
        """Read all requests, or only those from files in ``window`` using partition pruning."""
        return self._table.read_window(window) if window else self._table.read()

    def describe_files(self) -> DataFrame:
        """Return the row count, total bytes and time range for each source file."""
        return (
            self.read()
            .groupBy("file_name", "log_date")
            .agg(
                count("*").alias("row_count"),
                bytes_total(),
                *time_range("first_time", "last_time"),
            )
        )

    def import_archive(self, records: DataFrame) -> None:
        """Load archive records, overwriting the date partitions they cover."""
        self._table.replace_days(
            with_time(records).withColumn("origin", lit("archive"))
        )

    def load_new_files(self, lines: DataFrame, files_per_step: int = 744) -> list[str]:
        """Load the hourly files that have not been ingested yet and return their names.

        ``lines`` must be read from log folders. Progress is recorded after each batch, which
        defaults to a month of files.
        """
        new_files = sorted(
            list_source_file_names(lines)
            - set(collect_hourly_file_names(self._loaded.entries()))
        )
        for start in range(0, len(new_files), files_per_step):
            self._store(new_files[start : start + files_per_step], lines)
        return new_files

    def merge_delivery(self, lines: DataFrame) -> None:
        """Load the hourly files in ``lines``. A redelivered file replaces its existing rows."""
        self._store(collect_hourly_file_names(lines), lines)

    def _store(self, file_names: list[str], lines: DataFrame) -> None:
        if not file_names:
            return
        requests = (
            parse_lines(lines).withColumn("origin", lit("delivery")).select(*FIELDS)
        )
        self._table.replace_files(file_names, requests)
        file_name_col = explode(split(lit("/".join(file_names)), "/")).alias(
            "file_name"
        )
        self._loaded.record(self._spark.range(1, numPartitions=1).select(file_name_col))
        _log.info(
            "loaded %d files, %s to %s", len(file_names), file_names[0], file_names[-1]
        )


def open_logs(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read a report's input: raw lines from log folders, or requests from one ingested table."""
    if len(folders) == 1 and is_stored_table(spark, folders[0]):
        return LogTable(spark, folders[0]).read()
    return read_lines(spark, folders)
