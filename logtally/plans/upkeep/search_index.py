"""An inverted index from IP address and host to hourly files, so extracts can skip other files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array

from logtally.functions.measures import request_count, sum_columns
from logtally.sinks.file_table import FileTable
from logtally.sources.hours import HourWindow, file_name_in
from logtally.sources.log_files import collect_hourly_file_names
from logtally.sources.parsing import parse_records

INDEXED_FIELDS = ("remote_ip", "host")

_FIELDS = {
    "field": "string",
    "value": "string",
    "file_name": "string",
    "request_count": "bigint",
}


class SearchIndex:
    """The index in ``folder``, with one entry per file and value, partitioned by file date.

    Lookups use exact matching. Null and empty values are not indexed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = FileTable(spark, folder, _FIELDS, sort_by=("field", "value"))

    def index_archive(self, records: DataFrame) -> None:
        """Index ``records``, overwriting the date partitions they cover."""
        self._table.replace_days(_build_index_entries(records))

    def index_delivery(self, lines: DataFrame) -> None:
        """Index the hourly files in ``lines``. A redelivered file replaces its existing entries."""
        self._table.replace_files(
            collect_hourly_file_names(lines), _build_index_entries(parse_records(lines))
        )

    def files_with(self, field: str, value: str, window: HourWindow) -> list[str]:
        """Return the files in ``window`` that contain ``value``, using partition pruning."""
        if field not in INDEXED_FIELDS:
            raise ValueError(
                f"only {' and '.join(INDEXED_FIELDS)} are indexed, not {field!r}"
            )
        is_match = (col("field") == field) & (col("value") == value)
        return collect_hourly_file_names(
            self._table.read_window(window).filter(is_match)
        )

    def narrow(
        self, logs: DataFrame, field: str, value: str, window: HourWindow
    ) -> DataFrame:
        """Filter ``logs`` to the files in ``window`` that contain ``value``."""
        return logs.filter(file_name_in(self.files_with(field, value, window)))

    def read(self) -> DataFrame:
        """Return each value's ``request_count`` and sorted ``files`` (at most 24 per day)."""
        files = sort_array(collect_list("file_name")).alias("files")
        return (
            self._table.read()
            .groupBy("field", "value")
            .agg(*sum_columns("request_count"), files)
        )


def _build_index_entries(records: DataFrame) -> DataFrame:
    return (
        records.unpivot("file_name", list(INDEXED_FIELDS), "field", "value")
        .filter(col("value") != "")
        .groupBy("field", "value", "file_name")
        .agg(request_count())
    )
