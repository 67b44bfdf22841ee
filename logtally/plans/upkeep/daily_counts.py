"""Daily host counts, updated incrementally from uploads without reprocessing history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logtally.functions.clock import timestamp_ntz_literal
from logtally.functions.measures import request_count, sum_columns
from logtally.operators.filters import filter_valid_traffic
from logtally.operators.joins import join_lookup
from logtally.settings import DEFAULT_NOISE, Noise
from logtally.sinks.stored_table import StoredTable
from logtally.sources.hours import file_name_in
from logtally.sources.log_files import collect_hourly_file_names
from logtally.sources.parsing import parse_lines
from logtally.sources.uploads import get_first_uploads
from logtally.storage import join
from logtally.workspace import cached

_COUNT_FIELDS = {
    "date": "date",
    "host": "string",
    "request_count": "bigint",
    "file_count": "bigint",
    "complete_at": "timestamp_ntz",
}
_UPLOAD_FIELDS = {
    "upload_id": "bigint",
    "file_name": "string",
    "uploaded_at": "timestamp_ntz",
    "change": "bigint",
}


class DailyCountTable:
    """Request counts in ``folder``, partitioned by date, with a log of the applied uploads.

    Each run first logs its uploads under the version (``change``) it is about to commit. Those
    entries take effect only once the counts reach that version, so the two tables stay consistent.
    """

    def __init__(self, spark: SparkSession, folder: str, noise: Noise = DEFAULT_NOISE):
        self._noise = noise
        self._counts = StoredTable(spark, folder, _COUNT_FIELDS, "date")
        self._uploads = StoredTable(
            spark, join(folder, "uploads"), _UPLOAD_FIELDS, "change"
        )

    def read(self) -> DataFrame:
        """Return the request count, file count and latest file arrival time per date and host."""
        return self._counts.read()

    def apply_uploads(
        self, uploads: DataFrame, lines: DataFrame, until: datetime | None = None
    ) -> list[str]:
        """Apply new uploads, up to ``until`` if given, and return the names of the files read.

        Only a file's first upload is counted, and only the affected date partitions are written.
        """
        version = self._counts.recover()
        applied = self._uploads.read().filter(col("change") < version)
        eligible = (
            uploads.filter(col("uploaded_at") <= timestamp_ntz_literal(until))
            if until
            else uploads
        )
        pending = eligible.join(applied, "upload_id", "left_anti").withColumn(
            "change", lit(version)
        )
        self._uploads.overwrite(pending, [str(version)])

        unprocessed = self._uploads.read([str(version)]).join(
            applied, "file_name", "left_anti"
        )
        first_uploads = get_first_uploads(unprocessed).withColumnRenamed(
            "first_uploaded_at", "complete_at"
        )
        file_names = collect_hourly_file_names(first_uploads)
        counts_by_file = (
            filter_valid_traffic(
                parse_lines(lines.filter(file_name_in(file_names))), self._noise
            )
            .groupBy("date", "host", "file_name")
            .agg(request_count(), lit(1).alias("file_count"))
        )
        with cached(
            _combine(join_lookup(counts_by_file, first_uploads, ["file_name"]))
        ) as delta:
            self._counts.merge(delta, _combine)
        return file_names


def _combine(counts: DataFrame) -> DataFrame:
    return counts.groupBy("date", "host").agg(
        *sum_columns("request_count", "file_count"),
        F.max("complete_at").alias("complete_at")
    )
