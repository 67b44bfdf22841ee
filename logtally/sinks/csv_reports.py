"""CSV reports.

A report is a folder of CSV part files, each with a header, plus an ordered manifest. The plan and
layout are the same at any scale: rows are shuffled once, and adaptive query execution sizes the
partitions to about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. A typical report therefore
has one part file, but no report is forced through a single task.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from logtally.sources.tables import read_partitioned
from logtally.storage import Storage, join
from logtally.task_sizes import small_splits
from logtally.workspace import cached, held_setting, intermediate_tables, materialized

_log = logging.getLogger(__name__)

# Lists a single report's part files, one per line. It is written to the report's folder last.
MANIFEST_NAME = "_files"

# Disabled during writes; otherwise a small report would be split into one part file per core.
_PARALLELISM_FIRST_SETTING = "spark.sql.adaptive.coalescePartitions.parallelismFirst"

# Report CSV dialect: header row, doubled quotes, untrimmed whitespace, no time zone in timestamps.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Spark ignores names that start with "." or "_", and treats ":" and glob characters as path syntax.
_REPORT_NAME_PATTERN = re.compile(r"(?![._])[^/\\:*?\[\]{}]+")
_OUTPUT_FILE_PREFIXES = (
    "part-",
    "_SUCCESS",
    MANIFEST_NAME,
    "_temporary",
    "spark-staging-",
)


@dataclass(frozen=True)
class Report:
    """A written report. Reading its ``files`` in order preserves the row order."""

    spark: SparkSession
    location: str
    files: Sequence[str]
    schema: StructType
    order_by: Sequence[Column | str]
    line_end: str

    @cached_property
    def row_count(self) -> int:
        """The number of rows in the stored files, computed on first access."""
        # An Observation on the write would be cheaper, but in Spark 4.1 it leaves the session
        # unable to send MLlib models to its executors.
        return self.read().count()

    def read(self) -> DataFrame:
        return read_csv(self.spark, self.location, self.schema, lineSep=self.line_end)

    def preview(self, rows: int = 20) -> DataFrame:
        """Return the report's first rows from the stored files, without rescanning the logs."""
        df = self.read()
        return (df.orderBy(*self.order_by) if self.order_by else df).limit(rows)


def write_report(
    rows: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[Column | str] = (),
    line_end: str = "\n",
) -> Report:
    """Write a report to ``folder/name``, overwriting any existing report with that name.

    An empty report contains only the header. The query runs once and in parallel, regardless of
    the number of output files.
    """
    if not _REPORT_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} cannot name a report")
    spark = rows.sparkSession
    location = join(folder, name)
    require_replaceable(spark, location)
    with _evenly_partitioned(rows, order_by) as repartitioned:
        _writer(repartitioned).csv(location, lineSep=line_end)

    storage = Storage(spark)
    # Part numbers can exceed their zero-padded width, so shorter names must sort first.
    part_names = sorted(
        (part for part in storage.names(location) if part.startswith("part-")), key=len
    )
    storage.write_marker(
        join(location, MANIFEST_NAME), "".join(f"{part}\n" for part in part_names)
    )
    _log.info("wrote %d parts to %s", len(part_names), location)
    files = [join(location, part) for part in part_names]
    return Report(spark, location, files, rows.schema, order_by, line_end)


def write_reports(
    rows: DataFrame,
    folder: str,
    reports: DataFrame,
    order_by: Sequence[Column | str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Write multiple reports in one pass, each to ``folder/report=<name>``.

    The ``report`` column holds the report names in ``reports`` and is the partition key in
    ``rows``. A listed report with no rows contains only the header. Existing reports with the
    same names are overwritten, and all others in the folder are left unchanged.

    Returns ``reports`` with each one's ``row_count``, aggregated ``measures``, ``location`` and
    ordered ``files``, for the caller to record.
    """
    spark = rows.sparkSession
    with intermediate_tables(spark) as materialize:
        with _evenly_partitioned(rows, ["report", *order_by]) as repartitioned:
            metrics = rows.groupBy("report").agg(
                count("*").alias("row_count"), *measures
            )
            summary = materialize(
                reports.join(metrics, "report", "left").fillna(0, "row_count")
            )
            _report_writer(repartitioned).csv(folder)
        header_cols = [
            lit(name).alias(name) for name in rows.columns if name != "report"
        ]
        header_rows = summary.filter(col("row_count") == 0).select(
            "report", *header_cols
        )
        _report_writer(header_rows).csv(folder, header=False)
        _log.info("wrote the reports in %s", folder)
        with_location = summary.withColumn(
            "location", concat(lit(join(folder, "report=")), "report")
        )
        return materialized(
            with_location.join(_list_report_files(spark, folder), "report", "left")
        )


def write_partitioned(
    rows: DataFrame, folder: str, partition_col: str, file_format: str = "csv"
) -> None:
    """Write ``rows`` unordered to ``folder/<partition_col>=<value>``, replacing all partitions."""
    require_replaceable(rows.sparkSession, folder, f"{partition_col}=")
    writer = _writer(rows).option("partitionOverwriteMode", "static")
    # Use small splits because each task sorts its whole input by the partition column to write it.
    with small_splits(rows.sparkSession):
        writer.partitionBy(partition_col).save(folder, file_format)


def read_csv(
    spark: SparkSession, location: str, schema: StructType | str, **options: str | bool
) -> DataFrame:
    """Read CSV files written by this module. Empty strings are read as null.

    Values with line breaks require the ``multiLine`` option, which makes files non-splittable.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(location, schema, **options)


def require_replaceable(spark: SparkSession, location: str, *prefixes: str) -> None:
    """Raise if ``location`` contains anything but previous output, to prevent accidental data loss."""
    for name in Storage(spark).names(location):
        if not name.removeprefix(".").startswith(_OUTPUT_FILE_PREFIXES + prefixes):
            raise FileExistsError(
                f"{location} holds {name!r}, which is no part of a report"
            )


@contextmanager
def _evenly_partitioned(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` in evenly sized partitions. Write the result inside the ``with`` block."""
    with held_setting(rows.sparkSession, _PARALLELISM_FIRST_SETTING, "false"):
        if not order_by:
            yield rows.hint("rebalance")
            return
        # Cache the input, since sampling for range boundaries would otherwise run the query twice.
        # The source partition ID breaks ties, so a skewed key is also split across partitions.
        with cached(rows):
            salted = rows.withColumn("_origin", spark_partition_id())
            range_partitioned = salted.repartitionByRange(*order_by, "_origin").drop(
                "_origin"
            )
            yield range_partitioned.sortWithinPartitions(*order_by)


def _list_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ordered ``files`` of each ``report`` in ``folder`` without opening them."""
    Storage(spark).make_folder(folder)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    listing = read_partitioned(spark, folder, "binaryFile", schema, "report")
    sorted_files = sort_array(collect_list(struct(length("path"), "path")))
    return listing.groupBy("report").agg(sorted_files["path"].alias("files"))


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(**_CSV_OPTIONS)


def _report_writer(rows: DataFrame) -> DataFrameWriter:
    return (
        _writer(rows).option("partitionOverwriteMode", "dynamic").partitionBy("report")
    )
