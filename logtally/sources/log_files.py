"""Readers for the hourly CSV files that the proxy uploads to storage."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.functions.columns import evaluate_once
from logtally.functions.files import is_hourly_file
from logtally.schema import FILE_SUFFIX, LOG_COLUMNS
from logtally.sources.hours import HourWindow, hour_of_file
from logtally.sources.parsing import STANDARD_NUMERIC_TYPES, may_contain, parse_lines
from logtally.sources.tables import read_partitioned

# By default, streams skip files over a week older than the newest, which could drop late uploads.
_MAX_FILE_AGE = "36500d"


def read_lines(spark: SparkSession, folders: str | Sequence[str]) -> DataFrame:
    """Read raw lines from one or more log directories (for example, one per proxy).

    A directory can be any path or URI that Spark can access. It is listed once, and filters on
    ``file_name`` prune that listing, so files that a job does not need are never opened.
    """
    return _select_line_columns(spark.read.text(_as_folder_list(folders)))


def read_partitioned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines from a log directory partitioned as ``file_name=<name>``."""
    lines_df = read_partitioned(spark, folder, "text", "line_text string", "file_name")
    return lines_df.select("file_name", "line_text")


def stream_lines(
    spark: SparkSession, folders: str | Sequence[str], files_per_batch: int = 24
) -> DataFrame:
    """Stream raw lines from one or more log directories, reading each file once on arrival."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        pathGlobFilter=f"*{FILE_SUFFIX}",
        maxFileAge=_MAX_FILE_AGE,
    )
    streams = (
        _select_line_columns(reader.text(folder)) for folder in _as_folder_list(folders)
    )
    return reduce(DataFrame.union, streams)


def filter_hourly_lines(
    lines_df: DataFrame, window: HourWindow | None = None
) -> DataFrame:
    """Keep only lines from validly named hourly files, restricted to ``window`` if given."""
    return lines_df.filter(window.holds_file() if window else is_hourly_file())


def is_parsed(logs: DataFrame) -> bool:
    """Return whether ``logs`` holds parsed requests, like the ingested table, not raw lines."""
    return "line_text" not in logs.columns


def hourly_requests(
    logs: DataFrame, window: HourWindow | None = None, mention: str | None = None
) -> DataFrame:
    """Return the requests from hourly files, restricted to ``window`` if given.

    ``logs`` is either raw lines or the ingested table, which is pruned to the window's date
    partitions. When searching for a specific field value, pass it as ``mention`` to skip parsing
    raw lines that do not contain it.
    """
    if not is_parsed(logs):
        return parse_lines(
            filter_hourly_lines(
                logs.filter(may_contain(mention)) if mention else logs, window
            )
        )
    if window and "log_date" in logs.columns:
        logs = logs.filter(
            col("log_date").between(window.first.date(), window.last.date())
        )
    return filter_hourly_lines(logs, window).select("file_name", *LOG_COLUMNS)


def list_source_file_names(lines_df: DataFrame) -> set[str]:
    """Return the hourly input file names of a log directory read, including empty files."""
    segments = (
        segment for path in lines_df.inputFiles() for segment in path.rsplit("/", 2)[1:]
    )
    return set(
        filter(
            hour_of_file, (segment.removeprefix("file_name=") for segment in segments)
        )
    )


def collect_hourly_file_names(files_df: DataFrame) -> list[str]:
    """Collect the distinct hourly ``file_name`` values, sorted. There are at most 24 per day."""
    names_df = (
        files_df.select("file_name")
        .distinct()
        .withColumn("hourly", evaluate_once(is_hourly_file()))
    )
    return sorted(row.file_name for row in names_df.filter("hourly").collect())


def read_access_log(
    spark: SparkSession,
    folders: str | Sequence[str],
    start_hour: str,
    end_hour: str,
    numeric_types: Mapping[str, str] = STANDARD_NUMERIC_TYPES,
) -> DataFrame:
    """Read requests from the files for ``start_hour`` to ``end_hour`` (``yyyyMMddHH``, inclusive).

    Hours without a file are skipped and malformed lines are dropped. Raises ``ValueError`` if
    either bound is not a valid hour.
    """
    window = HourWindow.between(start_hour, end_hour)
    lines_df = filter_hourly_lines(read_lines(spark, folders), window)
    return parse_lines(lines_df, numeric_types).select(*LOG_COLUMNS)


def _as_folder_list(folders: str | Sequence[str]) -> list[str]:
    return [folders] if isinstance(folders, str) else list(folders)


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_name").alias("file_name", metadata={}),
        col("value").alias("line_text"),
    )
