"""Queries for each stage from log files to reports, for interactive use and debugging metrics."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import filters
from logtally.plans.inputs import read_archived_requests, restore_log_lines
from logtally.schema import LOG_COLUMNS
from logtally.sources import log_files, parsing
from logtally.sources.hours import HourWindow
from logtally.sources.tables import read_table
from logtally.workspace import new_run_folder


def access_log_read(
    spark: SparkSession,
    data_dir: str,
    start_hour: str = "2024022600",
    end_hour: str = "2024031023",
) -> DataFrame:
    """Read the log files in an hour window into a typed DataFrame of requests."""
    window = HourWindow.between(start_hour, end_hour)
    lines = restore_log_lines(spark, data_dir, new_run_folder(spark, "logs"), window)
    return log_files.hourly_requests(lines, window).select(*LOG_COLUMNS)


def access_log_read_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all requests, including those ``recovered`` by allowing fractional times and 64-bit sizes."""
    lines = log_files.filter_hourly_lines(read_table(spark, data_dir, "access_lines"))
    return parsing.parse_lines_wide(lines).select(*LOG_COLUMNS, "recovered")


def strict_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of all hourly files into records with the archive schema."""
    lines = log_files.filter_hourly_lines(read_table(spark, data_dir, "access_lines"))
    return parsing.parse_records(lines).select("file_name", *LOG_COLUMNS)


def hour_window_scan(
    spark: SparkSession,
    data_dir: str,
    start_hour: str = "2024012206",
    end_hour: str = "2024022617",
) -> DataFrame:
    """Return archived records in an hour window, filtered by file hour rather than event time."""
    window = HourWindow.between(start_hour, end_hour)
    return read_table(spark, data_dir, "access_records").filter(window.holds_file())


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived requests with their wall-clock timestamp, or null if unparseable."""
    return read_archived_requests(spark, data_dir).select(*LOG_COLUMNS)


def exclude_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived requests with noise removed, the input to the IP and host reports."""
    return filters.filter_out_noise(normalize_time(spark, data_dir))


def valid_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived requests whose hostname contains a dot."""
    return filters.filter_valid_hosts(normalize_time(spark, data_dir))


def exclude_noise_valid_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived requests to valid hosts with noise removed. Null timestamps are kept."""
    return filters.filter_valid_hosts(exclude_noise(spark, data_dir))


def parseable_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived requests with a parseable timestamp."""
    return filters.filter_valid_timestamps(normalize_time(spark, data_dir))


def date_hour_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the date, hour and host of each archived request included in the count reports."""
    return filters.filter_valid_traffic(read_archived_requests(spark, data_dir)).select(
        "date", "hour", "host"
    )
