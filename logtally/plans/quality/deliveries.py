"""Data quality checks for delivered log files and their lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, isnotnull, lit, when

from logtally.functions.clock import (
    HOUR_SECONDS,
    format_hour_key,
    period_number,
    add_seconds,
    timestamp_ntz_literal,
)
from logtally.functions.files import file_hour, is_hourly_file
from logtally.functions.measures import request_count
from logtally.operators.filters import filter_valid_traffic
from logtally.operators.sessions import merge_spans
from logtally.schema import FILE_SUFFIX
from logtally.settings import DEFAULT_NOISE, Noise
from logtally.sinks.file_table import FileTable
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import collect_hourly_file_names, filter_hourly_lines
from logtally.sources.parsing import (
    malformed_reason,
    is_blank,
    parse_lines_leniently,
    split_fields,
)

_QUARANTINE_FIELDS = {"file_name": "string", "line_text": "string", "reason": "string"}


def compute_lenient_daily_counts(
    lines: DataFrame, noise: Noise = DEFAULT_NOISE
) -> DataFrame:
    """Count requests per date and host, including malformed lines with a timestamp, IP and host.

    ``malformed_count`` is the part of each count that the strict report excludes.
    """
    return (
        filter_valid_traffic(parse_lines_leniently(lines), noise)
        .groupBy("date", "host")
        .agg(request_count(), count_if("malformed").alias("malformed_count"))
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of hourly files that the parser rejects, each with its first ``reason``."""
    fields = split_fields(filter_hourly_lines(lines).filter(~is_blank()))
    checked_lines = fields.withColumn("reason", malformed_reason()).select(
        *_QUARANTINE_FIELDS
    )
    return checked_lines.filter(isnotnull("reason"))


def quarantine_malformed_lines(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write malformed lines to ``quarantine_dir`` and return the full quarantine table.

    Existing rows for the same files are replaced, so a repaired file is removed from quarantine.
    """
    table = FileTable(lines.sparkSession, quarantine_dir, _QUARANTINE_FIELDS)
    table.replace_files(collect_hourly_file_names(lines), find_malformed_lines(lines))
    return table.read().select(*_QUARANTINE_FIELDS)


def compute_file_quality(lines: DataFrame) -> DataFrame:
    """Count each file's blank, malformed and valid lines, and requests logged outside its hour."""

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_valid = ~col("malformed")
    logged_hour = col("logged_hour")
    expected_hour = period_number(file_hour(), HOUR_SECONDS)
    return (
        parse_lines_leniently(lines)
        .groupBy(
            "file_name",
            "malformed",
            is_blank().alias("blank"),
            period_number("timestamp", HOUR_SECONDS).alias("logged_hour"),
        )
        .count()
        .groupBy("file_name")
        .agg(
            is_hourly_file().alias("hourly"),
            F.sum("count").alias("line_count"),
            count_lines_if(col("blank")).alias("blank_count"),
            count_lines_if(col("malformed") & ~col("blank")).alias("malformed_count"),
            count_lines_if(is_valid).alias("request_count"),
            count_lines_if(is_valid & logged_hour.isNull()).alias(
                "unreadable_time_count"
            ),
            when(
                is_hourly_file(),
                count_lines_if(is_valid & (logged_hour < expected_hour)),
            ).alias("late_count"),
            when(
                is_hourly_file(),
                count_lines_if(is_valid & (logged_hour > expected_hour)),
            ).alias("early_count"),
        )
    )


def find_missing_hours(
    logs: DataFrame, uploads: DataFrame, window: HourWindow
) -> DataFrame:
    """Find ranges of consecutive hours in ``window`` whose ``file_name`` is missing from ``logs``.

    ``empty_file_count`` is the number of those hours whose file was uploaded but had no lines.
    """
    hour_start = add_seconds(
        timestamp_ntz_literal(window.first), col("id") * HOUR_SECONDS
    )
    expected_hours = logs.sparkSession.range(window.hour_count, numPartitions=1).select(
        hour_start.alias("started_at"),
        hour_start.alias("ended_at"),
        concat(format_hour_key(hour_start), lit(FILE_SUFFIX)).alias("file_name"),
    )
    missing_hours = expected_hours.join(
        logs.select("file_name").distinct(), "file_name", "left_anti"
    ).join(
        uploads.groupBy("file_name").agg(count("*").alias("upload_count")),
        "file_name",
        "left",
    )
    counts = count("*").alias("hour_count"), count("upload_count").alias(
        "empty_file_count"
    )
    return merge_spans(missing_hours, [], HOUR_SECONDS, *counts).select(
        format_hour_key("started_at").alias("first_hour"),
        format_hour_key("ended_at").alias("last_hour"),
        "hour_count",
        "empty_file_count",
    )
