"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.inputs import read_archived_requests, read_recent_requests
from logtally.plans.quality import arrivals, deliveries, drift, exclusions
from logtally.schema import LOG_COLUMNS
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import filter_hourly_lines
from logtally.sources.tables import read_table
from logtally.workspace import new_run_folder


def daily_host_counts_lenient(
    spark: SparkSession,
    data_dir: str,
    start_hour: str = "2024022700",
    end_hour: str = "2024030923",
) -> DataFrame:
    """Return daily host counts that include malformed lines, with the malformed count for each."""
    window = HourWindow.between(start_hour, end_hour)
    lines = filter_hourly_lines(read_table(spark, data_dir, "access_lines"), window)
    return deliveries.compute_lenient_daily_counts(lines)


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that reports drop, with a rejection reason so they can be repaired."""
    lines = read_table(spark, data_dir, "access_lines")
    return deliveries.quarantine_malformed_lines(
        lines, new_run_folder(spark, "quarantine")
    )


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each delivered file is valid and count requests in the wrong hour."""
    return deliveries.compute_file_quality(read_table(spark, data_dir, "access_lines"))


def log_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log column's daily profile and day-over-day drift to detect format changes."""
    return drift.compute_column_drift(read_table(spark, data_dir, "access_records"))


def missing_log_hours(
    spark: SparkSession,
    data_dir: str,
    start_hour: str = "2024012200",
    end_hour: str = "2024031023",
) -> DataFrame:
    """Find the hour ranges with no data in either the archive or the recent files."""
    archived, recent, uploads = (
        read_table(spark, data_dir, name).select("file_name")
        for name in ("access_records", "access_lines", "log_uploads")
    )
    window = HourWindow.between(start_hour, end_hour)
    return deliveries.find_missing_hours(archived.union(recent), uploads, window)


def daily_report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each day's requests available 1, 5, 24 and 96 hours after it ends."""
    requests = read_recent_requests(spark, data_dir)
    return arrivals.compute_daily_completeness(
        requests, read_table(spark, data_dir, "log_uploads")
    )


def report_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which requested reports were incomplete due to late-arriving files in their window."""
    runs, uploads = (
        read_table(spark, data_dir, name) for name in ("report_runs", "log_uploads")
    )
    requests = read_recent_requests(spark, data_dir)
    return arrivals.compute_run_coverage(runs, requests, uploads)


def redelivered_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff redelivered files against the archive so changes can be reviewed before merging."""
    records = read_table(spark, data_dir, "access_records")
    return arrivals.diff_redelivered_files(
        records, read_table(spark, data_dir, "access_lines")
    )


def exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily exclusion funnel from logged requests to counted requests."""
    return exclusions.compute_exclusion_funnel(read_archived_requests(spark, data_dir))


def noise_rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived requests, excluding the scanners and monitors listed in ``noise_rules``."""
    requests = read_archived_requests(spark, data_dir).select(*LOG_COLUMNS)
    return exclusions.apply_noise_rules(
        requests, read_table(spark, data_dir, "noise_rules")
    )


def repeated_request_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived requests that were logged or delivered more than once."""
    return exclusions.deduplicate_requests(
        read_table(spark, data_dir, "access_records")
    )
