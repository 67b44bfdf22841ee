"""Streaming queries on a data directory. Each processes all available data and returns a table."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.reports.audits import prefilter_audit_lines
from logtally.schema import LOG_COLUMNS
from logtally.settings import FINANCE_LOGIN
from logtally.sources.log_files import hourly_requests
from logtally.sources.parsing import with_time
from logtally.sources.tables import read_table, stream_table
from logtally.streaming import alerts, tallies, trails, visits
from logtally.workspace import new_run_folder


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming log lines into the typed request table exactly once."""
    table = trails.land_requests(
        _stream_recent_requests(spark, data_dir), new_run_folder(spark, "requests")
    )
    return table.result().select("line_id", "file_name", *LOG_COLUMNS)


def stream_login_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit trail of requests to the audited login pages."""
    targets_df = read_table(spark, data_dir, "audit_targets")
    lines_df = prefilter_audit_lines(
        stream_table(spark, data_dir, "access_lines"), targets_df
    )
    table = trails.audit_trail(
        hourly_requests(lines_df), targets_df, new_run_folder(spark, "trail")
    )
    return table.result().select(
        "audit_name",
        "line_id",
        "timestamp",
        "remote_ip",
        "method",
        "status",
        "user_agent",
        "email",
    )


def stream_hourly_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per host and hour, updating past hours as late requests arrive."""
    return tallies.hourly_counts(
        _stream_recent_requests(spark, data_dir), new_run_folder(spark, "counts")
    ).result()


def stream_account_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when and where each signed-in user was last seen."""
    return tallies.last_seen(
        _stream_archived_requests(spark, data_dir), new_run_folder(spark, "accounts")
    ).result()


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on one-hour sliding windows in which a host's server error rate is at least 50%."""
    return alerts.error_alerts(
        _stream_archived_requests(spark, data_dir), new_run_folder(spark, "alerts")
    ).result()


def stream_login_guessing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on IPs with at least five failed finance logins in a ten-minute tumbling window."""
    requests_df = _stream_recent_requests(spark, data_dir, mention=FINANCE_LOGIN.path)
    return alerts.login_guessing_alerts(
        requests_df, new_run_folder(spark, "alerts")
    ).result()


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests into visits, merging visits that a late request connects."""
    return visits.live_visits(
        _stream_recent_requests(spark, data_dir), new_run_folder(spark, "visits")
    ).result()


def _stream_recent_requests(
    spark: SparkSession, data_dir: str, mention: str | None = None
) -> DataFrame:
    return hourly_requests(
        stream_table(spark, data_dir, "access_lines"), mention=mention
    )


def _stream_archived_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_time(stream_table(spark, data_dir, "access_records"))
