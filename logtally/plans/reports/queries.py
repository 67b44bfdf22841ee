"""Report job entry points. Each reads a data directory, writes reports and returns the output."""

import os
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, split

from logtally.plans.inputs import (
    read_archived_requests,
    read_recent_requests,
    temporary_log_files,
)
from logtally.plans.reports import audits, contents, exports, jobs, run_queue
from logtally.plans.reports.catalogue import ReportCatalogue
from logtally.plans.reports.editions import AuditRoutine
from logtally.settings import FINANCE_LOGIN, SECRET_ENV_VAR
from logtally.sinks.csv_reports import Report, write_report
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import hourly_requests
from logtally.sources.tables import read_table
from logtally.workspace import new_run_folder

START_HOUR = "2024022606"
END_HOUR = "2024031017"
FIRST_DAY = date(2024, 2, 26)
LAST_DAY = date(2024, 3, 10)

_PROCESS_SECRET = secrets.token_hex()


def daily_host_counts(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 10),
    days_ago: int = 12,
) -> DataFrame:
    """Write a CSV report of request counts per day and host from the hourly logs."""
    window = HourWindow.last_days(days_ago, start_date)
    with _temporary_logs_and_out_dir(spark, data_dir, window) as (lines, out_dir):
        report = jobs.report_daily_counts(
            lines, out_dir, "daily.csv", days_ago, start_date
        )
    return report.read()


def hourly_host_counts(
    spark: SparkSession,
    data_dir: str,
    hours_ago: int = 312,
    now: datetime = datetime(2024, 3, 10, 18, 20),
) -> DataFrame:
    """Write a report of request counts per hour and host for the most recent complete hours."""
    window = HourWindow.last_hours(hours_ago, now)
    with _temporary_logs_and_out_dir(spark, data_dir, window) as (lines, out_dir):
        report = jobs.report_hourly_counts(lines, out_dir, "hourly.csv", hours_ago, now)
    return report.read()


def requests_by_ip(
    spark: SparkSession,
    data_dir: str,
    address: str = "10.6.20.42",
    start_hour: str = START_HOUR,
    end_hour: str = END_HOUR,
) -> DataFrame:
    """Write a report of one IP address's requests from the hourly logs, sorted by timestamp."""
    window = HourWindow.between(start_hour, end_hour)
    with _temporary_logs_and_out_dir(spark, data_dir, window) as (lines, out_dir):
        report = jobs.report_requests_by_ip(
            lines, out_dir, "ip.csv", start_hour, end_hour, address
        )
    return report.read()


def requests_by_host(
    spark: SparkSession,
    data_dir: str,
    host: str = "reports.example.org",
    start_hour: str = START_HOUR,
    end_hour: str = END_HOUR,
) -> DataFrame:
    """Write a report of all requests to one host from the hourly logs."""
    window = HourWindow.between(start_hour, end_hour)
    with _temporary_logs_and_out_dir(spark, data_dir, window) as (lines, out_dir):
        report = jobs.report_requests_by_host(
            lines, out_dir, "host.csv", start_hour, end_hour, host
        )
    return report.read()


def login_audit(
    spark: SparkSession,
    data_dir: str,
    start_hour: str = START_HOUR,
    end_hour: str = END_HOUR,
) -> DataFrame:
    """Write an audit report of all requests to the finance login page from the hourly logs."""
    window = HourWindow.between(start_hour, end_hour)
    with _temporary_logs_and_out_dir(spark, data_dir, window) as (lines, out_dir):
        report = jobs.report_login_audit(lines, out_dir, start_hour, end_hour)
    return report.read()


def archive_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily host report for the full archive, whose hourly logs are not retained."""
    counts = contents.daily_counts(read_archived_requests(spark, data_dir))
    out_dir = new_run_folder(spark, "reports")
    return write_report(counts, out_dir, "daily.csv", contents.daily_order()).read()


def archive_login_audit(
    spark: SparkSession,
    data_dir: str,
    start_hour: str = "2024012200",
    end_hour: str = "2024022623",
) -> DataFrame:
    """Write the login audit for an archived time window, named after that window."""
    window = HourWindow.between(start_hour, end_hour)
    requests = read_archived_requests(spark, data_dir).filter(window.holds_file())
    return jobs.store_login_audit(
        requests, new_run_folder(spark, "reports"), window
    ).read()


def login_audit_daily_runs(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Run the scheduled login audit for each day in a date range and return one row per report."""
    lines = read_table(spark, data_dir, "access_lines")
    out_dir = new_run_folder(spark, "reports")
    return audits.run_daily_audits(lines, out_dir, first_day, last_day).drop(
        "location", "files"
    )


def login_audit_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write audit reports for all registered login pages and read them back."""
    out_dir = new_run_folder(spark, "reports")
    _audit_all_targets(spark, data_dir, out_dir)
    return audits.read_target_audits(
        read_table(spark, data_dir, "audit_targets"), out_dir
    )


def login_audit_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notification per audit report and recipient, with the report's row count."""
    notices_report = _audit_all_targets(
        spark, data_dir, new_run_folder(spark, "reports")
    )
    recipient = explode(split("recipients", ",")).alias("recipient")
    notices = notices_report.read().fillna("", "audit_name")
    return notices.select("audit_name", recipient, "row_count", "subject")


def login_audit_reissues(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    now: datetime = datetime.max,
) -> DataFrame:
    """Return all versions of the daily audits, which are reissued when late files add rows."""
    editions = _run_audit_pipeline(spark, data_dir, first_day, last_day, now).editions()
    return editions.drop("location", "files")


def audit_notice_outbox(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    now: datetime = datetime.max,
) -> DataFrame:
    """Return notifications (recipient, subject, link) for each daily audit issued or reissued."""
    return _run_audit_pipeline(spark, data_dir, first_day, last_day, now).outbox()


def login_audit_missed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finance login requests missed by the scheduled audit for their date."""
    lines = read_table(spark, data_dir, "access_lines")
    requests = hourly_requests(lines, mention=FINANCE_LOGIN.path)
    return audits.find_missed_requests(
        requests, read_table(spark, data_dir, "log_uploads")
    )


def report_run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued report runs and return each run's state and report size."""
    runs = read_table(spark, data_dir, "report_runs")
    lines = read_table(spark, data_dir, "access_lines")
    results = run_queue.process_pending_runs(
        runs, lines, new_run_folder(spark, "reports")
    )
    return results.select("run_id", "state", "row_count", "request_count")


def named_report_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requested reports by name and return the run and files each name maps to."""
    catalogue = ReportCatalogue(spark, new_run_folder(spark, "reports"))
    runs, lines = (
        read_table(spark, data_dir, name) for name in ("report_runs", "access_lines")
    )
    catalogue.publish(runs, lines)
    return catalogue.read()


def requests_by_host_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a separate request report for each host and return one row per report."""
    out_dir = new_run_folder(spark, "reports")
    exports.write_host_reports(read_recent_requests(spark, data_dir), out_dir)
    return exports.describe_host_reports(spark, out_dir).drop("location")


def archive_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full archive as CSV, partitioned by day, and read it back."""
    out_dir = new_run_folder(spark, "export")
    exports.export_by_day(read_archived_requests(spark, data_dir), out_dir)
    return exports.read_export(spark, out_dir)


def pseudonymised_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive with pseudonymised IP addresses and accounts, and read it back.

    The secret is read from the environment. If it is unset, a random per-process secret is used,
    and the export cannot be joined with exports from other processes.
    """
    out_dir = new_run_folder(spark, "export")
    secret = os.environ.get(SECRET_ENV_VAR, _PROCESS_SECRET)
    exports.export_pseudonymised(
        read_archived_requests(spark, data_dir), out_dir, secret
    )
    return exports.read_pseudonymised(spark, out_dir)


def _audit_all_targets(spark: SparkSession, data_dir: str, out_dir: str) -> Report:
    tables = (
        read_table(spark, data_dir, name) for name in ("access_lines", "audit_targets")
    )
    return audits.audit_all_targets(*tables, out_dir)


def _run_audit_pipeline(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date, now: datetime
) -> AuditRoutine:
    pipeline = AuditRoutine(spark, new_run_folder(spark, "audits"))
    table_names = "access_lines", "log_uploads", "audit_targets"
    tables = (read_table(spark, data_dir, name) for name in table_names)
    pipeline.catch_up(*tables, first_day, last_day, now)
    return pipeline


@contextmanager
def _temporary_logs_and_out_dir(
    spark: SparkSession, data_dir: str, window: HourWindow
) -> Iterator[tuple[DataFrame, str]]:
    with temporary_log_files(spark, data_dir, window) as lines:
        yield lines, new_run_folder(spark, "reports")
