"""CLI command handlers. Each function's parameters map to the command's options."""

import inspect
import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from logtally.catalog import QUERIES, Query
from logtally.plans.quality.deliveries import quarantine_malformed_lines
from logtally.plans.reports import audits, exports, jobs, run_queue
from logtally.plans.reports.catalogue import ReportCatalogue
from logtally.plans.reports.editions import AuditRoutine
from logtally.plans.upkeep.daily_counts import DailyCountTable
from logtally.plans.upkeep.log_table import LogTable, open_logs
from logtally.plans.upkeep.retention import Archive
from logtally.plans.upkeep.search_index import SearchIndex
from logtally.settings import SECRET_ENV_VAR, LoginPage, Noise
from logtally.sinks.csv_reports import Report, write_report
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import (
    filter_hourly_lines,
    hourly_requests,
    read_lines,
    stream_lines,
)
from logtally.sources.parsing import parse_records
from logtally.sources.tables import read_table
from logtally.streaming import alerts, tallies, trails, visits

STREAMS = (
    "requests",
    "hourly-counts",
    "last-seen",
    "visits",
    "error-alerts",
    "guessing-alerts",
)

_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def daily_counts(
    spark: SparkSession,
    logs: list[str],
    out: str,
    filename: str,
    days_ago: int,
    start_date: date | None,
    now: datetime | None,
    lenient: bool,
    noise: Noise,
) -> None:
    """Report request counts per day and host."""
    source = open_logs(spark, logs)
    report = jobs.report_daily_counts(
        source, out, filename, days_ago, start_date, now, noise, lenient
    )
    _print_report(report)


def hourly_counts(
    spark: SparkSession,
    logs: list[str],
    out: str,
    filename: str,
    hours: int,
    now: datetime | None,
    lenient: bool,
    noise: Noise,
) -> None:
    """Report request counts per hour and host."""
    source = open_logs(spark, logs)
    _print_report(
        jobs.report_hourly_counts(source, out, filename, hours, now, noise, lenient)
    )


def by_ip(
    spark: SparkSession,
    logs: list[str],
    out: str,
    filename: str,
    start: str,
    end: str,
    ip: str,
    preview: bool,
    noise: Noise,
) -> None:
    """Extract all requests from one IP address, sorted by time."""
    source = open_logs(spark, logs)
    _print_report(
        jobs.report_requests_by_ip(source, out, filename, start, end, ip, noise),
        preview,
    )


def by_host(
    spark: SparkSession,
    logs: list[str],
    out: str,
    filename: str,
    start: str,
    end: str,
    host: str,
    preview: bool,
    noise: Noise,
) -> None:
    """Extract all requests to one host."""
    source = open_logs(spark, logs)
    _print_report(
        jobs.report_requests_by_host(source, out, filename, start, end, host, noise),
        preview,
    )


def login_audit(
    spark: SparkSession,
    logs: list[str],
    out: str,
    start: str,
    end: str,
    page: LoginPage,
) -> None:
    """Publish all requests to the login page, sorted by time."""
    _print_report(
        jobs.report_login_audit(open_logs(spark, logs), out, start, end, page)
    )


def daily_audits(
    spark: SparkSession,
    logs: list[str],
    out: str,
    first_day: date,
    last_day: date,
    page: LoginPage,
) -> None:
    """Backfill missing daily login audits for a date range."""
    states = audits.run_daily_audits(
        open_logs(spark, logs), out, first_day, last_day, page
    )
    _publish_report_states(
        states, out, f"{page.audit_name}_days_{first_day}_{last_day}.csv", "start_hour"
    )


def all_audits(
    spark: SparkSession, logs: list[str], data: str, out: str, start: str, end: str
) -> None:
    """Publish an audit of every page in the audit_targets table and list its recipients."""
    targets = read_table(spark, data, "audit_targets")
    window = HourWindow.between(start, end)
    _print_report(
        audits.audit_all_targets(open_logs(spark, logs), targets, out, window)
    )


def morning_audits(
    spark: SparkSession,
    logs: list[str],
    data: str,
    out: str,
    first_day: date,
    last_day: date,
    now: datetime | None,
) -> None:
    """Publish each page's due daily audits and reissue those affected by late-arriving files."""
    pipeline = AuditRoutine(spark, out)
    tables = (
        read_table(spark, data, name) for name in ("log_uploads", "audit_targets")
    )
    pipeline.catch_up(
        open_logs(spark, logs), *tables, first_day, last_day, now or datetime.now()
    )
    _print_report(
        write_report(pipeline.outbox(), out, "outbox.csv", ["issued_at", "report_name"])
    )


def all_hosts(
    spark: SparkSession, logs: list[str], out: str, start: str, end: str, noise: Noise
) -> None:
    """Extract requests into a separate report for each host."""
    requests = hourly_requests(open_logs(spark, logs), HourWindow.between(start, end))
    exports.write_host_reports(requests, out, noise)


def serve_runs(
    spark: SparkSession,
    logs: list[str],
    data: str,
    out: str,
    noise: Noise,
    page: LoginPage,
) -> None:
    """Write the reports requested in the report_runs table, skipping those that already exist."""
    runs = read_table(spark, data, "report_runs")
    states = run_queue.process_pending_runs(
        runs, open_logs(spark, logs), out, noise, page
    )
    _publish_report_states(states, out, "run_states.csv", "run_id")


def publish(
    spark: SparkSession,
    logs: list[str],
    data: str,
    out: str,
    noise: Noise,
    page: LoginPage,
) -> None:
    """Publish the latest report per name in the report_runs table and list the files to link to."""
    catalogue = ReportCatalogue(spark, out)
    catalogue.publish(
        read_table(spark, data, "report_runs"), open_logs(spark, logs), noise, page
    )
    _publish_report_states(catalogue.read(), out, "catalogue.csv", "report_name")


def pseudonymise(
    spark: SparkSession, logs: list[str], out: str, start: str, end: str
) -> None:
    """Export requests with pseudonymised IPs and accounts, keyed by LOGTALLY_EXPORT_SECRET."""
    requests = hourly_requests(open_logs(spark, logs), HourWindow.between(start, end))
    exports.export_pseudonymised(requests, out, os.environ.get(SECRET_ENV_VAR, ""))


def index(
    spark: SparkSession, logs: list[str], table: str, start: str, end: str
) -> None:
    """Add the IP addresses and hosts from a time window's files to the search index."""
    lines = filter_hourly_lines(read_lines(spark, logs), HourWindow.between(start, end))
    SearchIndex(spark, table).index_delivery(lines)


def find(
    spark: SparkSession, field: str, value: str, table: str, start: str, end: str
) -> None:
    """Search the index for files in a time window that contain an IP address or host."""
    for name in SearchIndex(spark, table).files_with(
        field, value, HourWindow.between(start, end)
    ):
        print(name)


def keep_malformed(
    spark: SparkSession, logs: list[str], table: str, start: str, end: str
) -> None:
    """Quarantine the malformed lines that reports drop, each with its rejection reason."""
    lines = filter_hourly_lines(read_lines(spark, logs), HourWindow.between(start, end))
    quarantine_malformed_lines(lines, table).groupBy("reason").count().show()


def ingest(spark: SparkSession, logs: list[str], table: str) -> None:
    """Incrementally load new hourly files into the typed request table."""
    print(
        f"loaded {len(LogTable(spark, table).load_new_files(read_lines(spark, logs)))} files"
    )


def reload(
    spark: SparkSession, logs: list[str], table: str, start: str, end: str
) -> None:
    """Load redelivered files into the request table, replacing their existing rows."""
    lines = filter_hourly_lines(read_lines(spark, logs), HourWindow.between(start, end))
    LogTable(spark, table).merge_delivery(lines)


def update_counts(
    spark: SparkSession, logs: list[str], data: str, table: str, noise: Noise
) -> None:
    """Incrementally update the stored daily counts from new files in the log_uploads table."""
    uploads = read_table(spark, data, "log_uploads")
    new_files = DailyCountTable(spark, table, noise).apply_uploads(
        uploads, read_lines(spark, logs)
    )
    print(f"counted {len(new_files)} files")


def archive(
    spark: SparkSession, logs: list[str], table: str, first_day: date, last_day: date
) -> None:
    """Archive full days of log files, overwriting any existing data for those days."""
    lines = filter_hourly_lines(
        read_lines(spark, logs), HourWindow.whole_days(first_day, last_day)
    )
    Archive(spark, table).store(parse_records(lines))


def age(
    spark: SparkSession, table: str, delete_before: date, mask_before: date
) -> None:
    """Apply archive retention: purge expired days and mask PII older than the masking cutoff."""
    Archive(spark, table).age(delete_before, mask_before)


def watch(
    spark: SparkSession,
    stream: str,
    logs: list[str],
    table: str,
    every: str | None,
    noise: Noise,
    page: LoginPage,
) -> None:
    """Run a streaming query that updates a table as log files arrive."""
    requests = hourly_requests(stream_lines(spark, logs))
    stream_factories = {
        "requests": lambda: trails.land_requests(requests, table, every),
        "hourly-counts": lambda: tallies.hourly_counts(requests, table, every, noise),
        "last-seen": lambda: tallies.last_seen(requests, table, every),
        "visits": lambda: visits.live_visits(requests, table, every, noise),
        "error-alerts": lambda: alerts.error_alerts(requests, table, every, noise),
        "guessing-alerts": lambda: alerts.login_guessing_alerts(
            requests, table, every, page
        ),
    }
    stream_factories[stream]().query.awaitTermination()


def query(
    spark: SparkSession, name: str, data: str, arguments: list[str], save: str | None
) -> None:
    """Run a predefined query on a data directory and preview or save its result."""
    query_fn = QUERIES[name]
    result = query_fn(
        spark, data, **dict(_parse_query_argument(query_fn, arg) for arg in arguments)
    )
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=False)
        print("This is a preview. Use --save for the whole result.")


def _parse_query_argument(query_fn: Query, assignment: str) -> tuple[str, object]:
    """Parse a ``name=value`` query argument using the parameter's type annotation."""
    name, _, raw_value = assignment.partition("=")
    _, _, *params = inspect.signature(query_fn).parameters.values()
    parsers = {param.name: _ARGUMENT_PARSERS.get(param.annotation) for param in params}
    if not parsers.get(name):
        raise ValueError(
            f"{query_fn.__name__} has no argument {name!r} that can be set"
        )
    return name, parsers[name](raw_value)


def _publish_report_states(
    states: DataFrame, out: str, name: str, sort_key: str
) -> None:
    """Write report metadata as a CSV report, serializing the ``files`` column to JSON."""
    _print_report(
        write_report(
            states.withColumn("files", to_json("files")), out, name, [sort_key]
        )
    )


def _print_report(report: Report, preview: bool = False) -> None:
    if preview:
        report.preview().show()
    print(f"{report.row_count} rows in {report.location}")
