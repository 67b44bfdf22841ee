"""Recurring login audits: daily runs, reports per registered page and missed request detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    date_add,
    format_string,
    isnotnull,
    isnull,
    lit,
    replace,
    split,
    to_json,
    transform,
    trim,
    when,
)

from logtally.functions.clock import to_date, hours_after_day_end
from logtally.functions.columns import any_of
from logtally.functions.files import file_date, file_day, to_safe_file_name
from logtally.functions.http import is_page
from logtally.functions.measures import time_range
from logtally.operators.filters import filter_valid_timestamps
from logtally.operators.joins import join_lookup
from logtally.plans.reports.contents import TIME_ORDER
from logtally.schema import LOG_COLUMNS, REQUEST_FIELDS, to_ddl
from logtally.settings import FINANCE_LOGIN, LoginPage
from logtally.sinks.csv_reports import Report, read_csv, write_report, write_reports
from logtally.sinks.ledger import Ledger
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import hourly_requests, is_parsed
from logtally.sources.parsing import may_contain
from logtally.sources.uploads import get_first_uploads
from logtally.storage import join

_MAX_SEARCHED_PATHS = 10
_DAILY_LEDGER_SCHEMA = (
    "start_hour string, end_hour string, row_count bigint,"
    " first_time timestamp_ntz, last_time timestamp_ntz, location string, files array<string>"
)


def audit_report_name(
    audit_name: Column, start_hour: Column, end_hour: Column
) -> Column:
    return format_string("%s_%s_%s.csv", audit_name, start_hour, end_hour)


def parse_recipients() -> Column:
    """Parse a target's ``recipients`` into an array of trimmed, distinct, non-empty addresses."""
    addresses = transform(split("recipients", ","), lambda address: trim(address))
    return array_distinct(array_remove(addresses, "")).alias("recipients")


def subject() -> Column:
    """Build the subject line for an audit's notifications."""
    return concat("audit_name", lit(" access logs report")).alias("subject")


def run_daily_audits(
    logs: DataFrame,
    out_dir: str,
    first_day: date,
    last_day: date,
    page: LoginPage = FINANCE_LOGIN,
) -> DataFrame:
    """Write one audit report per day in a date range and return one summary row per day.

    A day is complete once it is in the ledger, which is written after the reports. All pending
    days are audited in a single pass over their files, so a restart backfills automatically.
    """
    spark = logs.sparkSession
    daily_dir = join(out_dir, page.audit_name, "daily")
    ledger = Ledger(spark, join(daily_dir, "ledger"), _DAILY_LEDGER_SCHEMA)

    days = _generate_days(spark, first_day, last_day).select(
        "day", *_daily_report_columns(page, col("day"))
    )
    pending = days.join(ledger.entries(), "start_hour", "left_anti")
    if pending_days := [row.day for row in pending.collect()]:
        window = HourWindow.between(min(pending_days) + "00", max(pending_days) + "23")
        *_, report_name = _daily_report_columns(page, file_day())
        requests = hourly_requests(
            logs.filter(file_day().isin(pending_days)), window, page.path
        )
        rows = requests.filter(is_page(page)).select(report_name, *LOG_COLUMNS)
        time_bounds = time_range("first_time", "last_time")
        ledger.record(
            write_reports(
                rows, join(daily_dir, "reports"), pending, TIME_ORDER, time_bounds
            )
        )
    return ledger.entries().join(days, "start_hour", "left_semi")


def prefilter_audit_lines(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Drop lines that contain no audited path to avoid parsing them.

    The input is returned unchanged if it is already parsed, or if there are so many paths that
    searching would cost more than parsing.
    """
    if is_parsed(lines):
        return lines
    paths = targets.select("path").dropna().distinct().take(_MAX_SEARCHED_PATHS + 1)
    if len(paths) > _MAX_SEARCHED_PATHS:
        return lines
    return lines.filter(any_of(may_contain(row.path) for row in sorted(paths)))


def match_audit_targets(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Join requests to targets on host and path, giving one row per request and ``audit_name``."""
    return requests.join(targets.select("audit_name", "host", "path"), ["host", "path"])


def audit_all_targets(
    logs: DataFrame, targets: DataFrame, out_dir: str, window: HourWindow | None = None
) -> Report:
    """Write one report per audit target in a single pass over a window, plus a manifest.

    Report and manifest names include the window, so other windows' output is not overwritten.
    The manifest has everything a mailer needs: each report's ``audit_name``, ``row_count``,
    ``recipients``, ``subject``, ``location`` and ``files`` (as JSON). No email is sent.
    """
    report_name = _target_report_name(window)
    requests = hourly_requests(prefilter_audit_lines(logs, targets), window)
    rows = match_audit_targets(requests, targets).select(report_name, *LOG_COLUMNS)
    reports = targets.select(report_name, "audit_name", parse_recipients())
    manifest = write_reports(rows, join(out_dir, "audits"), reports, TIME_ORDER).select(
        "audit_name",
        "row_count",
        array_join("recipients", ",").alias("recipients"),
        subject(),
        "location",
        to_json("files").alias("files"),
    )
    return write_report(
        manifest,
        out_dir,
        f"audit_notices_{_format_window_label(window)}.csv",
        ["audit_name"],
    )


def read_target_audits(
    targets: DataFrame, out_dir: str, window: HourWindow | None = None
) -> DataFrame:
    """Read the report rows written by ``audit_all_targets``, with their ``audit_name``."""
    schema = to_ddl({**REQUEST_FIELDS, "report": "string"})
    rows = read_csv(targets.sparkSession, join(out_dir, "audits"), schema)
    report_names = targets.select(_target_report_name(window), "audit_name")
    return rows.join(report_names, "report").select("audit_name", *LOG_COLUMNS)


def find_missed_requests(
    requests: DataFrame,
    uploads: DataFrame,
    page: LoginPage = FINANCE_LOGIN,
    run_hour: int = 5,
) -> DataFrame:
    """Find login requests missed by the audit for their event date, each with a ``reason``.

    That audit runs at ``run_hour`` the next day, over the date's files uploaded by then. It misses
    requests in another day's file ('other_day_file') or in a late-arriving file ('late_upload').
    """
    logins = filter_valid_timestamps(requests.filter(is_page(page)))
    event_date = to_date("timestamp")
    run_at = hours_after_day_end(event_date, run_hour)
    is_late = isnull("first_uploaded_at") | (col("first_uploaded_at") > run_at)
    reason = when(file_date() != event_date, "other_day_file").when(
        is_late, "late_upload"
    )
    return (
        join_lookup(logins, get_first_uploads(uploads), ["file_name"])
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .select(
            "file_name",
            "timestamp",
            "remote_ip",
            "email",
            "reason",
            "first_uploaded_at",
        )
    )


def _format_window_label(window: HourWindow | None) -> str:
    return f"{window.start_hour}_{window.end_hour}" if window else "all_hours"


def _target_report_name(window: HourWindow | None) -> Column:
    return concat(
        to_safe_file_name("audit_name"), lit(f"_{_format_window_label(window)}.csv")
    ).alias("report")


def _generate_days(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Generate one row per ``day`` in an inclusive date range, formatted as ``yyyyMMdd``."""
    offsets = spark.range(max(0, (last_day - first_day).days + 1), numPartitions=1)
    day = date_add(lit(first_day), col("id").cast("int")).cast("string")
    return offsets.select(replace(day, lit("-")).alias("day"))


def _daily_report_columns(page: LoginPage, day: Column) -> list[Column]:
    """Build the ``start_hour``, ``end_hour`` and ``report`` name columns for a day's audit."""
    start_hour = concat(day, lit("00"))
    end_hour = concat(day, lit("23"))
    report_name = audit_report_name(lit(page.audit_name), start_hour, end_hour)
    return [
        start_hour.alias("start_hour"),
        end_hour.alias("end_hour"),
        report_name.alias("report"),
    ]
