"""The five report jobs, each of which reads logs and writes one CSV report.

``logs`` is either raw lines from ``sources.log_files.read_lines`` or already parsed requests from
``LogTable.read``. A job reads only the files in its window. Requests are assigned to the window by
file hour rather than event time. Rerunning a job overwrites its report.

Malformed lines are dropped. With ``lenient``, the count reports instead include any line that has
a timestamp, IP address, host and user agent, matching a plain Spark CSV scan of those columns.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame

from logtally.plans.reports import contents
from logtally.settings import FINANCE_LOGIN, DEFAULT_NOISE, LoginPage, Noise
from logtally.sinks.csv_reports import Report, write_report
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import filter_hourly_lines, hourly_requests, is_parsed
from logtally.sources.parsing import parse_lines_leniently
from logtally.storage import join


def report_daily_counts(
    logs: DataFrame,
    out_dir: str,
    file_name: str,
    lookback_days: int,
    start_date: date | None = None,
    now: datetime | None = None,
    noise: Noise = DEFAULT_NOISE,
    lenient: bool = False,
) -> Report:
    """Write request counts per day and host for the days before ``start_date`` (default: now)."""
    requests = _parse_requests_for_counts(
        logs, HourWindow.last_days(lookback_days, start_date, now), lenient
    )
    counts = contents.daily_counts(requests, noise)
    return write_report(counts, out_dir, file_name, contents.daily_order())


def report_hourly_counts(
    logs: DataFrame,
    out_dir: str,
    file_name: str,
    lookback_hours: int,
    now: datetime | None = None,
    noise: Noise = DEFAULT_NOISE,
    lenient: bool = False,
) -> Report:
    """Write request counts per hour and host for the last complete hours before ``now``."""
    requests = _parse_requests_for_counts(
        logs, HourWindow.last_hours(lookback_hours, now), lenient
    )
    counts = contents.hourly_counts(requests, noise)
    return write_report(counts, out_dir, file_name, contents.HOURLY_ORDER)


def report_requests_by_ip(
    logs: DataFrame,
    out_dir: str,
    file_name: str,
    start_hour: str,
    end_hour: str,
    ip_address: str,
    noise: Noise = DEFAULT_NOISE,
) -> Report:
    """Write all requests from one IP address, sorted by timestamp."""
    requests = hourly_requests(
        logs, HourWindow.between(start_hour, end_hour), mention=ip_address
    )
    rows = contents.filter_requests_by_ip(requests, ip_address, noise)
    return write_report(rows, out_dir, file_name, contents.TIME_ORDER)


def report_requests_by_host(
    logs: DataFrame,
    out_dir: str,
    file_name: str,
    start_hour: str,
    end_hour: str,
    host: str,
    noise: Noise = DEFAULT_NOISE,
) -> Report:
    """Write all requests to one host, unsorted because they can be a large share of the logs."""
    requests = hourly_requests(
        logs, HourWindow.between(start_hour, end_hour), mention=host
    )
    return write_report(
        contents.filter_requests_by_host(requests, host, noise), out_dir, file_name
    )


def report_login_audit(
    logs: DataFrame,
    out_dir: str,
    start_hour: str,
    end_hour: str,
    page: LoginPage = FINANCE_LOGIN,
) -> Report:
    """Write all requests to a login page, sorted by timestamp."""
    window = HourWindow.between(start_hour, end_hour)
    requests = hourly_requests(logs, window, mention=page.path)
    return store_login_audit(requests, out_dir, window, page)


def store_login_audit(
    requests: DataFrame,
    out_dir: str,
    window: HourWindow,
    page: LoginPage = FINANCE_LOGIN,
) -> Report:
    """Write the audit report for a window's requests, named after the audit and the window.

    Recipient notifications link to the report's ``location``.
    """
    rows = contents.filter_login_requests(requests, page)
    file_name = f"{page.audit_name}_{window.start_hour}_{window.end_hour}.csv"
    return write_report(
        rows, join(out_dir, page.audit_name), file_name, contents.TIME_ORDER
    )


def _parse_requests_for_counts(
    logs: DataFrame, window: HourWindow, lenient: bool
) -> DataFrame:
    if not lenient:
        return hourly_requests(logs, window)
    if is_parsed(logs):
        raise ValueError(
            "a lenient count needs the log files, as tables have no damaged lines"
        )
    return parse_lines_leniently(filter_hourly_lines(logs, window))
