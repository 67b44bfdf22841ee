"""Batch processing of queued report runs across all five report kinds."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    split,
    when,
)

from logtally.functions.clock import format_hour_key
from logtally.functions.columns import any_of, evaluate_once
from logtally.functions.files import to_safe_file_name
from logtally.functions.http import has_valid_host, is_page, is_real_traffic
from logtally.functions.measures import sum_columns
from logtally.operators.filters import with_date_and_hour
from logtally.operators.joins import join_lookup
from logtally.plans.reports import contents
from logtally.plans.reports.audits import audit_report_name
from logtally.plans.reports.run_windows import (
    in_run_windows,
    monthly_windows,
    plan_runs,
)
from logtally.schema import LOG_COLUMNS
from logtally.session import map_concurrently
from logtally.settings import FINANCE_LOGIN, DEFAULT_NOISE, LoginPage, Noise
from logtally.sinks.csv_reports import write_reports
from logtally.sinks.ledger import Ledger
from logtally.sources.log_files import hourly_requests
from logtally.storage import join
from logtally.workspace import intermediate_tables, materialized

_LEDGER_SCHEMA = "run_id bigint, row_count bigint, request_count bigint, location string, files array<string>"
_COUNT_KINDS = frozenset({"daily_counts", "hourly_counts"})


@dataclass(frozen=True)
class _ReportGroup:
    """Reports that share a schema and can therefore be written in one pass."""

    folder: str
    kinds: Collection[str]
    rows: DataFrame
    order_by: Sequence[Column | str]
    request_count: Column


def process_pending_runs(
    runs: DataFrame,
    logs: DataFrame,
    out_dir: str,
    noise: Noise = DEFAULT_NOISE,
    page: LoginPage = FINANCE_LOGIN,
) -> DataFrame:
    """Write a report for each valid pending run and return the state of all runs.

    The logs are read and parsed once, regardless of queue length. Report names are prefixed with
    ``run_id`` to avoid collisions. Runs are recorded in the ledger only after their report is
    written, so a restart neither skips nor duplicates a run.
    """
    spark = runs.sparkSession
    ledger = _open_ledger(spark, out_dir)
    planned = materialized(
        _with_report_metadata(plan_runs(runs), page).join(
            ledger.entries(), "run_id", "left"
        )
    )
    pending = planned.filter(isnull("problem") & isnull("location"))
    windows = monthly_windows(
        pending.select("kind", "subject", "report", "first", "last")
    )
    kinds = {row.kind for row in pending.select("kind").distinct().collect()}

    def write_group(group: _ReportGroup) -> DataFrame:
        reports = pending.filter(col("kind").isin(*group.kinds)).select(
            "report", "run_id"
        )
        measures = [group.request_count.alias("request_count")]
        group_dir = join(out_dir, group.folder)
        return write_reports(group.rows, group_dir, reports, group.order_by, measures)

    if kinds:
        with intermediate_tables(spark) as store:
            requests = hourly_requests(logs.filter(_file_pruning_filter(windows)))
            classified = store(
                _classify_and_prune_requests(requests, pending, noise, page)
            )
            groups = _build_report_groups(classified, windows, kinds)
            written = reduce(
                DataFrame.union, map_concurrently(spark, write_group, groups)
            )
        ledger.record(written.fillna(0, "request_count"))

    state = when(isnull("problem"), "done").otherwise("rejected").alias("state")
    return planned.select("run_id", state, "problem").join(
        ledger.entries(), "run_id", "left"
    )


def read_stored_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the counts, ``location`` and ``files`` of each completed run."""
    return _open_ledger(spark, out_dir).entries()


def requested_file_name(page: LoginPage) -> Column:
    """Return a planned run's requested file name. Audits are always named after their window."""
    audit_file_name = audit_report_name(
        lit(page.audit_name), format_hour_key("first"), format_hour_key("last")
    )
    return when(col("report") == "login_audit", audit_file_name).otherwise(
        col("out_name")
    )


def _open_ledger(spark: SparkSession, out_dir: str) -> Ledger:
    return Ledger(spark, join(out_dir, "ledger"), _LEDGER_SCHEMA)


def _with_report_metadata(planned: DataFrame, page: LoginPage) -> DataFrame:
    """Add each run's ``kind``, join key (``subject``) and ``report`` name."""
    kind = col("report")
    name = concat_ws("-", "run_id", to_safe_file_name(requested_file_name(page)))
    columns = (
        kind.alias("kind"),
        _extract_join_key(kind).alias("subject"),
        name.alias("report"),
    )
    return planned.select("run_id", "problem", "first", "last", *columns)


def _extract_join_key(kind: Column) -> Column:
    """Return the key that joins runs to requests for the given extract kind."""
    join_key = when(kind == "by_ip", col("remote_ip")).when(
        kind == "by_host", col("host")
    )
    return join_key.otherwise("")


def _file_pruning_filter(windows: DataFrame) -> Column:
    """Build a file pruning predicate that covers all windows with at most one range per month."""
    ranges = (
        windows.groupBy("month")
        .agg(F.min("first_file"), F.max("last_file"))
        .drop("month")
    )
    return any_of(
        col("file_name").between(*bounds) for bounds in sorted(set(ranges.collect()))
    )


def _classify_and_prune_requests(
    requests: DataFrame, runs: DataFrame, noise: Noise, page: LoginPage
) -> DataFrame:
    """Tag each request with a ``counted`` flag and the extract ``kinds`` it matches.

    For requests that match no extract, columns not needed by the count reports are set to null.
    """
    is_real = is_real_traffic(noise)
    kind_exprs = [when(is_page(page), "login_audit")]
    for kind, join_key in (("by_ip", "remote_ip"), ("by_host", "host")):
        requested_keys = (
            runs.filter(col("kind") == kind).select("subject", "kind").distinct()
        )
        requests = join_lookup(
            requests, requested_keys.toDF(join_key, kind), [join_key]
        )
        kind_exprs.append(when(is_real, col(kind)))
    detail_cols = (name for name in LOG_COLUMNS if name not in ("timestamp", "host"))
    return requests.withColumn(
        "kinds", evaluate_once(concat_ws(",", *kind_exprs))
    ).select(
        "file_name",
        "timestamp",
        "host",
        *(when(col("kinds") != "", col(name)).alias(name) for name in detail_cols),
        (is_real & has_valid_host()).alias("counted"),
        "kinds",
    )


def _build_report_groups(
    requests: DataFrame, windows: DataFrame, kinds: set[str]
) -> Iterator[_ReportGroup]:
    """Yield the report groups for the given kinds, with each row tagged by its ``report``."""
    if kinds - _COUNT_KINDS:
        rows = _build_extracts(requests, windows)
        yield _ReportGroup(
            "requests", kinds - _COUNT_KINDS, rows, contents.TIME_ORDER, count("*")
        )
    if kinds & _COUNT_KINDS:
        per_file = with_date_and_hour(requests.filter("counted")).groupBy(
            "file_name", "date", "hour", "host"
        )
        counts = in_run_windows(per_file.count(), windows)
    if "daily_counts" in kinds:
        per_day = counts.filter(col("kind") == "daily_counts").groupBy(
            "report", "date", "host"
        )
        rows = per_day.agg(F.sum("count").alias("request_count"))
        order_by = contents.daily_order()
        yield _ReportGroup(
            "daily", ["daily_counts"], rows, order_by, F.sum("request_count")
        )
    if "hourly_counts" in kinds:
        hourly_counts = counts.filter(col("kind") == "hourly_counts")
        rows = hourly_counts.groupBy("report", "date", "hour", "host").agg(
            *sum_columns("count")
        )
        yield _ReportGroup(
            "hourly", ["hourly_counts"], rows, contents.HOURLY_ORDER, F.sum("count")
        )


def _build_extracts(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each request once per run that matches its IP address, host or login page."""
    keyed_requests = (
        requests.filter(col("kinds") != "")
        .withColumn("kind", explode(split("kinds", ",")))
        .withColumn("subject", _extract_join_key(col("kind")))
    )
    return in_run_windows(keyed_requests, windows, ["kind", "subject"]).select(
        "report", *LOG_COLUMNS
    )
