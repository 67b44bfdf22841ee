"""The daily pipeline for all login audits: versioned reports and recipient notifications.

The first edition (version) of a day's report is issued by the next morning's run. If a
late-arriving file adds requests, the following run issues a new edition to replace it. A file's
upload time determines which run first includes it, so a single pass can backfill any number of
runs with the same result as executing them one by one. An upload recorded only after the edition
that should have included it is assigned to the current run.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from logtally.functions.clock import (
    to_date,
    format_hour_key,
    hours_after_day_end,
    timestamp_ntz_literal,
)
from logtally.functions.files import file_date, is_hourly_file, to_safe_file_name
from logtally.operators.joins import join_lookup
from logtally.plans.reports import audits
from logtally.plans.reports.contents import TIME_ORDER
from logtally.schema import LOG_COLUMNS
from logtally.sinks.csv_reports import write_reports
from logtally.sinks.ledger import Ledger
from logtally.sources.hours import file_name_in
from logtally.sources.log_files import collect_hourly_file_names, hourly_requests
from logtally.sources.uploads import get_first_uploads
from logtally.storage import join
from logtally.workspace import intermediate_tables

_REPORT_KEYS = ["audit_name", "day"]
_EDITION_SCHEMA = "audit_name string, day date, edition int, issued_at timestamp_ntz, row_count bigint"
_LEDGER_SCHEMAS = {
    "editions": (
        f"{_EDITION_SCHEMA}, added_count bigint, recipients array<string>, location string,"
        " files array<string>"
    ),
    "outbox": f"{_EDITION_SCHEMA}, recipient string, subject string, report_name string, link string",
    "examined": "audit_name string, day date, file_count bigint",
}


class AuditRoutine:
    """Manages the reports, editions and outbox in ``folder`` for daily runs at ``run_hour``.

    Reports are written first, then editions are recorded, then notifications. Each step is
    idempotent and adds only what is missing, so the next run completes an interrupted one.
    """

    def __init__(self, spark: SparkSession, folder: str, run_hour: int = 5):
        self._spark = spark
        self._reports = join(folder, "reports")
        self._run_hour = run_hour
        self._editions, self._outbox, self._examined = (
            Ledger(spark, join(folder, name), schema)
            for name, schema in _LEDGER_SCHEMAS.items()
        )

    def catch_up(
        self,
        logs: DataFrame,
        uploads: DataFrame,
        targets: DataFrame,
        first_day: date,
        last_day: date,
        now: datetime,
    ) -> None:
        """Execute all runs due by ``now``, for each audit target and each day in a date range.

        Only files from days with a new report or a new upload are read.
        """
        is_due = col("issued_at") <= timestamp_ntz_literal(now)
        with intermediate_tables(self._spark) as materialize:
            files = self._sightings(uploads).filter(is_due)
            reports = self._first_editions(targets, first_day, last_day).filter(is_due)
            pending = materialize(self._unexamined(reports, files))
            if not pending.isEmpty():
                file_names = collect_hourly_file_names(
                    files.join(pending, "day", "left_semi")
                )
                candidate_lines = audits.prefilter_audit_lines(
                    logs.filter(file_name_in(file_names)), targets
                )
                requests = audits.match_audit_targets(
                    hourly_requests(candidate_lines), targets
                )
                requests = materialize(join_lookup(requests, files, ["file_name"]))
                self._issue(
                    materialize(self._new_editions(pending, requests, now)), requests
                )
                self._examined.record(pending.select(*_REPORT_KEYS, "file_count"))
        self._notify()

    def editions(self) -> DataFrame:
        """Return all issued editions. ``files`` is set only on each report's ``latest`` edition."""
        is_latest = col("edition") == F.max("edition").over(
            Window.partitionBy(*_REPORT_KEYS)
        )
        issued_editions = (
            self._editions.entries().drop("recipients").withColumn("latest", is_latest)
        )
        return issued_editions.withColumn("files", when(col("latest"), col("files")))

    def outbox(self) -> DataFrame:
        """Return one notification per edition and recipient. ``link`` is the report directory."""
        return self._outbox.entries()

    def _sightings(self, uploads: DataFrame) -> DataFrame:
        """Return each hourly file's ``day`` and the ``issued_at`` of the first edition to include it."""
        uploaded_at = col("first_uploaded_at")
        same_day_run = hours_after_day_end(to_date(uploaded_at), self._run_hour - 24)
        next_day_run = hours_after_day_end(to_date(uploaded_at), self._run_hour)
        run_at = when(uploaded_at <= same_day_run, same_day_run).otherwise(next_day_run)
        issued_at = greatest(run_at, hours_after_day_end(file_date(), self._run_hour))
        return get_first_uploads(uploads.filter(is_hourly_file())).select(
            "file_name", file_date().alias("day"), issued_at.alias("issued_at")
        )

    def _first_editions(
        self, targets: DataFrame, first_day: date, last_day: date
    ) -> DataFrame:
        days = sequence(lit(first_day), lit(last_day))
        return (
            targets.select(
                "audit_name", audits.parse_recipients(), explode(days).alias("day")
            )
            .filter(col("day").between(first_day, last_day))
            .withColumn("issued_at", hours_after_day_end("day", self._run_hour))
        )

    def _current_run(self, now: datetime) -> Column:
        run_offset = timedelta(hours=self._run_hour)
        return timestamp_ntz_literal(
            datetime.combine((now - run_offset).date(), time()) + run_offset
        )

    def _unexamined(self, reports: DataFrame, files: DataFrame) -> DataFrame:
        """Return the reports not yet processed at their day's current ``file_count``."""
        file_counts = files.groupBy("day").agg(count("*").alias("file_count"))
        return (
            reports.join(file_counts, "day", "left")
            .fillna(0, "file_count")
            .join(self._examined.entries(), [*_REPORT_KEYS, "file_count"], "left_anti")
        )

    def _new_editions(
        self, pending: DataFrame, requests: DataFrame, now: datetime
    ) -> DataFrame:
        """Compute the editions after each report's ``last`` edition, one per run that adds rows."""
        run_keys = [*_REPORT_KEYS, "issued_at"]
        issued_editions = self._editions.entries()
        last_edition = F.max(struct("edition", "issued_at", "row_count")).alias("last")
        reports = pending.join(
            issued_editions.groupBy(*_REPORT_KEYS).agg(last_edition),
            _REPORT_KEYS,
            "left",
        )
        count_deltas = (
            requests.groupBy(*run_keys)
            .count()
            .union(pending.select(*run_keys, lit(0)))
            .union(issued_editions.select(*run_keys, -col("added_count")))
        )
        is_past_run = col("issued_at") <= col("last.issued_at")
        issued_at = when(is_past_run, self._current_run(now)).otherwise(
            col("issued_at")
        )
        base_edition, base_row_count = (
            coalesce(f"last.{name}", lit(0)) for name in ("edition", "row_count")
        )
        report_window = Window.partitionBy(*_REPORT_KEYS).orderBy("issued_at")
        return (
            count_deltas.join(reports.drop("issued_at"), _REPORT_KEYS)
            .groupBy(*_REPORT_KEYS, "recipients", "last", issued_at.alias("issued_at"))
            .agg(F.sum("count").alias("added_count"))
            .filter(isnull("last") | (col("added_count") > 0))
            .withColumn("edition", base_edition + row_number().over(report_window))
            .withColumn(
                "row_count", base_row_count + F.sum("added_count").over(report_window)
            )
            .drop("last")
        )

    def _issue(self, editions: DataFrame, requests: DataFrame) -> None:
        report_name = _file_name(to_safe_file_name("audit_name"))
        reports = editions.select(*_REPORT_KEYS, report_name.alias("report")).distinct()
        rows = join_lookup(requests, reports, _REPORT_KEYS, "inner").select(
            "report", *LOG_COLUMNS
        )
        manifest = write_reports(rows, self._reports, reports, TIME_ORDER)
        self._editions.record(
            editions.join(manifest.drop("report", "row_count"), _REPORT_KEYS)
        )

    def _notify(self) -> None:
        notifications = self._editions.entries().select(
            *_REPORT_KEYS,
            "edition",
            "issued_at",
            "row_count",
            explode("recipients").alias("recipient"),
            audits.subject(),
            concat_ws("/", "audit_name", _file_name(col("audit_name"))).alias(
                "report_name"
            ),
            col("location").alias("link"),
        )
        existing = self._outbox.entries()
        self._outbox.record(
            notifications.join(
                existing, [*_REPORT_KEYS, "edition", "recipient"], "left_anti"
            )
        )


def _file_name(audit_name: Column) -> Column:
    start_hour, end_hour = (
        format_hour_key(hours_after_day_end("day", hours)) for hours in (-24, -1)
    )
    return audits.audit_report_name(audit_name, start_hour, end_hour)
