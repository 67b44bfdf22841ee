"""Tests for audit reissues, notifications, named reports, search index and pseudonymised exports."""

import hmac
from datetime import date, datetime

import pytest

from logtally.plans.reports import exports
from logtally.plans.reports.catalogue import ReportCatalogue
from logtally.plans.reports.editions import AuditRoutine
from logtally.plans.upkeep.search_index import SearchIndex
from logtally.sinks.ledger import Ledger
from logtally.sinks.stored_table import StoredTable
from logtally.sources.hours import HourWindow
from tests.builders import (
    LOGIN,
    NOON,
    after_noon,
    list_data_files,
    hourly_file_name,
    make_df,
    make_lines_df,
    read_listed_rows,
    record,
    read_report_rows,
    make_requests_df,
)
from tests.compare import collect_sorted_rows
from tests.faults import stopped_before

HOUR, DAY = 3600, 86_400
FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)


def make_morning_timestamp(day: int) -> datetime:
    return datetime(2024, 3, day, 5)


@pytest.mark.parametrize("interrupted", ["editions", "outbox"])
def test_late_files_reissue_only_affected_day_and_notify_recipients_once(
    spark, tmp_path, interrupted
):
    arrival_times = {
        0: make_morning_timestamp(2),
        -HOUR: after_noon(2 * DAY),
        HOUR: make_morning_timestamp(4),
        DAY: after_noon(DAY + HOUR),
    }
    lines_df = make_lines_df(
        spark, [record(after_noon(offset), **LOGIN) for offset in arrival_times]
    )
    uploads = [
        (0, hourly_file_name(after_noon(offset)), arrived_at)
        for offset, arrived_at in arrival_times.items()
    ]
    uploads.append((1, hourly_file_name(NOON), make_morning_timestamp(4)))
    input_dfs = (
        make_df(spark, "log_uploads", uploads),
        make_df(
            spark,
            "audit_targets",
            [("pay", *LOGIN.values(), "a@x.org, b@x.org,a@x.org")],
        ),
    )
    pipeline = AuditRoutine(spark, str(tmp_path))
    saturday_report_dir = tmp_path / "reports" / "report=pay_2024030200_2024030223.csv"

    pipeline.catch_up(lines_df, *input_dfs, FRIDAY, SATURDAY, make_morning_timestamp(3))
    saturday_files = list_data_files(saturday_report_dir)
    initial_notifications = pipeline.outbox().collect()
    with stopped_before(
        Ledger, "record", lambda ledger, _: ledger.folder.endswith(interrupted)
    ):
        pipeline.catch_up(
            lines_df, *input_dfs, FRIDAY, SATURDAY, make_morning_timestamp(4)
        )
    for day in (4, 9):
        pipeline.catch_up(
            lines_df, *input_dfs, FRIDAY, SATURDAY, make_morning_timestamp(day)
        )

    assert collect_sorted_rows(pipeline.editions().drop("location", "files")) == [
        ("pay", FRIDAY, 1, make_morning_timestamp(2), 1, 1, False),
        ("pay", FRIDAY, 2, make_morning_timestamp(4), 3, 2, True),
        ("pay", SATURDAY, 1, make_morning_timestamp(3), 1, 1, True),
    ]
    assert list_data_files(saturday_report_dir) == saturday_files != set()
    new_notifications = sorted(
        row for row in pipeline.outbox().collect() if row not in initial_notifications
    )
    assert [(row.edition, row.recipient) for row in new_notifications] == [
        (2, "a@x.org"),
        (2, "b@x.org"),
    ]
    assert pipeline.outbox().count() == 6
    assert new_notifications[0].subject == "pay access logs report"
    assert new_notifications[0].report_name == "pay/pay_2024030100_2024030123.csv"
    reissued_rows = read_report_rows(new_notifications[0].link)
    assert [row["timestamp"] for row in reissued_rows] == [
        str(after_noon(offset)) for offset in (-HOUR, 0, HOUR)
    ]
    assert (
        read_listed_rows(pipeline.editions().filter("edition = 2").first().files)
        == reissued_rows
    )


def test_upload_recorded_late_is_included_in_current_run(spark, tmp_path):
    lines_df = make_lines_df(
        spark, [record(after_noon(offset), **LOGIN) for offset in (0, HOUR, HOUR)]
    )
    uploads = [
        (n, hourly_file_name(after_noon(n * HOUR)), after_noon(3 * HOUR))
        for n in (0, 1)
    ]
    targets_df = make_df(spark, "audit_targets", [("pay", *LOGIN.values(), "a@x.org")])
    pipeline = AuditRoutine(spark, str(tmp_path))
    for recorded_uploads, now in (
        (uploads[:1], make_morning_timestamp(2)),
        (uploads, datetime(2024, 3, 5, 4)),
    ):
        pipeline.catch_up(
            lines_df,
            make_df(spark, "log_uploads", recorded_uploads),
            targets_df,
            FRIDAY,
            FRIDAY,
            now,
        )

    assert collect_sorted_rows(pipeline.editions().drop("location", "files")) == [
        ("pay", FRIDAY, 1, make_morning_timestamp(2), 1, 1, False),
        ("pay", FRIDAY, 2, make_morning_timestamp(4), 3, 2, True),
    ]
    first_notification, second_notification = sorted(pipeline.outbox().collect())
    assert (
        first_notification.edition,
        second_notification.edition,
        len(read_report_rows(second_notification.link)),
    ) == (1, 2, 3)


def test_catalogue_keeps_latest_run_per_name_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_run(run_id: int, offset: int, host: str | None, out_name: str) -> dict:
        window = {"start_hour": "2024030100", "end_hour": "2024030123"}
        report_args = {"report": "by_host", "host": host, "out_name": out_name}
        return {
            "run_id": run_id,
            "submitted_at": after_noon(offset),
            **window,
            **report_args,
        }

    lines_df = make_lines_df(spark, [record(host="a.org"), record(host="b.org")])
    first_batch = [make_run(2, 0, "idle.org", "../x"), make_run(4, 0, "a.org", "../X")]
    second_batch = [
        make_run(1, 0, "a.org", "../x"),
        make_run(3, 1, "b.org", "../X"),
        make_run(5, 9, None, "../x"),
    ]
    catalogue = ReportCatalogue(spark, str(tmp_path / "out"))
    catalogue.publish(make_df(spark, "report_runs", first_batch), lines_df)
    with stopped_before(StoredTable, "rewrite"):
        catalogue.publish(make_df(spark, "report_runs", second_batch), lines_df)
    catalogue.publish(make_df(spark, "report_runs", second_batch), lines_df)

    uppercase_entry, lowercase_entry = sorted(catalogue.read().collect())
    assert [uppercase_entry[:5], lowercase_entry[:5]] == [
        ("../X", 3, "by_host", 1, 1),
        ("../x", 2, "by_host", 1, 0),
    ]
    assert [row["host"] for row in read_listed_rows(uppercase_entry.files)] == ["b.org"]
    assert read_listed_rows(lowercase_entry.files) == []
    assert list(tmp_path.iterdir()) == [tmp_path / "out"]


def test_redelivered_file_replaces_its_index_entries(spark, tmp_path):
    archive_records = [
        record(host="gone.org"),
        record(after_noon(HOUR), remote_ip=""),
        record(after_noon(-DAY), host=None),
    ]
    delivery_df = make_lines_df(
        spark, [record(), record(), record(after_noon(DAY), status="malformed")]
    )
    index = SearchIndex(spark, str(tmp_path))
    index.index_archive(
        make_df(spark, "access_records", [*archive_records, record(after_noon(DAY))])
    )
    index.index_delivery(delivery_df)
    index.index_delivery(delivery_df)
    assert collect_sorted_rows(index.read()) == [
        (
            "host",
            "www.example.org",
            3,
            [hourly_file_name(NOON), hourly_file_name(after_noon(HOUR))],
        ),
        (
            "remote_ip",
            "192.0.2.1",
            3,
            [hourly_file_name(after_noon(-DAY)), hourly_file_name(NOON)],
        ),
    ]
    search_args = "remote_ip", "192.0.2.1", HourWindow.whole_days(FRIDAY, SATURDAY)
    assert index.files_with(*search_args) == [hourly_file_name(NOON)]
    assert index.narrow(delivery_df, *search_args).count() == 2


# These secrets are dummy test values.
@pytest.mark.parametrize("secret", ["pepper", "é" * 50])
def test_tokens_are_hmac_digests_and_rerun_overwrites_export(spark, tmp_path, secret):
    def compute_token(text: str) -> str:
        return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()

    records = [
        record(email=" ÄNN@x.org", path=""),
        record(remote_ip=None, email=" ", params="a=b"),
    ]
    exports.export_pseudonymised(
        make_requests_df(spark, [record(after_noon(DAY))]), str(tmp_path), secret
    )
    exports.export_pseudonymised(
        make_requests_df(spark, records), str(tmp_path), secret
    )
    exported_df = exports.read_pseudonymised(spark, str(tmp_path))
    assert collect_sorted_rows(
        exported_df.select("file_day", "path", "address_token", "account_token")
    ) == [
        (
            "20240301",
            "",
            compute_token("address:192.0.2.1"),
            compute_token("account:änn@x.org"),
        ),
        ("20240301", "/", None, None),
    ]
    written_columns = spark.read.parquet(str(tmp_path / "pseudonymised")).columns
    assert not {"remote_ip", "email", "params"} & set(written_columns)
