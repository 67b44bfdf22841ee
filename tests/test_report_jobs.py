"""Tests for the stored output of report jobs after a run, a rerun and a restart."""

import json
from datetime import date
from pathlib import Path

import pytest

from logtally.plans.reports import audits, exports, jobs, run_queue
from logtally.plans.upkeep.log_table import LogTable, open_logs
from logtally.schema import LOG_COLUMNS
from logtally.sinks.ledger import Ledger
from logtally.sources.log_files import read_lines
from tests.builders import (
    LOGIN,
    NOON,
    after_noon,
    list_data_files,
    make_df,
    make_lines_df,
    read_listed_rows,
    record,
    read_report_parts,
    read_report_rows,
    make_requests_df,
    write_log_files,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import stopped_before

SECONDS_PER_DAY = 86_400
WINDOW = "2024030100", "2024030123"


def column(location: str, column_name: str) -> list[str]:
    return [row[column_name] for row in read_report_rows(location)]


def test_daily_counts_are_sorted_by_date_and_count_descending(spark, tmp_path):
    records = [
        record(host=host) for host in ("c.org", "b.org", "a.org", "c.org", "localhost")
    ]
    records += [
        record(after_noon(SECONDS_PER_DAY)),
        record(remote_ip="10.6.20.97"),
        record(after_noon(2 * SECONDS_PER_DAY)),
    ]
    lines_df = make_lines_df(spark, records)
    report = jobs.report_daily_counts(
        lines_df, str(tmp_path), "a.csv", 2, date(2024, 3, 3)
    )
    assert read_report_parts(report.location) == [
        [
            ["date", "host", "request_count"],
            ["2024-03-02", "www.example.org", "1"],
            ["2024-03-01", "c.org", "2"],
            ["2024-03-01", "a.org", "1"],
            ["2024-03-01", "b.org", "1"],
        ]
    ]


def test_hourly_counts_sort_numerically_and_include_malformed_lines_when_lenient(
    spark, tmp_path
):
    lines_df = make_lines_df(
        spark,
        [
            record(),
            record(status="x"),
            record(after_noon(-3 * 3600)),
            record(after_noon(3600)),
        ],
    )
    for lenient, expected_counts in ((False, ["1", "1"]), (True, ["1", "2"])):
        report = jobs.report_hourly_counts(
            lines_df, str(tmp_path), "a", 9, after_noon(3700), lenient=lenient
        )
        assert column(report.location, "hour") == ["9", "12"]
        assert column(report.location, "count") == expected_counts


def test_ip_report_sorts_unparseable_timestamps_first(spark, tmp_path):
    records = [
        record(after_noon(9)),
        record(timestamp="junk"),
        record(),
        record(remote_ip="192.0.2.11"),
    ]
    lines_df = make_lines_df(spark, records)
    report = jobs.report_requests_by_ip(
        lines_df, str(tmp_path), "a.csv", *WINDOW, "192.0.2.1"
    )
    assert column(report.location, "timestamp") == ["", str(NOON), str(after_noon(9))]


def test_audit_includes_noise_traffic_and_overwrites_only_its_window(spark, tmp_path):
    initial_records = [
        record(remote_ip="10.6.20.97", **LOGIN),
        record(after_noon(SECONDS_PER_DAY), **LOGIN),
        record(),
    ]
    lines_df = make_lines_df(spark, initial_records)
    next_day_report = jobs.report_login_audit(
        lines_df, str(tmp_path), "2024030200", "2024030223"
    )
    next_day_files = list_data_files(next_day_report.location)
    jobs.report_login_audit(lines_df, str(tmp_path), *WINDOW)

    lines_df = make_lines_df(
        spark, [*initial_records, record(after_noon(-5), remote_ip=None, **LOGIN)]
    )
    report = jobs.report_login_audit(lines_df, str(tmp_path), *WINDOW)
    assert Path(report.location).name == "finance_logins_2024030100_2024030123.csv"
    assert column(report.location, "remote_ip") == ["", "10.6.20.97"]
    assert list_data_files(next_day_report.location) == next_day_files


def test_daily_audits_backfill_and_rewrite_partial_output_after_interruption(
    spark, tmp_path
):
    records = [
        record(after_noon(day * SECONDS_PER_DAY + offset), **LOGIN)
        for day in (0, 2)
        for offset in (9, 0)
    ]
    lines_df = read_lines(spark, write_log_files(tmp_path / "logs", records))

    def run_audits(last_day: int) -> list:
        date_range = date(2024, 3, 1), date(2024, 3, last_day)
        return sorted(
            audits.run_daily_audits(
                lines_df, str(tmp_path / "out"), *date_range
            ).collect()
        )

    [first_report] = run_audits(1)
    committed_files = list_data_files(tmp_path / "out")
    with stopped_before(Ledger, "record"):
        run_audits(3)
    for part_file in list_data_files(tmp_path / "out") - committed_files:
        part_file.write_text("timest")

    daily_reports = run_audits(3)
    assert daily_reports[0] == first_report and committed_files <= list_data_files(
        tmp_path / "out"
    )
    assert [report.row_count for report in daily_reports] == [2, 0, 2]
    assert read_report_parts(daily_reports[1].location) == [[list(LOG_COLUMNS)]]
    assert column(daily_reports[2].location, "timestamp") == [
        str(after_noon(2 * SECONDS_PER_DAY)),
        str(after_noon(2 * SECONDS_PER_DAY + 9)),
    ]


def test_every_target_gets_report_and_normalised_recipients(spark, tmp_path):
    target_rows = [
        ("busy", *LOGIN.values(), " a@x.org,,a@x.org,b@x.org"),
        ("idle", "a.org", None, None),
    ]
    targets_df = make_df(spark, "audit_targets", target_rows)
    lines_df = make_lines_df(
        spark, [record(after_noon(9), **LOGIN), record(**LOGIN), record(host="a.org")]
    )
    audits.audit_all_targets(lines_df, targets_df, str(tmp_path))
    busy_entry, idle_entry = read_report_rows(
        audits.audit_all_targets(lines_df, targets_df, str(tmp_path)).location
    )
    assert (busy_entry["recipients"], idle_entry["recipients"]) == (
        "a@x.org,b@x.org",
        "",
    )
    assert busy_entry["subject"] == "busy access logs report"
    assert read_listed_rows(json.loads(busy_entry["files"])) == read_report_rows(
        busy_entry["location"]
    )
    assert column(busy_entry["location"], "timestamp") == [
        str(NOON),
        str(after_noon(9)),
    ]
    assert read_report_parts(idle_entry["location"]) == [[list(LOG_COLUMNS)]]


def test_raw_files_and_ingested_table_produce_same_reports_on_viewfs(
    spark, tmp_path, configure
):
    configure({"fs.viewfs.mounttable.store.link./data": tmp_path.as_uri()})
    base_uri = "viewfs://store/data"
    records = [
        record(after_noon(offset), **LOGIN) for offset in (0, 9, SECONDS_PER_DAY)
    ] + [record(status="x")]
    write_log_files(tmp_path / "logs", records)
    raw_logs = open_logs(spark, [f"{base_uri}/logs"])
    LogTable(spark, f"{base_uri}/table").load_new_files(raw_logs)
    LogTable(spark, f"{base_uri}/table").merge_delivery(raw_logs)
    ingested_logs = open_logs(spark, [f"{base_uri}/table"])
    # Deliberately corrupt the next day's partition so the job fails unless it is pruned.
    for part_file in list_data_files(
        tmp_path / "table" / "data" / "log_date=2024-03-02"
    ):
        part_file.write_text("not Parquet")

    def run_reports(logs) -> list:
        reports = [
            jobs.report_daily_counts(logs, f"{base_uri}/out", "d", 1, date(2024, 3, 2)),
            jobs.report_hourly_counts(
                logs, f"{base_uri}/out", "h", 2, after_noon(3600)
            ),
            jobs.report_requests_by_ip(
                logs, f"{base_uri}/out", "i", *WINDOW, "192.0.2.1"
            ),
            jobs.report_requests_by_host(
                logs, f"{base_uri}/out", "o", *WINDOW, LOGIN["host"]
            ),
            jobs.report_login_audit(logs, f"{base_uri}/out", *WINDOW),
        ]
        assert [report.row_count for report in reports] == [1, 1, 2, 2, 2]
        return [collect_sorted_rows(report.read()) for report in reports]

    assert run_reports(ingested_logs) == run_reports(raw_logs)
    with pytest.raises(ValueError, match="needs the log files"):
        jobs.report_hourly_counts(
            ingested_logs, f"{base_uri}/out", "h", 2, lenient=True
        )


@pytest.mark.parametrize(("pages", "kept"), [(3, 3), (20, 30)])
def test_audit_prefilter_applies_only_with_few_target_paths(spark, pages, kept):
    lines_df = make_lines_df(spark, [record(path=f"/{n}/login") for n in range(30)])
    targets_df = make_df(
        spark, "audit_targets", [(str(n), "a.b", f"/{n}/login") for n in range(pages)]
    )
    assert audits.prefilter_audit_lines(lines_df, targets_df).count() == kept


def test_queued_runs_match_standalone_job_output(spark, tmp_path):
    records = [
        record(after_noon(n * 2000), host=f"{n % 3}.org") for n in range(-30, 30)
    ]
    lines_df = make_lines_df(spark, [*records, record(after_noon(1), **LOGIN)])
    standalone_dir = str(tmp_path / "alone")
    expected_reports = {
        "daily_counts": jobs.report_daily_counts(
            lines_df, standalone_dir, "d", 1, now=after_noon(SECONDS_PER_DAY / 2)
        ),
        "hourly_counts": jobs.report_hourly_counts(
            lines_df, standalone_dir, "h", 20, after_noon(SECONDS_PER_DAY / 2)
        ),
        "by_ip": jobs.report_requests_by_ip(
            lines_df, standalone_dir, "i", *WINDOW, "192.0.2.1"
        ),
        "by_host": jobs.report_requests_by_host(
            lines_df, standalone_dir, "o", *WINDOW, "idle.org"
        ),
        "login_audit": jobs.report_login_audit(lines_df, standalone_dir, *WINDOW),
    }
    report_args = *WINDOW, None, "1", "20", "192.0.2.1", "idle.org", "../same.csv"
    runs = [
        (n, after_noon(SECONDS_PER_DAY / 2), report_type, *report_args)
        for n, report_type in enumerate([*expected_reports, "by_ip", "?"])
    ]

    def process_queue(queue: list[tuple]) -> list:
        queue = make_df(spark, "report_runs", queue)
        return sorted(
            run_queue.process_pending_runs(
                queue, lines_df, str(tmp_path / "queue")
            ).collect()
        )

    process_queue(runs[:1])
    committed_files = list_data_files(tmp_path / "queue")
    with stopped_before(Ledger, "record"):
        process_queue(runs)
    *completed_runs, rejected_run = process_queue(runs)

    assert (rejected_run.state, rejected_run.problem) == ("rejected", "unknown_report")
    assert committed_files <= list_data_files(tmp_path / "queue")
    assert len({run.location for run in completed_runs}) == len(runs) - 1
    for run, (_, _, report_type, *_) in zip(completed_runs, runs):
        assert read_report_parts(run.location) == read_report_parts(
            expected_reports[report_type].location
        )


def test_host_reports_prevent_path_collisions_and_traversal(spark, tmp_path):
    hosts = [
        "a.org",
        "A.org",
        "a.org ",
        "../../up",
        "..",
        "é.org",
        "é.org",
        "x" * 300 + ".",
    ]
    out_dir = tmp_path / "deep" / "out"
    exports.write_host_reports(
        make_requests_df(spark, [record(host="gone.org")]), str(out_dir)
    )
    exports.write_host_reports(
        make_requests_df(spark, [record(host=host) for host in hosts]), str(out_dir)
    )
    reports = exports.describe_host_reports(spark, str(out_dir)).collect()
    assert {report.host: column(report.location, "host") for report in reports} == {
        host: [host] for host in hosts
    }
    assert {part_file.parents[1] for part_file in tmp_path.rglob("*.csv")} == {
        out_dir / "hosts"
    }


def test_export_round_trips_arbitrary_strings(spark, tmp_path):
    values = ['a,"b"', "\\", '\\"', "a\nb", "a\r\nb", "a\r", " é ", "#", "x" * 100_000]
    requests_df = make_requests_df(
        spark, [record(params=value, email=value) for value in values]
    )
    exports.export_by_day(
        make_requests_df(spark, [record(after_noon(SECONDS_PER_DAY))]), str(tmp_path)
    )
    exports.export_by_day(requests_df, str(tmp_path))
    exported_df = exports.read_export(spark, str(tmp_path))
    assert collect_sorted_rows(exported_df.select("file_day").distinct()) == [
        ("20240301",)
    ]
    assert_same_rows(exported_df.drop("file_day"), requests_df.select(*LOG_COLUMNS))
