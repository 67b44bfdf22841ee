"""End-to-end tests for the CLI commands, from argument parsing to stored output."""

import pytest

from logtally import cli
from logtally.catalog import QUERIES
from logtally.settings import SECRET_ENV_VAR
from tests.builders import (
    LOGIN,
    NOON,
    after_noon,
    hourly_file_name,
    record,
    read_report_rows,
    write_data_dir,
    write_log_files,
)

WINDOW_ARGS = "--start 2024030100 --end 2024030123"
DATE_RANGE_ARGS = "--first-day 2024-03-01 --last-day 2024-03-01"
REPORT_ARGS = "--logs {logs} --out {out} --filename a.csv"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that fills in ``{logs}``, ``{data}`` and ``{out}`` and returns stdout."""
    records = [
        record(),
        record(after_noon(1), remote_ip="10.6.20.97", **LOGIN),
        record(status="x"),
    ]
    directories = {
        "logs": write_log_files(tmp_path / "logs", records),
        "out": tmp_path / "out",
        "data": write_data_dir(
            tmp_path,
            access_records=[record(), record(after_noon(3600))],
            log_uploads=[(1, hourly_file_name(NOON), after_noon(4000))],
            audit_targets=[("finance", *LOGIN.values(), "a@x.org")],
            report_runs=[(1, NOON, "login_audit", "2024030100", "2024030123")],
        ),
    }

    def run_command(command: str) -> str:
        cli.main(command.format(**directories).split())
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "column", "value"),
    [
        (
            f"daily-counts {REPORT_ARGS} --days-ago 1 --start-date 2024-03-02",
            "request_count",
            "1",
        ),
        (
            f"hourly-counts {REPORT_ARGS} --hours 1 --now 2024-03-01T13:05 --lenient",
            "count",
            "2",
        ),
        (
            f"by-ip {REPORT_ARGS} {WINDOW_ARGS} --ip 192.0.2.1 --preview",
            "timestamp",
            str(NOON),
        ),
        (
            f"by-ip {REPORT_ARGS} {WINDOW_ARGS} --ip 10.6.20.97 --noise-addresses",
            "timestamp",
            str(after_noon(1)),
        ),
        (
            f"by-host {REPORT_ARGS} {WINDOW_ARGS} --host www.example.org",
            "remote_ip",
            "192.0.2.1",
        ),
        (
            "login-audit --logs {logs} --out {out} " + WINDOW_ARGS,
            "remote_ip",
            "10.6.20.97",
        ),
    ],
)
def test_report_command_prints_output_location(run, command, column, value):
    location = run(command).split()[-1]
    assert [row[column] for row in read_report_rows(location)] == [value]


@pytest.mark.parametrize(
    "command",
    [
        f"daily-audits {DATE_RANGE_ARGS}",
        f"all-hosts {WINDOW_ARGS}",
        "all-audits --data {data} " + WINDOW_ARGS,
        "serve-runs --data {data}",
        "publish --data {data}",
        "morning-audits --data {data} " + DATE_RANGE_ARGS,
    ],
)
def test_batch_report_commands_write_partitioned_output(run, tmp_path, command):
    run(command + " --logs {logs} --out {out}")
    [part_file] = (tmp_path / "out").rglob("report=*/part-*.csv")
    assert len(read_report_rows(part_file.parent)) == 1


@pytest.mark.parametrize(
    ("command", "row_count"),
    [
        ("ingest", 2),
        (f"reload {WINDOW_ARGS}", 2),
        (f"keep-malformed {WINDOW_ARGS}", 1),
        ("update-counts --data {data}", 1),
        ("watch hourly-counts", 1),
    ],
)
def test_table_commands_write_expected_row_counts(
    spark, run, tmp_path, command, row_count
):
    run(command + " --logs {logs} --table {out}")
    assert spark.read.parquet(str(tmp_path / "out" / "data")).count() == row_count


def test_serve_runs_stores_status_of_every_run(run, tmp_path):
    write_data_dir(
        tmp_path, report_runs=[(run_id, NOON, "by_ip") for run_id in range(45)]
    )
    statuses = read_report_rows(
        run("serve-runs --data {data} --logs {logs} --out {out}").split()[-1]
    )
    assert [(row["run_id"], row["problem"]) for row in statuses] == [
        (str(run_id), "missing_argument") for run_id in range(45)
    ]


def test_audits_for_different_windows_do_not_overwrite_each_other(run):
    command = "all-audits --data {data} --logs {logs} --out {out} "
    listing_paths = [
        run(command + window_args).split()[-1]
        for window_args in (WINDOW_ARGS, WINDOW_ARGS.replace("0301", "0302"))
    ]
    assert [
        len(read_report_rows(read_report_rows(path)[0]["location"]))
        for path in listing_paths
    ] == [1, 0]


def test_find_prints_matching_file_from_index(run):
    run("index --logs {logs} --table {out} " + WINDOW_ARGS)
    assert (
        run("find remote_ip 10.6.20.97 --table {out} " + WINDOW_ARGS)
        == hourly_file_name(NOON) + "\n"
    )


def test_pseudonymise_requires_secret(run, tmp_path, monkeypatch):
    command = "pseudonymise --logs {logs} --out {out} " + WINDOW_ARGS
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match="1"):
        run(command)
    # Dummy secret for this test.
    monkeypatch.setenv(SECRET_ENV_VAR, "pepper")
    run(command)
    assert (tmp_path / "out" / "pseudonymised" / "file_day=20240301").is_dir()


def test_age_command_masks_archived_ip_addresses(spark, run, tmp_path):
    run("archive --logs {logs} --table {out} " + DATE_RANGE_ARGS)
    run("age --table {out} --delete-before 2024-03-01 --mask-before 2024-03-02")
    archived_rows = spark.read.parquet(str(tmp_path / "out" / "data")).collect()
    assert sorted(row.remote_ip for row in archived_rows) == ["10.6.20.0", "192.0.2.0"]


def test_catalog_query_accepts_only_declared_arguments(spark, run, tmp_path, capsys):
    window = "start_hour=2024030113 end_hour=2024030123"
    run(f"query hour_window_scan {window}" + " --data {data} --save {out}")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
    with pytest.raises(SystemExit, match="1"):
        run("query hour_window_scan hours=3 --data {data}")
    assert "no argument 'hours'" in capsys.readouterr().err


def test_reads_options_from_file(run, tmp_path):
    (tmp_path / "site").write_text(
        "--login-host=www.example.org\n--login-path=/\n--audit-name=w\n"
    )
    stdout = run("login-audit --logs {logs} --out {out} @{data}/site " + WINDOW_ARGS)
    assert stdout == f"1 rows in {tmp_path}/out/w/w_2024030100_2024030123.csv\n"


def test_rejects_invalid_hour_before_writing_output(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("login-audit --logs {logs} --out {out} --start 2024030124 --end 2024030200")
    assert "invalid hour value: '2024030124'" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_lists_every_query_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions.keys() == QUERIES.keys()
