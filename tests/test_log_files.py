"""Tests for hour windows and for reading and restoring hourly log files."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from logtally.catalog import QUERIES
from logtally.schema import FILE_SUFFIX, REQUEST_FIELDS
from logtally.sinks.log_files import restore_log_files
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import read_access_log, read_partitioned_lines
from logtally.sources.parsing import WIDE_NUMERIC_TYPES
from tests.builders import (
    NOON,
    after_noon,
    to_csv_line,
    list_data_files,
    hourly_file_name,
    make_lines_df,
    record,
    write_log_files,
)
from tests.compare import collect_sorted_rows


def window_bounds(window: HourWindow) -> tuple[str, str, int]:
    return window.start_hour, window.end_hour, window.hour_count


@pytest.mark.parametrize(
    ("start", "end", "hours"),
    [
        ("2024020100", "2024020100", 1),
        ("2024020122", "2024020201", 4),
        ("2024022823", "2024030100", 26),
        ("2024123123", "2025010100", 2),
        ("2024031000", "2024031023", 24),
        ("2024020105", "2024020100", 0),
    ],
)
def test_window_bounds_are_inclusive(start, end, hours):
    assert window_bounds(HourWindow.between(start, end)) == (start, end, hours)


@pytest.mark.parametrize(
    "bound",
    [
        "2024020124",
        "2023022900",
        "2024130100",
        "202402010",
        "2024020100\n",
        "٢٠٢٤٠٢٠١٠٠",
    ],
)
def test_window_rejects_invalid_hour_bound(bound):
    with pytest.raises(ValueError, match="hour"):
        HourWindow.between("2024020100", bound)


def test_relative_windows_end_with_the_last_full_hour():
    now = datetime(2024, 3, 10, 18, 20)
    assert window_bounds(HourWindow.last_hours(312, now)) == (
        "2024022618",
        "2024031017",
        312,
    )
    assert window_bounds(HourWindow.last_days(1, now=now)) == (
        "2024030918",
        "2024031017",
        24,
    )
    before_march = HourWindow.last_days(2, date(2024, 3, 1), now)
    assert window_bounds(before_march) == ("2024022800", "2024022923", 48)
    with pytest.raises(ValueError, match="at least one hour"):
        HourWindow.last_hours(0, now)


def test_window_filters_by_file_hour_not_request_timestamp(spark, tmp_path):
    records = [
        record(path="/on-time"),
        record(
            after_noon(-86_400),
            file_name=hourly_file_name(after_noon(7200)),
            path="/late",
        ),
        record(file_name=hourly_file_name(after_noon(-1)), path="/before"),
        record(file_name=hourly_file_name(NOON) + ".tmp", path="/unfinished"),
        record(file_name="2024030124" + FILE_SUFFIX, path="/stray"),
        record(line_text="  "),
    ]
    log_dir = write_log_files(tmp_path, records)
    requests_df = read_access_log(spark, log_dir, "2024030112", "2024030223")
    assert collect_sorted_rows(requests_df.select("path")) == [
        ("/late",),
        ("/on-time",),
    ]


@pytest.mark.parametrize("end_hour", ["2024030223", "2100010100"])
def test_files_outside_the_window_are_never_opened(spark, tmp_path, end_hour):
    invalid_file_name = "2024030124" + FILE_SUFFIX
    log_dir = write_log_files(
        tmp_path,
        [record(), record(after_noon(-1)), record(file_name=invalid_file_name)],
    )
    requests_df = read_access_log(spark, log_dir, "2024030112", end_hour)
    # Spark has already listed the directory, so reading either deleted file would fail the job.
    (tmp_path / hourly_file_name(after_noon(-1))).unlink()
    (tmp_path / invalid_file_name).unlink()
    assert requests_df.count() == 1


def test_window_without_files_returns_empty_dataframe(spark, tmp_path):
    requests_df = read_access_log(spark, str(tmp_path), "2024030100", "2024030123")
    assert dict(requests_df.dtypes) == REQUEST_FIELDS
    assert requests_df.count() == 0


def test_missing_directory_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_access_log(spark, str(tmp_path / "typo"), "2024030100", "2024030123")


def test_reads_multiple_directories_with_wide_numeric_types(spark, tmp_path):
    log_dirs = [
        write_log_files(tmp_path / name, [record(request_time="0.5")]) for name in "ab"
    ]
    requests_df = read_access_log(
        spark, log_dirs, "2024030112", "2024030112", WIDE_NUMERIC_TYPES
    )
    assert collect_sorted_rows(requests_df.select("request_time")) == [(0.5,), (0.5,)]


def test_restore_splits_large_file_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    records = [record(path=f"/{number}") for number in range(400)] + [
        record(after_noon(3600))
    ]
    lines_df = make_lines_df(spark, records)
    output_dir = tmp_path / "logs"
    restore_log_files(lines_df, str(output_dir))
    assert len(list_data_files(output_dir / f"file_name={hourly_file_name(NOON)}")) > 2
    assert collect_sorted_rows(
        read_partitioned_lines(spark, str(output_dir))
    ) == collect_sorted_rows(lines_df.drop("line_id"))


def test_restore_writes_only_hourly_files_in_window(spark, tmp_path):
    records = [record(after_noon(3600 * hour)) for hour in range(-2, 3)]
    records += [record(file_name=name) for name in ("../../up", "/", "..", "")]
    restore_log_files(
        make_lines_df(spark, records), str(tmp_path / "a" / "b"), HourWindow(NOON, NOON)
    )
    [part_file] = list_data_files(tmp_path)
    assert (
        part_file.parent == tmp_path / "a" / "b" / f"file_name={hourly_file_name(NOON)}"
    )
    assert part_file.read_text() == to_csv_line(record()) + "\n"


@pytest.mark.parametrize(
    "name", ["access_log_read", "requests_by_ip", "requests_by_host", "login_audit"]
)
def test_bounds_are_validated_before_spark_session_is_used(name):
    with pytest.raises(ValueError, match="not a real hour"):
        QUERIES[name](None, "/data", end_hour="2024023000")
