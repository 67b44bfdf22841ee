"""Test the maintenance jobs across incremental runs, reruns and interruptions."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from logtally.plans.quality.deliveries import quarantine_malformed_lines
from logtally.plans.upkeep.daily_counts import DailyCountTable
from logtally.plans.upkeep.log_table import LogTable
from logtally.plans.upkeep.retention import Archive
from logtally.sinks.ledger import Ledger
from logtally.sinks.stored_table import StoredTable
from logtally.sources.hours import HourWindow
from logtally.sources.log_files import read_lines
from logtally.storage import Storage
from tests.builders import (
    NOON,
    after_noon,
    list_data_files,
    hourly_file_name,
    make_df,
    make_lines_df,
    record,
    write_log_files,
)
from tests.compare import collect_sorted_rows
from tests.faults import stopped_before

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def collect_paths(requests_df) -> list[str]:
    return [path for (path,) in collect_sorted_rows(requests_df.select("path"))]


def test_ingest_loads_only_new_files_without_duplicating_rows(spark, tmp_path):
    log_paths = [
        write_log_files(
            tmp_path / "logs", [record(path="/a")] * 2 + [record(file_name="x")]
        )
    ]
    table = LogTable(spark, str(tmp_path / "table"))
    assert table.load_new_files(read_lines(spark, log_paths)) == [
        hourly_file_name(NOON)
    ]

    write_log_files(
        tmp_path / "logs",
        [
            record(after_noon(SECONDS_PER_HOUR), path="/b"),
            record(after_noon(SECONDS_PER_DAY), path="/c"),
        ],
    )
    with stopped_before(Ledger, "record"):
        table.load_new_files(read_lines(spark, log_paths), files_per_step=1)
    assert table.load_new_files(read_lines(spark, log_paths)) == [
        hourly_file_name(after_noon(SECONDS_PER_HOUR)),
        hourly_file_name(after_noon(SECONDS_PER_DAY)),
    ]
    assert table.load_new_files(read_lines(spark, log_paths)) == []
    assert collect_paths(table.read()) == ["/a", "/a", "/b", "/c"]
    assert collect_paths(
        table.read(
            HourWindow(after_noon(SECONDS_PER_HOUR), after_noon(2 * SECONDS_PER_HOUR))
        )
    ) == ["/b"]


def test_redelivered_file_replaces_existing_rows_even_when_empty(spark, tmp_path):
    table = LogTable(spark, str(tmp_path))
    archived_records = [
        record(after_noon(hours * SECONDS_PER_HOUR), path=f"/old{hours}")
        for hours in (-24, 0, 1, 24)
    ]
    table.import_archive(make_df(spark, "access_records", archived_records))
    unaffected_files = list_data_files(tmp_path / "data" / "log_date=2024-02-29")

    redelivered_records = [
        record(path="/new"),
        record(after_noon(SECONDS_PER_DAY), line_text=""),
        record(after_noon(2 * SECONDS_PER_DAY), path="/add"),
    ]
    with stopped_before(StoredTable, "append"):
        table.merge_delivery(make_lines_df(spark, redelivered_records))
    for _ in range(2):
        table.merge_delivery(make_lines_df(spark, redelivered_records))
        assert collect_paths(table.read()) == ["/add", "/new", "/old-24", "/old1"]
    assert unaffected_files and unaffected_files <= list_data_files(tmp_path)


@pytest.mark.parametrize("marker", ["staged", "done"])
def test_daily_counts_apply_each_file_exactly_once_despite_interruption(
    spark, tmp_path, marker
):
    first_file = hourly_file_name(NOON)
    late_file = hourly_file_name(after_noon(2 * SECONDS_PER_DAY))
    lines_df = make_lines_df(
        spark,
        [
            record(),
            record(),
            record(file_name=late_file),
            record(after_noon(SECONDS_PER_HOUR)),
        ],
    )
    uploads = [
        (1, first_file, after_noon(SECONDS_PER_HOUR)),
        (2, first_file, after_noon(2 * SECONDS_PER_DAY)),
        (3, late_file, after_noon(3 * SECONDS_PER_DAY)),
    ]
    uploads = make_df(spark, "log_uploads", uploads)
    table = DailyCountTable(spark, str(tmp_path))

    assert table.apply_uploads(
        uploads, lines_df, until=after_noon(SECONDS_PER_HOUR)
    ) == [first_file]
    with stopped_before(
        Storage, "write_marker", lambda _, path, *args: path.endswith(marker)
    ):
        table.apply_uploads(uploads, lines_df)
    assert table.apply_uploads(uploads, lines_df) == (
        [late_file] if marker == "staged" else []
    )
    assert table.apply_uploads(uploads, lines_df) == []
    assert collect_sorted_rows(table.read()) == [
        (NOON.date(), "www.example.org", 3, 2, after_noon(3 * SECONDS_PER_DAY))
    ]


def test_retention_purges_expired_data_from_all_files_and_is_idempotent(
    spark, tmp_path
):
    # The email addresses are synthetic.
    records = [
        record(
            after_noon(day * SECONDS_PER_DAY), email=f"{day}@example.org", params="q"
        )
        for day in range(3)
    ]
    archive = Archive(spark, str(tmp_path))
    archive.store(make_df(spark, "access_records", records))
    latest_partition_files = list_data_files(tmp_path / "data" / "file_day=20240303")

    archive.age(date(2024, 3, 2), date(2024, 3, 3))
    files = list_data_files(tmp_path)
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert sorted(
        (row["remote_ip"], row["email"], row["params"]) for row in stored_rows
    ) == [
        ("192.0.2.0", None, None),
        ("192.0.2.1", "2@example.org", "q"),
    ]
    assert latest_partition_files and latest_partition_files <= files

    archive.age(date(2024, 3, 2), date(2024, 3, 3))
    assert list_data_files(tmp_path) == files


def test_quarantine_is_idempotent_and_clears_lines_from_repaired_files(spark, tmp_path):
    def quarantine_and_collect_reasons(records: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            quarantine_malformed_lines(
                make_lines_df(spark, records), str(tmp_path)
            ).select("reason")
        )

    # The malformed records are synthetic.
    malformed_records = [
        record(status="x"),
        record(after_noon(SECONDS_PER_HOUR), line_text="junk"),
        record(line_text=" "),
    ]
    assert (
        quarantine_and_collect_reasons(malformed_records)
        == quarantine_and_collect_reasons(malformed_records)
        == [("field_count",), ("status",)]
    )
    assert quarantine_and_collect_reasons([record()]) == [("field_count",)]
