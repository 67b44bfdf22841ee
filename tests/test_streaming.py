"""Tests for streaming queries with out-of-order data, restarts and replayed micro-batches."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logtally.catalog import QUERIES
from logtally.sources.log_files import hourly_requests, stream_lines
from logtally.sources.parsing import with_time
from logtally.sources.tables import read_table, stream_table
from logtally.streaming import alerts, tallies, trails, visits
from tests.builders import (
    LOGIN,
    NOON,
    after_noon,
    list_data_files,
    hourly_file_name,
    record,
    write_log_files,
)
from tests.compare import collect_sorted_rows

# Maps each query name to the function that starts its stream and to its source table.
STREAMS = {
    "stream_log_ingest": (trails.land_requests, "access_lines"),
    "stream_login_audit": (trails.audit_trail, "access_lines"),
    "stream_hourly_host_counts": (tallies.hourly_counts, "access_lines"),
    "stream_login_guessing_alerts": (alerts.login_guessing_alerts, "access_lines"),
    "stream_visit_sessions": (visits.live_visits, "access_lines"),
    "stream_account_last_seen": (tallies.last_seen, "access_records"),
    "stream_error_alerts": (alerts.error_alerts, "access_records"),
}


def remove_last_checkpoint_commit(stream_dir: Path) -> None:
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    [commits_dir] = stream_dir.rglob("checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.fixture(scope="module")
def final_tables(spark, hostile_dir, tmp_path_factory):
    """Return each stream's output future after three unordered adversarial batches in two runs."""

    def run_stream(name: str, work_dir: Path):
        start_stream, table_name = STREAMS[name]
        source_table = pq.read_table(f"{hostile_dir}/{table_name}.parquet")
        parse = hourly_requests if table_name == "access_lines" else with_time
        target_args = [read_table(spark, hostile_dir, "audit_targets")] * (
            start_stream is trails.audit_trail
        )
        input_dir = work_dir / f"{table_name}.parquet"
        input_dir.mkdir()
        for part_ids in ([0], [1, 2]):
            for part_id in part_ids:
                pq.write_table(
                    source_table[part_id::3], input_dir / f"{part_id}.parquet"
                )
            requests_df = parse(
                stream_table(spark, str(work_dir), table_name, files_per_batch=1)
            )
            result = (
                start_stream(requests_df, *target_args, str(work_dir / "live"))
                .result()
                .toArrow()
            )
            remove_last_checkpoint_commit(work_dir / "live")
        return result

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes a new hourly log file, runs a stream and returns its output."""
    logs_dir = tmp_path / "logs"

    def run_stream(start_stream, records: list[dict], **options):
        file_name = hourly_file_name(after_noon(3600 * len(list(logs_dir.glob("*")))))
        write_log_files(logs_dir, [row | {"file_name": file_name} for row in records])
        requests_df = hourly_requests(stream_lines(spark, str(logs_dir)))
        return start_stream(requests_df, str(tmp_path / "live"), **options).result()

    return run_stream


def test_late_request_merges_two_visits_across_midnight(deliver):
    before, midnight, after = (
        after_noon(12 * 3600 + offset) for offset in (-1800, 0, 1800)
    )
    assert deliver(visits.live_visits, [record(before), record(after)]).count() == 2
    merged_df = deliver(visits.live_visits, [record(midnight)])
    assert collect_sorted_rows(
        merged_df.select("started_at", "ended_at", "request_count")
    ) == [(before, after, 3)]


def test_alert_is_retracted_when_later_requests_invalidate_it(deliver):
    assert deliver(alerts.error_alerts, [record(status=500), record()] * 5).count() == 4
    assert deliver(alerts.error_alerts, [record(status=None)]).count() == 0


def test_late_login_failure_moves_alert_earlier(deliver):
    failed_logins = [
        record(after_noon(offset), method="POST", status=401, **LOGIN)
        for offset in range(6)
    ]
    assert deliver(
        alerts.login_guessing_alerts, failed_logins[1:]
    ).first().alert_at == after_noon(5)
    alerts_df = deliver(alerts.login_guessing_alerts, failed_logins[:1])
    assert collect_sorted_rows(alerts_df) == [("192.0.2.1", NOON, 6, after_noon(4))]


def test_single_account_batch_writes_one_row(deliver, tmp_path):
    deliver(
        tallies.last_seen, [record(email=f"user{n}@example.org") for n in range(500)]
    )
    files_before = list_data_files(tmp_path / "live" / "data")
    assert (
        deliver(tallies.last_seen, [record(email="user7@example.org")]).count() == 500
    )
    files_after = list_data_files(tmp_path / "live" / "data")
    assert (
        files_before < files_after
        and sum(
            pq.read_metadata(part_file).num_rows
            for part_file in files_after - files_before
        )
        == 1
    )


def test_single_visitor_batch_merges_only_that_visitors_visits(deliver, monkeypatch):
    deliver(visits.live_visits, [record(remote_ip=str(n)) for n in range(500)])
    span_counts = []
    original_merge_spans = visits.merge_spans

    def spy_merge_spans(spans_df, *args):
        span_counts.append(spans_df.count())
        return original_merge_spans(spans_df, *args)

    monkeypatch.setattr(visits, "merge_spans", spy_merge_spans)
    assert (
        deliver(visits.live_visits, [record(after_noon(60), remote_ip="7")]).count()
        == 500
    )
    assert span_counts == [2]


def test_running_stream_ingests_late_file_with_old_modification_time(spark, tmp_path):
    logs_dir = write_log_files(tmp_path / "logs", [record()])
    requests_df = hourly_requests(stream_lines(spark, logs_dir))
    stream = trails.land_requests(
        requests_df, str(tmp_path / "live"), every="100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        late_file = Path(
            write_log_files(tmp_path / "backup", [record(after_noon(-1))]),
            hourly_file_name(after_noon(-1)),
        )
        os.utime(late_file, (NOON.timestamp(), NOON.timestamp()))
        late_file.rename(Path(logs_dir, late_file.name))
        stream.query.processAllAvailable()
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert stream.read().count() == 2
