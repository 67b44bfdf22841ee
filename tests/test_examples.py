"""Edge-case tests for each analysis, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from logtally.plans.content import navigation, paths
from logtally.plans.health import availability, responses
from logtally.plans.quality import arrivals, exclusions
from logtally.plans.reports import audits
from logtally.plans.security import accounts, addresses, logins
from logtally.plans.traffic import audience, rhythm, volume
from logtally.settings import Noise
from tests.builders import (
    LOGIN,
    NOON,
    after_noon,
    hourly_file_name,
    make_df,
    make_lines_df,
    record,
    make_requests_df,
    make_traffic_df,
)
from tests.compare import collect_sorted_rows

HOST = record()["host"]
ADDRESS = record()["remote_ip"]
HOUR = 3600
DAY = 24 * HOUR


def test_back_to_back_requests_are_not_concurrent(spark):
    durations = [(1, 1000), (2, 1000), (2, 300), (2 * HOUR, (2 * HOUR + 1) * 1000)]
    requests_df = make_requests_df(
        spark, [record(after_noon(end), request_time=ms) for end, ms in durations]
    )
    assert collect_sorted_rows(availability.compute_peak_concurrency(requests_df)) == [
        (HOST, 4, 3, after_noon(1.7))
    ]


def test_outage_ends_at_first_timestamp_where_all_probes_pass(spark):
    probes = [
        (0, 200),
        (60, 503),
        (DAY, 200),
        (DAY, 500),
        (DAY + 60, 404),
        (2 * DAY, 500),
    ]
    records = [
        record(after_noon(s), status=status, user_agent="monitor-bot/1.0")
        for s, status in probes
    ]
    assert collect_sorted_rows(
        availability.detect_outages(make_requests_df(spark, records))
    ) == [
        (HOST, after_noon(60), after_noon(DAY), after_noon(DAY + 60), 2),
        (HOST, after_noon(2 * DAY), after_noon(2 * DAY), None, 1),
    ]


def test_percentiles_are_not_interpolated(spark):
    records = [record(request_time=ms) for ms in (*range(0, 20_000, 1000), -1, None)]
    [(_, _, *metrics)] = collect_sorted_rows(
        responses.compute_daily_percentiles(make_traffic_df(spark, records))
    )
    assert metrics == [20, 9500.0, 9000, 18_000, 19_000, 19_000]


def test_peak_rate_window_covers_current_and_preceding_59_seconds(spark):
    requests_df = make_requests_df(
        spark, [record(after_noon(second)) for second in (-30, -30, 29, 30, 30)]
    )
    assert collect_sorted_rows(addresses.compute_peak_rates(requests_df, limit=2)) == [
        (ADDRESS, 5, 3, after_noon(29), 3)
    ]


def test_failure_streak_includes_failures_in_same_second_as_success(spark):
    attempts = [(0, 401), (600, 302), (600, 403), (601, 401), (700, 401), (1301, 302)]
    records = [
        record(after_noon(s), method="POST", status=status, **LOGIN)
        for s, status in attempts
    ]
    targets_df = make_df(
        spark, "audit_targets", [(name, *LOGIN.values()) for name in "ab"]
    )
    streaks_df = logins.find_failure_streaks(
        make_requests_df(spark, records), targets_df, min_failures=2
    )
    assert collect_sorted_rows(streaks_df.drop("host", "remote_ip")) == [
        (NOON, after_noon(600), 2, after_noon(600)),
        (after_noon(601), after_noon(700), 2, None),
    ]


def test_login_is_attributed_to_account_from_same_client_within_ten_minutes(spark):
    records = [
        record(after_noon(-1), **LOGIN),
        record(**LOGIN),
        record(after_noon(700), email=" Cy", **LOGIN),
    ]
    records += [
        record(after_noon(600), host=LOGIN["host"], email=email)
        for email in ("bo", "ann")
    ]
    records += [
        record(
            after_noon(1),
            host=LOGIN["host"],
            email="other device",
            user_agent="Mozilla/6.0",
        )
    ]
    records += [record(after_noon(1), email="other host")]
    attributed_df = logins.attribute_logins(make_requests_df(spark, records))
    assert [row[-2:] for row in collect_sorted_rows(attributed_df)] == [
        (None, "none"),
        ("ann", "later"),
        ("cy", "own"),
    ]


def test_new_addresses_are_reported_only_for_existing_accounts(spark):
    activity = [
        ("ann", -9, "home"),
        ("ann", 0, "cafe"),
        ("ann", 0, "home"),
        ("ann", 5, "train"),
    ]
    activity += [("newcomer", 0, "cafe"), ("newcomer", 5, "train")]
    records = [
        record(after_noon(s), email=email, remote_ip=ip) for email, s, ip in activity
    ]
    assert collect_sorted_rows(
        accounts.find_new_addresses(make_requests_df(spark, records), since=NOON)
    ) == [
        ("ann", "cafe", NOON, 1, after_noon(-9), "home"),
        ("ann", "train", after_noon(5), 1, NOON, "cafe"),
    ]


def test_gateway_address_does_not_link_accounts(spark):
    accounts_by_ip = {"gateway": "abcd", "laptop": "ab", "tablet": "bc"}
    records = [
        record(remote_ip=ip, email=email)
        for ip in accounts_by_ip
        for email in accounts_by_ip[ip]
    ]
    groups_df = accounts.group_connected_accounts(
        make_df(spark, "access_records", records), max_accounts=3
    )
    assert collect_sorted_rows(groups_df) == [
        *((email, "a", 3, 2) for email in "abc"),
        ("d", "d", 1, 0),
    ]


def test_visits_and_transitions_span_gap_of_exactly_thirty_minutes(spark):
    views = [
        (0, "/b"),
        (0, "/a"),
        (0, "/a"),
        (5, "/style.css"),
        (1800, "/c"),
        (3601, "/d"),
    ]
    traffic_df = make_traffic_df(
        spark, [record(after_noon(second), path=path) for second, path in views]
    )
    visits_df = navigation.sessionize_visits(traffic_df).select(
        "entry_path", "exit_path", "request_count"
    )
    assert collect_sorted_rows(visits_df) == [("/a", "/c", 5), ("/d", "/d", 1)]
    transitions = collect_sorted_rows(navigation.compute_page_transitions(traffic_df))
    assert transitions == [(HOST, "/a", "/b", 1, 1.0), (HOST, "/b", "/c", 1, 1.0)]


def test_folders_and_query_parameters_are_not_normalized(spark):
    records = [
        record(path="/a//b/c", params="x=1&x=1&x&=2&&y=a=b"),
        record(path="/a", params="x="),
    ]
    traffic_df = make_traffic_df(spark, records)
    folders_df = paths.compute_folder_totals(traffic_df).select(
        "folder", "depth", "request_count"
    )
    assert collect_sorted_rows(folders_df) == [
        ("/", 1, 2),
        ("/a/", 2, 1),
        ("/a//", 3, 1),
    ]
    assert collect_sorted_rows(paths.compute_parameter_usage(traffic_df)) == [
        (HOST, "x", 2, 4, 2),
        (HOST, "y", 1, 1, 1),
    ]


def test_rolling_visitor_window_covers_seven_days(spark):
    visits = [(0, "a"), (0, "b"), (1, "b"), (6, "c"), (7, "c")]
    traffic_df = make_traffic_df(
        spark, [record(after_noon(day * DAY), remote_ip=ip) for day, ip in visits]
    )
    counts = [
        row[2:]
        for row in collect_sorted_rows(audience.count_daily_visitors(traffic_df))
    ]
    assert counts == [(2, 2, 2), (1, 0, 2), (1, 1, 3), (1, 0, 2)]


def test_quiet_hours_can_wrap_into_monday(spark):
    monday = datetime(2024, 3, 4)
    traffic_df = make_traffic_df(
        spark, [record(monday + timedelta(hours=h)) for h in range(2, 166)]
    )
    quiet_hours_df = rhythm.find_quiet_hours(
        traffic_df, monday.date(), date(2024, 3, 10)
    )
    assert collect_sorted_rows(quiet_hours_df) == [(HOST, 7, 22, 0, 164)]


def test_top_hosts_report_previous_rank_outside_top_n(spark):
    hosts_by_day = {0: "aabc", 1: "cca", 3: "c"}
    records = [
        record(after_noon(day * DAY), host=f"{name}.org")
        for day in hosts_by_day
        for name in hosts_by_day[day]
    ]
    top_hosts = collect_sorted_rows(
        volume.rank_top_hosts(make_traffic_df(spark, records), size=1)
    )
    previous_ranks = [(host, previous_rank) for _, host, *_, previous_rank in top_hosts]
    assert previous_ranks == [("a.org", None), ("c.org", 3), ("c.org", None)]


def test_file_uploaded_exactly_at_audit_cutoff_is_not_late(spark):
    records = [record(after_noon(hours * HOUR), **LOGIN) for hours in range(3)]
    requests_df = make_requests_df(
        spark, [*records, record(file_name=hourly_file_name(after_noon(DAY)), **LOGIN)]
    )
    uploads = [
        (1, hourly_file_name(NOON), after_noon(17 * HOUR)),
        (2, hourly_file_name(after_noon(HOUR)), after_noon(17 * HOUR + 1)),
    ]
    uploads = make_df(spark, "log_uploads", uploads)
    missed_rows = collect_sorted_rows(
        audits.find_missed_requests(requests_df, uploads).select("file_name", "reason")
    )
    assert [reason for _, reason in missed_rows] == [
        "late_upload",
        "late_upload",
        "other_day_file",
    ]
    completeness_df = arrivals.compute_daily_completeness(
        requests_df, uploads, waits=(4, 5, 6)
    )
    assert collect_sorted_rows(completeness_df.select("hours_after", "share")) == [
        (4, 0.0),
        (5, 0.25),
        (6, 0.5),
    ]


def test_redelivery_diff_accounts_for_duplicate_counts(spark):
    archived_df = make_df(
        spark, "access_records", [record()] * 3 + [record(after_noon(HOUR))]
    )
    redelivered_df = make_lines_df(
        spark, [record(), record(path="/new"), record(after_noon(DAY))]
    )
    assert collect_sorted_rows(
        arrivals.diff_redelivered_files(archived_df, redelivered_df)
    ) == [(hourly_file_name(NOON), 1, 2, 1)]


def test_deduplication_keeps_distinct_records_on_hash_collision(spark):
    # The hash skips nulls, so the last two records collide.
    records = [record(), record(file_name="0")]
    records += [record(path="x", params=None), record(path=None, params="x")]
    deduplicated_df = exclusions.deduplicate_requests(
        make_df(spark, "access_records", records)
    )
    assert collect_sorted_rows(
        deduplicated_df.select("copy_count", "file_count", "first_file")
    ) == [
        *[(1, 1, hourly_file_name(NOON))] * 2,
        (2, 2, "0"),
    ]


@pytest.mark.parametrize(
    ("keep_unknown", "outcome"), [(False, "null_ip"), (True, "counted")]
)
def test_exclusion_funnel_respects_noise_settings(spark, keep_unknown, outcome):
    requests_df = make_requests_df(spark, [record(remote_ip=None, user_agent=None)])
    funnel_df = exclusions.compute_exclusion_funnel(
        requests_df, Noise(keep_unknown=keep_unknown)
    )
    assert collect_sorted_rows(funnel_df) == [("20240301", outcome, 1, 1.0)]
