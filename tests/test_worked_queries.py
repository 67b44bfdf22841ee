"""Test catalog queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from logtally.catalog import QUERIES
from tests.builders import (
    NOON,
    after_noon,
    hourly_file_name,
    make_line_rows,
    record,
    write_data_dir,
)
from tests.compare import collect_sorted_rows

HOST = "www.example.org"
ADDRESS = "192.0.2.1"
SCANNER = "10.6.20.97"
HOUR, DAY = 3600, 86_400
FRIDAY = date(2024, 3, 1)


def make_request_on_day(day_offset: float, **overrides) -> dict:
    """Build a request record `day_offset` days after 00:00 on Monday, 22 January 2024."""
    return record(datetime(2024, 1, 22) + timedelta(day_offset), **overrides)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, records=(), lines=(), **tables) -> list[tuple]:
        write_data_dir(
            tmp_path,
            access_records=records,
            access_lines=make_line_rows(lines),
            **tables,
        )
        return collect_sorted_rows(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def test_file_uploaded_at_run_start_is_not_late(answer):
    lines = [
        record(),
        record(after_noon(HOUR)),
        record(after_noon(HOUR)),
        record(after_noon(2 * HOUR)),
    ]
    uploads = [
        (1, hourly_file_name(NOON), after_noon(DAY)),
        (2, hourly_file_name(after_noon(HOUR)), after_noon(DAY + 1)),
    ]
    runs = [
        (n, after_noon(DAY), "login_audit", f"2024030{n}00", f"2024030{n}23")
        for n in range(3)
    ]
    result = answer(
        "report_run_coverage", lines=lines, log_uploads=uploads, report_runs=runs
    )
    assert result == [(1, 3, 4, 2, 3), (2, 0, 0, 0, 0)]


def test_file_quality_reports_line_counts_per_file(answer):
    lines = [
        record(after_noon(second), file_name=hourly_file_name(NOON))
        for second in (-1, 0, HOUR - 1, HOUR)
    ]
    lines += [record(timestamp="junk"), record(status="x"), record(line_text="  ")]
    assert answer("log_file_quality", lines=[*lines, record(file_name="stray")]) == [
        ("2024030112.nginx.access.csv", True, 7, 1, 1, 5, 1, 1, 1),
        ("stray", False, 1, 0, 0, 1, 0, None, None),
    ]


def test_missing_hour_ranges_span_month_boundaries(answer):
    records = [make_request_on_day(0), make_request_on_day(5, file_name="stray")]
    uploads = [(n, "2024012201.nginx.access.csv", NOON) for n in (1, 2)]
    assert answer(
        "missing_log_hours", records, [record(line_text="")], log_uploads=uploads
    ) == [
        ("2024012201", "2024030111", 947, 1),
        ("2024030113", "2024031023", 227, 0),
    ]


def test_noise_filter_matches_exactly_and_keeps_null_callers(answer):
    rules = [(1, "remote_ip", "a"), (2, "remote_ip", "a"), (3, "user_agent", "Bot")]
    rules += [(4, "remote_ip", None), (5, "host", HOST), (6, "user_agent", "c")]
    callers = [
        ("a", "x"),
        ("a ", "x"),
        ("b", "Bot"),
        ("c", "bot"),
        ("c", "bot"),
        (None, None),
    ]
    records = [
        record(remote_ip=address, user_agent=agent) for address, agent in callers
    ]
    result = answer("noise_rule_filter", records, noise_rules=rules)
    assert [row[1] for row in result] == ["a ", "c", "c", None]


def test_lenient_counts_require_only_the_four_fields_they_use(answer):
    prefix = f"2024-03-01,{ADDRESS},{HOST},/,,GET,H,200,1,1"
    lines = [
        record(line_text=prefix + suffix)
        for suffix in (",a,", ",a", ",a,,extra", ',"a,', "", ",,")
    ]
    assert answer("daily_host_counts_lenient", lines=lines) == [(FRIDAY, HOST, 4, 3)]


def test_host_counts_roll_up_by_hour_day_month_and_total(answer):
    assert answer(
        "host_counts_rollup", [record(host="a.b"), record(after_noon(HOUR), host="c.d")]
    ) == [
        ("all", "all", "*", 2),
        ("all", "all", "a.b", 1),
        ("all", "all", "c.d", 1),
        ("day", "2024-03-01", "*", 2),
        ("day", "2024-03-01", "a.b", 1),
        ("day", "2024-03-01", "c.d", 1),
        ("hour", "2024-03-01 12", "*", 1),
        ("hour", "2024-03-01 12", "a.b", 1),
        ("hour", "2024-03-01 13", "*", 1),
        ("hour", "2024-03-01 13", "c.d", 1),
        ("month", "2024-03", "*", 2),
        ("month", "2024-03", "a.b", 1),
        ("month", "2024-03", "c.d", 1),
    ]


def test_weekly_change_uses_weeks_ending_on_sunday(answer):
    assert answer(
        "host_weekly_change",
        [
            make_request_on_day(0),
            make_request_on_day(6.9),
            make_request_on_day(7),
            make_request_on_day(28),
            make_request_on_day(35),
        ],
    ) == [
        (date(2024, 1, 29), HOST, 1, 2, -0.5, "continuing"),
        (date(2024, 2, 5), HOST, 0, 1, -1.0, "silent"),
        (date(2024, 2, 19), HOST, 1, 0, None, "new"),
    ]


def test_host_inventory_normalizes_hostnames(answer):
    records = [
        record(after_noon(n), host=host)
        for n, host in enumerate(("a.org", " A.org.:443", "b."))
    ]
    records += [
        record(after_noon(-9), host=host, remote_ip=SCANNER)
        for host in ("a.org", "c.org..")
    ]
    assert answer("host_inventory", records) == [
        ("a.org", 2, 2, 1, NOON, after_noon(1)),
        ("c.org.", 1, 0, 1, None, None),
    ]


def test_hourly_series_distinguishes_zero_traffic_from_missing_files(answer):
    records = [make_request_on_day(day) for day in range(7)] + [
        make_request_on_day(day, host="six.days") for day in range(6)
    ]
    series = answer(
        "host_hourly_series",
        [
            *records,
            make_request_on_day(0),
            make_request_on_day(1 / 24, remote_ip=SCANNER),
        ],
    )
    assert len(series) == 864
    assert [series[hour] for hour in (0, 1, 23, 24)] == [
        (HOST, datetime(2024, 1, 22, 0), 2, 2, True),
        (HOST, datetime(2024, 1, 22, 1), 0, 2, True),
        (HOST, datetime(2024, 1, 22, 23), 0, 2, False),
        (HOST, datetime(2024, 1, 23, 0), 1, 1, True),
    ]


def test_anomalies_exceed_five_deviations_from_weekday_or_weekend_baseline(answer):
    counts_by_day = {day: 30 for day in range(36) if day % 7 < 5} | {
        1: 0,
        2: 55,
        3: 56,
        5: 30,
    }
    records = [
        make_request_on_day(day)
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]
    assert answer("host_traffic_anomalies", records) == [
        (HOST, date(2024, 1, 23), 0, 30.0, -6.0),
        (HOST, date(2024, 1, 25), 56, 30.0, 5.2),
        (HOST, date(2024, 1, 27), 30, 0.0, 6.0),
    ]


def test_daily_status_counts_classes_and_sums_bytes_without_int32_overflow(answer):
    statuses = (199, 200, 299, 300, 499, 500, 599, 600, None)
    records = [record(status=status, bytes_sent=2_000_000_000) for status in statuses]
    assert answer("host_status_daily", [*records, record(bytes_sent=None)]) == [
        (FRIDAY, HOST, 10, 3, 1, 1, 2, 3, 0.2, 18_000_000_000)
    ]


def test_user_agent_classification_uses_first_matching_rule(answer):
    agents = (
        "Mozilla/5 Mobile SpiDer",
        " Mozilla/5",
        "mobile-app",
        "MOZILLA/5 Tablet",
        "Mozilla/",
    )
    assert answer(
        "agent_kind_shares", [record(user_agent=agent) for agent in agents]
    ) == [
        (HOST, "desktop", 1, 1, 0.2),
        (HOST, "mobile", 1, 1, 0.2),
        (HOST, "robot", 1, 1, 0.2),
        (HOST, "tool", 2, 1, 0.4),
    ]


def test_top_paths_break_ties_by_code_point(answer):
    records = [record(path=f"/{letter}") for letter in "abcdefghijklmnopqrstZ"] + [
        record(path=None)
    ]
    records += [
        record(path="/z", remote_ip=address, bytes_sent=None) for address in "aab"
    ]
    result = answer("top_paths_by_host", records)
    assert len(result) == 20 and result[0] == (HOST, "/Z", 2, 1, 1, 512)
    assert result[-2:] == [(HOST, "/r", 20, 1, 1, 512), (HOST, "/z", 1, 3, 2, 0)]


def test_broken_path_requires_two_404s_after_last_success(answer):
    responses_by_path = {
        "/broken": [(0, 404), (1, 200), (1, 404), (2, 404), (2, 404), (3, 500)],
        "/once": [(0, 200), (0, 404), (1, 404)],
        "/never": [(0, 404), (1, 404)],
    }
    records = [
        record(after_noon(second), path=path, status=status)
        for path in responses_by_path
        for second, status in responses_by_path[path]
    ]
    assert answer("broken_paths", records) == [
        (HOST, "/broken", after_noon(1), after_noon(2), 2, 1)
    ]


def test_network_traffic_uses_longest_prefix_match(answer):
    cidr_blocks = [
        (1, "10.0.0.0/8", "wide"),
        (3, "10.1.0.0/16", "tied"),
        (2, "10.1.9.9/16", "narrow"),
    ]
    cidr_blocks += [(4, "10.1.0.7/32", None), (5, "11.0.0.0/08", "invalid")]
    addresses = (
        "10.2.0.0",
        "10.1.255.255",
        "10.1.0.7",
        "11.0.0.1",
        "010.1.0.1",
        "::1",
        None,
    )
    records = [record(remote_ip=address, bytes_sent=1) for address in addresses]
    assert answer("network_traffic", records, address_blocks=cidr_blocks) == [
        ("(unmatched)", 4, 3, 4),
        ("(unnamed)", 1, 1, 1),
        ("narrow", 1, 1, 1),
        ("wide", 1, 1, 1),
    ]


def test_address_profiles_ignore_nulls(answer):
    null_fields = dict.fromkeys(("host", "path", "user_agent", "status", "bytes_sent"))
    records = [
        record(host="b", status=599),
        record(after_noon(DAY), host="a"),
        *[record(**null_fields)] * 2,
    ]
    records += [record(timestamp="junk"), record(remote_ip="z", **null_fields)]
    assert answer("address_profiles", records) == [
        (ADDRESS, 4, NOON, after_noon(DAY), 2, 2, 1, 1, 0.25, 1024, "a"),
        ("z", 1, NOON, NOON, 1, 0, 0, 0, 0.0, 0, None),
    ]


def test_top_address_share_is_relative_to_all_addresses(answer):
    assert answer(
        "top_addresses_by_host_day", [record(remote_ip=address) for address in "dcbad"]
    ) == [
        (FRIDAY, HOST, "a", 2, 1, 0.2),
        (FRIDAY, HOST, "b", 3, 1, 0.2),
        (FRIDAY, HOST, "d", 1, 2, 0.4),
    ]


def test_scanner_requires_404s_on_at_least_ten_paths_and_half_of_requests(answer):
    counts_by_address = {
        "half": (10, 10),
        "less": (10, 11),
        "nine": (9, 0),
        "pure": (10, 0),
    }
    records = [
        record(
            remote_ip=address, path=f"/{n}", status=404 if n < not_found_count else 200
        )
        for address, (not_found_count, success_count) in counts_by_address.items()
        for n in range(not_found_count + success_count)
    ]
    rules = [
        (1, "remote_ip", "half"),
        (2, "remote_ip", "half"),
        (3, "user_agent", "pure"),
    ]
    assert answer("scanner_candidates", records, noise_rules=rules) == [
        (FRIDAY, "half", 20, 10, 10, 1, True),
        (FRIDAY, "pure", 10, 10, 10, 1, False),
    ]


def test_access_is_dormant_only_when_last_seen_before_cutoff(answer):
    records = [
        make_request_on_day(0, email=" ÄN@x", status=403),
        make_request_on_day(22, email="än@x", remote_ip=SCANNER),
    ]
    records += [
        make_request_on_day(21.5, email="bo@x"),
        make_request_on_day(30, email="bo@x", host="local"),
        make_request_on_day(1, email=" "),
    ]
    assert answer("account_access_review", records) == [
        (
            "bo@x",
            HOST,
            1,
            0,
            1,
            datetime(2024, 2, 12, 12),
            datetime(2024, 2, 12, 12),
            True,
        ),
        ("än@x", HOST, 2, 1, 2, datetime(2024, 1, 22), datetime(2024, 2, 13), False),
    ]


def test_incident_reach_does_not_traverse_shared_gateways(answer):
    accounts_by_ip = {"203.0.113.66": "a", "home": "Ab", "gateway": "bcdefg"}
    records = [
        record(remote_ip=ip, email=account)
        for ip in accounts_by_ip
        for account in accounts_by_ip[ip]
    ]
    assert answer("incident_reach", records) == [
        ("account", "a", 1),
        ("account", "b", 3),
        ("address", "203.0.113.66", 0),
        ("address", "home", 2),
    ]


def test_drift_is_measured_against_previous_day_with_records(answer):
    methods_by_day = {0: ["b", "a"], 3: ["a", "c", "", None], 4: [None], 5: ["b"]}
    result = answer(
        "log_column_drift",
        [
            make_request_on_day(day, method=method)
            for day in methods_by_day
            for method in methods_by_day[day]
        ],
    )
    assert [row for row in result if row[1] == "method"] == [
        ("20240122", "method", 2, 0, 2, "a", 1, None, None),
        ("20240125", "method", 4, 1, 3, "", 1, 2, 0.75),
        ("20240126", "method", 1, 1, 0, None, 0, 0, 0.75),
        ("20240127", "method", 1, 0, 1, "b", 1, 1, 1.0),
    ]


def test_periodic_callers_allow_twenty_percent_irregular_intervals(answer):
    offsets_by_address = {
        "steady": [0, 0, 54, 120, 180, 240, 300, 360, 420, 480, 481, DAY],
        "unsteady": [0, 53, 120, 180, 240, 300, 360, 420, 480, 540, DAY],
        "short": range(0, 600, 60),
        "quick": range(0, 60, 4),
    }
    records = [
        record(after_noon(second), remote_ip=address)
        for address in offsets_by_address
        for second in offsets_by_address[address]
    ]
    result = answer("periodic_callers", records)
    assert result == [(HOST, "steady", "Mozilla/5.0", 60, 10, 8, 12, 0.25)]


@pytest.mark.parametrize("batch_rows", ["2", "10000"])
def test_cache_hit_does_not_extend_ttl(answer, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    offsets_and_sizes = [(0, 1), (0, 2), (59, 4), (60, 8), (119, 16), (HOUR, 32)]
    records = [
        record(after_noon(second), bytes_sent=size)
        for second, size in offsets_and_sizes
    ]
    records += [
        record(after_noon(1), params=params, bytes_sent=None) for params in ("", "a")
    ]
    assert answer(
        "proxy_cache_savings", [*records, record(email="a@x"), record(status=304)]
    ) == [
        (HOST, 60, 8, 4, 63, 21),
        (HOST, 3600, 8, 5, 63, 29),
        (HOST, 86_400, 8, 6, 63, 61),
    ]


def test_funnel_can_start_at_any_homepage_view(answer):
    step_paths = "/", "/x/apply/step-1", "/apply/step-2"
    page_views_by_visitor = {
        "just in time": [(0, 0), (100, 0), (200, 1), (300, 0), (3700, 2)],
        "too late": [(0, 0), (200, 1), (300, 0), (3601, 2)],
        "same second": [(0, 0), (0, 1), (5, 2)],
        "skips a step": [(0, 0), (5, 2)],
        "never starts": [(0, 1), (5, 2)],
    }
    records = [
        record(after_noon(second), remote_ip=visitor, path=step_paths[step])
        for visitor in page_views_by_visitor
        for second, step in page_views_by_visitor[visitor]
    ]
    result = answer("application_funnel", records)
    assert result == [(HOST, 1, 4, 1.0), (HOST, 2, 2, 0.5), (HOST, 3, 1, 0.25)]


def test_cohort_retention_counts_visitors_returning_after_inactive_week(answer):
    visit_days_by_address = {"a": (-1, 14, 20.9, 34.9), "b": (15, 35), "c": (28,)}
    records = [
        make_request_on_day(day, remote_ip=address)
        for address in visit_days_by_address
        for day in visit_days_by_address[address]
    ]
    assert answer("visitor_retention_cohorts", records) == [
        (HOST, date(2024, 2, 5), 0, 2, 2, 1.0),
        (HOST, date(2024, 2, 5), 1, 2, 0, 0.0),
        (HOST, date(2024, 2, 5), 2, 2, 1, 0.5),
        (HOST, date(2024, 2, 19), 0, 1, 1, 1.0),
    ]
