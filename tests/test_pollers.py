"""Tests for periodic caller detection: shuffled columns and edge cases."""

import re

import pytest

from logtally.plans.traffic.pollers import periodic_callers
from tests.builders import after_noon, make_df
from tests.compare import collect_sorted_rows

REQUEST_SCHEMA = (
    "host string, remote_ip string, user_agent string, timestamp timestamp_ntz"
)
# All hosts, IP addresses and user agents are synthetic test data.
HOST = "www.example.org"
ADDRESS = "192.0.2.1"
AGENT = "probe/1.0"
POLL_OFFSETS_SECONDS = range(0, 660, 60)


def make_request_rows(
    offsets_seconds, host=HOST, address=ADDRESS, agent=AGENT
) -> list[tuple]:
    return [
        (host, address, agent, None if offset is None else after_noon(offset))
        for offset in offsets_seconds
    ]


def test_timestamps_and_gaps_are_shuffled_without_caller_string_columns(
    spark, stored_plans
):
    periodic_callers(
        make_df(spark, REQUEST_SCHEMA, make_request_rows(POLL_OFFSETS_SECONDS))
    )
    [pairing_plan] = (plan for plan in stored_plans if "rangepartitioning" in plan)
    assert not re.search(r"(host|remote_ip|user_agent)#", pairing_plan)
    assert re.search(r"rangepartitioning\(.*REPARTITION_BY_NUM", pairing_plan)
    assert not re.search(r"Sort \[.*user_agent#", "".join(stored_plans))


def test_callers_with_null_keys_count_only_towards_host_total(spark):
    null_key_rows = (
        make_request_rows(POLL_OFFSETS_SECONDS, host=None)
        + make_request_rows(POLL_OFFSETS_SECONDS, address=None)
        + make_request_rows(POLL_OFFSETS_SECONDS, agent=None)
    )
    callers_df = periodic_callers(
        make_df(
            spark,
            REQUEST_SCHEMA,
            make_request_rows(POLL_OFFSETS_SECONDS)
            + make_request_rows(POLL_OFFSETS_SECONDS, agent="")
            + null_key_rows,
        )
    )
    assert collect_sorted_rows(callers_df) == [
        (HOST, ADDRESS, agent, 60, 10, 10, 11, 0.25) for agent in ("", AGENT)
    ]


@pytest.mark.parametrize(
    ("seconds", "figures"),
    [
        ([], []),
        ([*POLL_OFFSETS_SECONDS[:-1]] * 2, []),
        ([*POLL_OFFSETS_SECONDS, *[60] * 989], [(60, 10, 10, 1000, 1.0)]),
        ([*POLL_OFFSETS_SECONDS, None, None], [(60, 11, 10, 13, 1.0)]),
    ],
    ids=["no requests", "too few distinct times", "one busy second", "null times"],
)
def test_handles_missing_and_duplicate_timestamps(spark, seconds, figures):
    callers_df = periodic_callers(
        make_df(spark, REQUEST_SCHEMA, make_request_rows(seconds))
    )
    assert collect_sorted_rows(callers_df) == [
        (HOST, ADDRESS, AGENT, *metrics) for metrics in figures
    ]


def test_lower_thresholds_include_callers_with_fewer_gaps_and_shorter_periods(spark):
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        make_request_rows([0, 1, 2]) + make_request_rows([0, 1], agent="other"),
    )
    callers_df = periodic_callers(requests_df, min_period=1, min_gaps=2)
    assert collect_sorted_rows(callers_df) == [(HOST, ADDRESS, AGENT, 1, 2, 2, 3, 0.6)]
