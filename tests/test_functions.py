"""Edge-case tests for column expressions."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql import Column

from logtally.functions import clock, files, http, network
from logtally.schema import FILE_SUFFIX
from logtally.settings import Noise
from logtally.sources.hours import hour_of_file
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def evaluate(spark, schema: str, values, expression: Column) -> dict:
    """Evaluate the expression on a single-column DataFrame and map each input to its result."""
    df = make_df(spark, schema, [(value,) for value in values])
    return dict(collect_sorted_rows(df.select("*", expression)))


def test_hourly_file_name_parsing_matches_python_implementation(spark):
    hour_keys = [f"{year:04}022900" for year in range(10_000)]
    hour_keys += [
        f"2023{month:02}{day:02}07" for month in range(14) for day in range(33)
    ]
    hour_keys += [f"20240310{hour:02}" for hour in range(26)]
    file_names = [
        key + FILE_SUFFIX
        for key in (*hour_keys, "202403041", "+024030100", "٢٠٢٤٠٣٠١٠٠", "")
    ]
    file_names += [
        f"2024030100{suffix}"
        for suffix in (FILE_SUFFIX + ".tmp", FILE_SUFFIX + "\n", "")
    ]
    expected_hours = {name: hour_of_file(name) for name in file_names}
    assert (
        evaluate(spark, "file_name string", file_names, files.file_hour())
        == expected_hours
    )
    hourly_flags = evaluate(
        spark, "file_name string", file_names, files.is_hourly_file()
    )
    assert hourly_flags == {
        name: hour is not None for name, hour in expected_hours.items()
    }


def test_clock_functions_handle_timestamp_in_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 37, 5)
    result_df = make_df(spark, "time timestamp_ntz", [(timestamp,)]).select(
        clock.format_hour_key("time"),
        clock.period_start("time", 900),
        clock.add_seconds("time", -3600),
        clock.from_epoch_seconds(clock.to_epoch_seconds("time")),
        clock.week_start(clock.to_date("time")),
    )
    period_start = timestamp.replace(minute=30, second=0)
    hour_earlier = timestamp.replace(hour=1)
    assert collect_sorted_rows(result_df) == [
        ("2024031002", period_start, hour_earlier, timestamp, date(2024, 3, 4))
    ]


def test_period_start_floors_pre_epoch_timestamps(spark):
    expected = {datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 50)}
    assert (
        evaluate(spark, "time timestamp_ntz", expected, clock.period_start("time", 600))
        == expected
    )


def test_safe_file_names_are_short_ascii_and_unique_ignoring_case(spark):
    raw_names = [
        "a.org",
        "A.org",
        "a.org ",
        "a.org.",
        "..",
        "../up",
        "/",
        "",
        "_x",
        "é",
        "é",
    ]
    raw_names += ["a" * 500, "a" * 501, "a:b*{}", "a%2Fb", "a/b"]
    safe_names = evaluate(
        spark, "text string", raw_names, files.to_safe_file_name("text")
    )
    assert safe_names["a.org"] == "a.org"
    assert len({name.lower() for name in safe_names.values()}) == len(raw_names)
    assert all(
        re.fullmatch(r"[a-z0-9][\w.~-]{0,199}", name, re.ASCII)
        for name in safe_names.values()
    )


def test_day_round_trips_through_folder_name(spark):
    days = ["20240301", "00000001", "", "../../up", "x3230", "größe"]
    round_trip_col = files.folder_to_day(files.day_to_folder("day"))
    assert evaluate(spark, "day string", days, round_trip_col) == {
        day: day for day in days
    }


def test_ipv4_to_long_accepts_only_canonical_addresses(spark):
    valid_ips = ["0.0.0.0", "10.6.20.42", "128.0.0.1", "255.255.255.255"]
    invalid_ips = ["010.6.20.42", " 1.1.1.1", "1.1.1.1\n", "256.1.1.1"]
    invalid_ips += ["1.2.3", "1.2.3.4.5", "::1", None]
    expected = {ip: int(ipaddress.ip_address(ip)) for ip in valid_ips} | dict.fromkeys(
        invalid_ips
    )
    assert (
        evaluate(spark, "ip string", expected, network.ipv4_to_long("ip")) == expected
    )


def test_mask_address_keeps_only_network_prefix(spark):
    expected = {"10.6.20.42": "10.6.20.0", "010.6.20.999": "010.6.20.0"}
    expected |= dict.fromkeys(["2001:db8::1", "1.1.1.1, 2.2.2.2", " 1.1.1.1", None])
    assert (
        evaluate(spark, "ip string", expected, network.mask_address("ip")) == expected
    )


def test_normalize_host_strips_port_then_one_trailing_dot(spark):
    expected = {
        " A.Org ": "a.org",
        "a.org.:443": "a.org",
        "a.org:80.": "a.org:80",
        "a..": "a.",
    }
    assert evaluate(spark, "host string", expected, http.normalize_host()) == expected


def test_classify_user_agent_uses_first_matching_category(spark):
    expected = {
        "Mozilla/5.0 (Mobile) WrenBOT": "robot",
        "fetch/1.0 mobile": "tool",
        " Mozilla/5.0": "tool",
        "MOZILLA/5.0 (Tablet)": "mobile",
        "Mozilla/5.0": "desktop",
    }
    assert (
        evaluate(spark, "user_agent string", expected, http.classify_user_agent())
        == expected
    )


@pytest.mark.parametrize(
    ("noise", "kept"),
    [
        (Noise(("scanner",), ("monitor",)), ["person"]),
        (
            Noise(("scanner",), ("monitor",), keep_unknown=True),
            ["no address", "no agent", "person"],
        ),
        (Noise(), ["person", "probe", "scan"]),
    ],
)
def test_noise_filter_drops_unknown_clients_by_default(spark, noise, kept):
    clients = [
        ("person", "scanner ", "Monitor"),
        ("scan", "scanner", "browser"),
        ("probe", "office", "monitor"),
        ("no address", None, "browser"),
        ("no agent", "office", None),
    ]
    clients_df = make_df(
        spark, "name string, remote_ip string, user_agent string", clients
    )
    assert [
        name
        for name, *_ in collect_sorted_rows(
            clients_df.filter(http.is_real_traffic(noise))
        )
    ] == kept
