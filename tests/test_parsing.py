"""Tests for parsing log lines, fields and timestamps. The malformed lines are synthetic."""

import csv
import itertools
from datetime import datetime

from pyspark.sql.functions import col

from logtally.functions.csv_fields import parse_csv_fields, split_on_quotes
from logtally.schema import LOG_COLUMNS
from logtally.sources import parsing
from tests.builders import to_csv_line, make_df, make_lines_df, record, make_requests_df
from tests.compare import collect_sorted_rows


def split(spark, lines: list[str]) -> dict[str, list[str]]:
    lines_df = make_df(spark, "line string", [(line,) for line in lines])
    return dict(
        collect_sorted_rows(
            lines_df.select("line", parse_csv_fields("line", split_on_quotes("line")))
        )
    )


def test_fields_round_trip_through_quoting_and_splitting(spark):
    def quote_field(value: str, force_quote: bool) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if force_quote or set(value) & set('",')
            else value
        )

    field_values = [
        "",
        "a",
        ",",
        '"',
        '""',
        '",',
        ',"',
        " é ",
        "\\",
        '\\"',
        "\0,",
        "￿,",
        "$1",
    ]
    expected = {
        ",".join(map(quote_field, fields, quote_flags)): list(fields)
        for field_count in (1, 2, 3)
        for fields in itertools.product(field_values, repeat=field_count)
        for quote_flags in itertools.product((False, True), repeat=field_count)
    }
    assert split(spark, list(expected)) == expected


def test_truncated_line_parsing_matches_python_csv_reader(spark):
    line = 'a,"b, ""c"", d",,"",e,"f"'
    prefixes = [line[:length] for length in range(1, len(line) + 1)]
    assert split(spark, prefixes) == {
        prefix: next(csv.reader([prefix])) for prefix in prefixes
    }


def test_long_lines_are_split_without_truncation(spark):
    comma_line = "," * 100_000
    quoted_line = 'a,"' + 'x""' * 100_000 + '",b'
    assert split(spark, [comma_line, quoted_line]) == {
        comma_line: [""] * 100_001,
        quoted_line: ["a", 'x"' * 100_000, "b"],
    }


def test_malformed_reason_reports_first_failed_check(spark):
    valid_line = to_csv_line(record())
    expected_reasons = {
        valid_line: None,
        "," * 11: None,
        to_csv_line(record(timestamp="junk")): None,
        to_csv_line(record(status="+200", request_time="-0", bytes_sent="007")): None,
        to_csv_line(record(request_time=-(2**31), bytes_sent=2**31 - 1)): None,
        valid_line + ",": "field_count",
        valid_line[:-1]: "field_count",
        valid_line.replace("GET", '"GET'): "field_count",
        ",".join(LOG_COLUMNS): "status",
        to_csv_line(record(status=" 200")): "status",
        to_csv_line(record(status="٢٠٠")): "status",
        to_csv_line(record(request_time="0.25", bytes_sent="x")): "request_time",
        to_csv_line(record(bytes_sent=2**31)): "bytes_sent",
    }
    fields_df = parsing.split_fields(
        make_lines_df(spark, [record(line_text=line) for line in expected_reasons])
    )
    assert (
        dict(
            collect_sorted_rows(
                fields_df.select("line_text", parsing.malformed_reason())
            )
        )
        == expected_reasons
    )


def test_malformed_lines_are_dropped_regardless_of_column_pruning(spark):
    records = [
        record(),
        record(status="abc"),
        record(line_text=to_csv_line(record()) + ",extra"),
    ]
    requests_df = parsing.parse_lines(make_lines_df(spark, records))
    assert requests_df.count() == 1
    assert (
        len(collect_sorted_rows(requests_df.select("host")))
        == len(collect_sorted_rows(requests_df))
        == 1
    )


def test_empty_fields_are_null_and_whitespace_is_preserved(spark):
    line = '2024-02-01T00:05:00+08:00, 1.1.1.1,a.org ,"",,GET," ","200",,"",x\\,'
    requests_df = parsing.parse_lines(make_lines_df(spark, [record(line_text=line)]))
    [(timestamp, *fields)] = collect_sorted_rows(requests_df.select(*LOG_COLUMNS))
    assert timestamp == datetime(2024, 2, 1, 0, 5)
    assert fields == [
        " 1.1.1.1",
        "a.org ",
        None,
        None,
        "GET",
        " ",
        200,
        None,
        None,
        "x\\",
        None,
    ]


def test_wide_numeric_types_recover_fractional_times_and_large_byte_counts(spark):
    overrides = [
        {},
        {"request_time": "0.250"},
        {"bytes_sent": 2**40},
        {"bytes_sent": 2**63},
    ]
    requests_df = parsing.parse_lines_wide(
        make_lines_df(spark, [record(**override) for override in overrides])
    )
    assert collect_sorted_rows(
        requests_df.select("recovered", "bytes_sent", "request_time")
    ) == [
        (False, 512, 3.0),
        (True, 512, 0.25),
        (True, 2**40, 3.0),
    ]


def test_timestamps_are_parsed_without_timezone_conversion(spark):
    expected = {
        "2024-02-01T00:05:00+08:00": datetime(2024, 2, 1, 0, 5),
        "2024-02-01 00:05:00.999Z": datetime(2024, 2, 1, 0, 5),
        "2024-03-10T02:30:00-05:00": datetime(2024, 3, 10, 2, 30),
        " 2024-2-1 1:2:3 ": datetime(2024, 2, 1, 1, 2, 3),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02": datetime(2024, 2, 1),
        "2024": datetime(2024, 1, 1),
        **dict.fromkeys(
            ("2023-02-29", "2024-02-01T24:00:00", "12:30:00", "01/Feb/2024:00:05")
        ),
        **dict.fromkeys(("", "-", "170674", "1706745900")),
    }
    requests_df = make_requests_df(
        spark, [record(timestamp=text, path=text) for text in expected]
    )
    assert (
        dict(collect_sorted_rows(requests_df.select("path", "timestamp"))) == expected
    )


def test_may_contain_prefilter_has_no_false_negatives(spark):
    hosts = ["a.org", 'say "hi", x', '"']
    lines_df = make_lines_df(spark, [record(host=host) for host in hosts])
    for host in hosts:
        requests_df = parsing.parse_lines(lines_df.filter(parsing.may_contain(host)))
        assert requests_df.filter(col("host") == host).count() == 1
