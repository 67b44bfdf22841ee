"""Tests for the CSV writers: output format, row ordering and overwrite protection."""

from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, greatest, lit

from logtally.sinks.csv_reports import (
    MANIFEST_NAME,
    write_report,
    write_reports,
    write_partitioned,
)
from tests.builders import (
    NOON,
    list_data_files,
    make_df,
    read_listed_rows,
    read_report_parts,
)
from tests.compare import collect_sorted_rows


def test_writes_expected_csv_dialect(spark, tmp_path):
    schema = "time timestamp_ntz, quote string, none string, empty string, pad string, slash string"
    df = make_df(spark, schema, [(NOON, 'say "hi", x', None, "", " pad ", "a\\")])
    [part_file] = list_data_files(write_report(df, str(tmp_path), "a.csv").location)
    assert part_file.read_bytes().splitlines(keepends=True) == [
        b"time,quote,none,empty,pad,slash\n",
        b'2024-03-01 12:00:00,"say ""hi"", x",,, pad ,a\\\n',
    ]


def test_supports_crlf_line_endings(spark, tmp_path):
    df = make_df(spark, "name string", [("a",), ("b",)])
    report = write_report(df, str(tmp_path), "a.csv", ["name"], line_end="\r\n")
    [part_file] = list_data_files(report.location)
    assert part_file.read_bytes() == b"name\r\na\r\nb\r\n"
    assert collect_sorted_rows(report.read()) == collect_sorted_rows(df)


@pytest.fixture
def small_parts(configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )


def make_skewed_df(spark, count: int) -> DataFrame:
    """Build an unsorted DataFrame in which two thirds of the rows share one value."""
    value = greatest(col("id") * 7 % max(count, 1), lit(count * 2 // 3))
    return spark.range(count).select(value.alias("value"))


def read_values(files: list[str]) -> list[tuple]:
    return [(int(row["value"]),) for row in read_listed_rows(files)]


@pytest.mark.parametrize("order_by", [["value"], []])
def test_report_uses_same_layout_at_any_size_and_overwrites_previous_output(
    spark, tmp_path, small_parts, order_by
):
    for count, expect_multiple_parts in ((30_000, True), (20, False), (0, False)):
        df = make_skewed_df(spark, count)
        report = write_report(df, str(tmp_path), "a.csv", order_by)
        actual = read_values(report.files)
        assert (actual if order_by else sorted(actual)) == collect_sorted_rows(df)
        assert (
            report.row_count == count
            and (len(report.files) > 1) == expect_multiple_parts
        )
        assert set(map(Path, report.files)) == list_data_files(tmp_path)
        manifest_entries = Path(report.location, MANIFEST_NAME).read_text().split()
        assert manifest_entries == [Path(name).name for name in report.files]
    assert read_report_parts(report.location) == [[["value"]]]


def test_skewed_sort_key_is_split_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report = write_report(
        make_skewed_df(spark, 3000), str(tmp_path), "a.csv", [desc("value")]
    )
    assert max(map(len, read_report_parts(report.location))) < 1000
    assert [row.value for row in report.preview(3).collect()] == [2999, 2998, 2997]


@pytest.mark.parametrize(
    "name", ["", ".", "..", "../a.csv", "/a.csv", "_a.csv", "*", "a:b"]
)
def test_rejects_unsafe_report_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name a report"):
        write_report(spark.range(1), str(tmp_path), name)


def test_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "logs" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    df = spark.range(1).withColumn("key", lit("a"))
    with pytest.raises(FileExistsError):
        write_report(df, str(tmp_path), "logs")
    with pytest.raises(FileExistsError):
        write_report(df, str(unrelated_file.parent), unrelated_file.name)
    with pytest.raises(FileExistsError):
        write_partitioned(df, str(unrelated_file.parent), "key")
    assert unrelated_file.read_text() == "keep me"


def test_writes_large_small_and_empty_reports_in_one_pass(spark, tmp_path, small_parts):
    def write_batch(**row_counts: int) -> dict:
        report_dfs = (
            make_skewed_df(spark, n).withColumn("report", lit(k))
            for k, n in row_counts.items()
        )
        report_names_df = make_df(spark, "report string", zip(row_counts))
        summary_df = write_reports(
            reduce(DataFrame.union, report_dfs),
            str(tmp_path),
            report_names_df,
            ["value"],
        )
        return {row.report: row for row in summary_df.collect()}

    row_counts = {"large": 30_000, "small": 5, "empty": 0}
    reports = write_batch(large=1, empty=1, other=2) | write_batch(**row_counts)
    for name, count in (row_counts | {"other": 2}).items():
        assert reports[name].row_count == count
        assert read_values(reports[name].files) == collect_sorted_rows(
            make_skewed_df(spark, count)
        )
        assert len(reports[name].files) == len(list_data_files(reports[name].location))
    assert [len(reports[name].files) > 1 for name in row_counts] == [True, False, False]
    assert read_report_parts(reports["empty"].location) == [[["value"]]]
