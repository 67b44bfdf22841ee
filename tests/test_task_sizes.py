"""Tests that larger inputs produce more tasks, not larger ones, even with one partition configured."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, md5, upper, when

from logtally.catalog import QUERIES
from logtally.sinks.stored_table import StoredTable
from logtally.task_sizes import TASK_BYTES, bounded_tasks, even_joins
from tests.builders import make_arrow_table, after_noon, record

VISITORS = 1500
PAGES = ("/", "/news", "/fees", "/apply")
ROW_COUNT = VISITORS * len(PAGES)
NUM_SPLITS = 3


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Write a one-day archive, padded to 48 MB with synthetic query strings."""
    data_dir = tmp_path_factory.mktemp("bulky")
    records = [
        record(
            after_noon(offset),
            remote_ip=f"2001:db8::{visitor}",
            path=path,
            params="q" * 8000,
        )
        for visitor in range(VISITORS)
        for offset, path in enumerate(PAGES)
    ]
    pq.write_table(
        make_arrow_table("access_records", records),
        data_dir / "access_records.parquet",
        row_group_size=100,
        compression="none",
        use_dictionary=False,
    )
    return str(data_dir)


@pytest.fixture
def query(spark, bulky_dir, configure):
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.minPartitionNum": "1"}
    )
    return lambda name: QUERIES[name](spark, bulky_dir)


def get_shuffle_partition_counts(plans: list[str]) -> set[int]:
    """Return the distinct partition counts of the hash and range shuffles in the given plans."""
    shuffle_pattern = r"Exchange (?:hash|range)partitioning\(.*, (\d+)\), [A-Z_]+"
    return set(map(int, re.findall(shuffle_pattern, "".join(plans))))


def count_rows_per_file(df: DataFrame) -> list[int]:
    """Return each file's row count. For single-day data, a file is one task's full sorted output."""
    files_df = df.select(input_file_name().alias("file"))
    return [row["count"] for row in files_df.groupBy("file").count().collect()]


@pytest.mark.parametrize(
    ("size", "held"),
    [("1g", TASK_BYTES), ("2MB", 2 * 1024**2), ("900b", 900), ("900", 900)],
)
def test_partition_sizes_are_only_lowered_and_are_restored_after_failure(
    spark, configure, size, held
):
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    configure(dict.fromkeys(conf_keys, size) | {"spark.sql.shuffle.partitions": "50"})
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), bounded_tasks(spark.range(10)):
        assert [spark.conf.get(key) for key in conf_keys] == [str(held)] * 2
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_skewed_join_key_with_one_fifth_of_rows_is_split(spark, configure):
    conf_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure({f"spark.sql.adaptive.{key}": "20k" for key in conf_keys})
    skewed_key = when(col("id") % 5 > 0, col("id") % 1000).otherwise(0).alias("id")
    skewed_df = spark.range(40_000, numPartitions=8).select(
        skewed_key, md5(F.bin("id"))
    )
    joined_df = skewed_df.join(spark.range(1000).hint("shuffle_hash"), "id")
    with even_joins(spark):
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_visits_are_sorted_in_bounded_tasks(query, stored_plans):
    visit_counts_df = (
        query("visit_sessions")
        .groupBy("entry_path", "exit_path", "request_count")
        .count()
    )
    assert visit_counts_df.collect() == [(PAGES[0], PAGES[-1], len(PAGES), VISITORS)]
    assert get_shuffle_partition_counts(stored_plans) == {NUM_SPLITS}


def test_pseudonymised_export_is_written_in_bounded_tasks(query):
    row_counts = count_rows_per_file(query("pseudonymised_log_export"))
    assert sum(row_counts) == ROW_COUNT and max(row_counts) < ROW_COUNT / 2


def test_csv_export_is_written_in_bounded_tasks(query):
    row_counts = count_rows_per_file(query("archive_csv_export"))
    assert sum(row_counts) == ROW_COUNT and max(row_counts) < ROW_COUNT / 2


def test_page_views_are_paired_in_bounded_tasks(query, stored_plans):
    transitions_df = query("page_transitions").select(
        "from_path", "to_path", "move_count", "share"
    )
    assert sorted(transitions_df.collect()) == sorted(
        (*pair, VISITORS, 1.0) for pair in pairwise(PAGES)
    )
    assert get_shuffle_partition_counts(stored_plans) == {NUM_SPLITS}


@pytest.mark.parametrize("name", ["page_importance", "periodic_callers"])
def test_consecutive_rows_are_paired_in_bounded_tasks(query, stored_plans, name):
    query(name)
    assert get_shuffle_partition_counts(
        [plan for plan in stored_plans if "_key_hash" in plan]
    ) == {NUM_SPLITS}


def test_archive_is_written_in_bounded_tasks(query):
    row_counts = count_rows_per_file(query("log_retention"))
    assert sum(row_counts) == ROW_COUNT and max(row_counts) < ROW_COUNT / 2


def test_table_append_and_rewrite_use_bounded_tasks(
    spark, bulky_dir, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.parquet.compression.codec": "none",
            "parquet.enable.dictionary": "false",
        }
    )
    table = StoredTable(
        spark, str(tmp_path), {"params": "string", "method": "string"}, "method"
    )
    table.append(spark.read.parquet(f"{bulky_dir}/access_records.parquet"))
    appended_row_counts = count_rows_per_file(table.read())
    table.rewrite(["GET"], lambda df: df.withColumn("params", upper("params")))
    for row_counts in appended_row_counts, count_rows_per_file(table.read()):
        assert sum(row_counts) == ROW_COUNT and max(row_counts) < ROW_COUNT / 2


def test_request_patterns_are_sorted_in_bounded_tasks(query, stored_plans):
    patterns = query("unusual_request_scores").collect()
    assert sum(row.request_count for row in patterns) == ROW_COUNT
    assert get_shuffle_partition_counts(stored_plans) == {NUM_SPLITS}
