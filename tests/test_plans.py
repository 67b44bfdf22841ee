"""Tests for the physical plan properties that determine whether a job scales."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from logtally.catalog import QUERIES
from logtally.operators.joins import broadcast_if_small, with_group_aggregates
from logtally.workspace import new_run_folder, temporary_workspace

# The JVM does not JIT-compile larger methods, and interpreting them is several times slower.
COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def query(spark, sample_dir):
    return lambda name: QUERIES[name](spark, sample_dir("sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        "access_log_read_wide",
        "strict_csv_scan",
        "daily_host_counts_lenient",
        "log_file_quality",
    ],
)
def test_parser_fits_jit_limit_and_splits_each_line_once(
    query, explain, configure, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = query(name)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert 0 < max(map(int, method_sizes)) < COMPILED_METHOD_BYTES
    assert explain(df).count("regexp_replace") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(query, explain):
    plan = explain(query("host_counts_rollup"))
    assert (
        "struct<timestamp:string,remote_ip:string,host:string,user_agent:string>"
        in plan
    )
    assert (
        "Not(EqualTo(remote_ip,10.6.20.97))" in plan
        and "StringContains(host,.)" in plan
    )
    assert plan.count("try_cast") == 1


def test_hour_window_filter_is_pushed_down_to_parquet(query, explain):
    assert "GreaterThanOrEqual(file_name,2024012206" in explain(
        query("hour_window_scan")
    )


def test_ranking_applies_partial_top_n_per_task(query, explain):
    assert re.search(
        r"row_number\(\), 20, Partial", explain(query("top_paths_by_host"))
    )


def test_skewed_key_is_split_when_table_is_too_large_to_broadcast(
    spark, explain, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_key = when(col("id") % 3 > 0, col("id") % 1000).alias("key")
    skewed_df = spark.range(90_000, numPartitions=8).select("id", skewed_key)
    joined_df = with_group_aggregates(skewed_df, ["key"], least=F.min("id")).filter(
        "id <= least"
    )
    assert len(joined_df.collect()) == 1001
    assert "skew=true" in explain(joined_df)


def test_broadcast_hint_is_applied_only_within_row_limit(spark, explain):
    assert "broadcast" in explain(broadcast_if_small(spark.range(10), 10), "extended")
    assert "broadcast" not in explain(
        broadcast_if_small(spark.range(11), 10), "extended"
    )


@pytest.mark.parametrize(
    ("name", "shuffles", "tables_left"),
    [
        ("page_transitions", 6, 1),
        ("host_audience_overlap", 12, 2),
        ("page_importance", 31, 1),
    ],
)
def test_expensive_query_scans_once_and_cleans_up_intermediate_tables(
    spark, query, stored_plans, name, shuffles, tables_left
):
    with temporary_workspace(spark):
        query(name)
        assert (
            len(list(Path(new_run_folder(spark, "any")).parent.iterdir()))
            == tables_left
        )
    plans = "".join(stored_plans)
    assert plans.count("access_records.parquet") == 1
    assert len(re.findall(r"\bExchange ", plans)) == shuffles


def test_run_queue_parses_each_line_once(query, stored_plans):
    query("report_run_batch")
    assert "".join(stored_plans).count("access_lines.parquet") == 1
