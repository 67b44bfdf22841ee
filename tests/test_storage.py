"""Tests for the shared folder and stored tables, including recovery from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from logtally.functions.measures import sum_columns
from logtally.sinks.ledger import Ledger
from logtally.sinks.stored_table import StoredTable
from logtally.sinks.tiered_table import TieredTable
from logtally.storage import Storage, join
from logtally.workspace import (
    cached,
    intermediate_tables,
    materialized,
    new_run_folder,
    get_shared_folder,
    temporary_workspace,
)
from tests.builders import make_arrow_table, list_data_files, make_df
from tests.compare import collect_sorted_rows
from tests.faults import stopped_before

FIELDS = {"day": "string", "total": "bigint"}


def open_table(spark, table_dir: Path) -> StoredTable:
    return StoredTable(spark, str(table_dir), FIELDS, "day")


def add(table: StoredTable, **totals: int) -> None:
    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy("day").agg(*sum_columns("total"))

    table.merge(
        make_df(table.spark, "day string, total bigint", totals.items()), sum_by_day
    )


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "/a"])
def test_path_join_rejects_unsafe_components(name):
    with pytest.raises(ValueError, match="plain file name"):
        join("/data", name)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    file_uris = materialized(spark.range(3)).inputFiles()
    assert file_uris and all(
        spark.conf.get("spark.checkpoint.dir") in uri for uri in file_uris
    )


def test_checkpoint_dir_is_required_except_in_local_mode(spark):
    def make_fake_session(master: str) -> SimpleNamespace:
        settings = {}
        return SimpleNamespace(
            conf=SimpleNamespace(get=settings.get, set=settings.__setitem__),
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
            _jvm=spark._jvm,
            _jsparkSession=spark._jsparkSession,
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))
    local_session = make_fake_session("local[2]")
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
    assert get_shared_folder(local_session).startswith(
        Storage(spark).default_scratch_area()
    )


def test_intermediate_tables_are_deleted_and_result_is_retained(spark):
    original_conf = spark.conf.getAll
    with intermediate_tables(spark) as store:
        intermediate_df = store(spark.range(3))
        result_df = materialized(intermediate_df)
    assert not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3 and spark.conf.getAll == original_conf


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(spark):
    df = spark.range(20, numPartitions=2).withColumn("key", col("id") % 2)
    counts_df = materialized(df, bucket_by="key").groupBy("key").count()
    assert collect_sorted_rows(counts_df) == [(0, 10), (1, 10)]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables() == []


def test_small_upserts_do_not_rewrite_base_tier(spark, tmp_path):
    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy("day").agg(*sum_columns("total"))

    def make_batch_df(row_count: int) -> DataFrame:
        return make_df(
            spark, "day string, total bigint", [(str(n), 1) for n in range(row_count)]
        )

    table = TieredTable(spark, str(tmp_path), FIELDS, sum_by_day)
    for row_count in (1000, 1, 1, 1):
        table.upsert(make_batch_df(row_count))
    assert table.read().count() == 1000
    base_tier_files = list_data_files(tmp_path / "data" / "tier=1-1")
    for _ in range(5):
        table.upsert(make_batch_df(1))
    assert (
        list_data_files(tmp_path / "data" / "tier=1-1") == base_tier_files
        and table.read().count() == 1002
    )
    assert collect_sorted_rows(table.current().filter("total > 1")) == [("0", 9)]


def test_temporary_workspace_deletes_only_its_own_files(spark):
    existing_df = materialized(spark.range(3))
    with temporary_workspace(spark):
        workspace_dir = Path(new_run_folder(spark, "any")).parent
        materialized(spark.range(3))
        assert list_data_files(workspace_dir)
    assert not workspace_dir.exists()
    assert Path(new_run_folder(spark, "any")).parent == workspace_dir.parent
    assert existing_df.count() == 3


def test_small_aggregate_is_cached_in_one_partition_and_unpersisted_on_exit(spark):
    original_conf = spark.conf.getAll
    with cached(spark.range(100).groupBy(col("id") % 50).count()) as summary_df:
        assert summary_df.select(spark_partition_id()).distinct().count() == 1
    assert not summary_df.is_cached
    assert spark.conf.getAll == original_conf


def test_merge_writes_only_affected_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    add(table, mon=1, tue=2)
    monday_files = list_data_files(tmp_path / "data" / "day=mon")
    add(table, tue=10, wed=3)
    assert collect_sorted_rows(table.read()) == [("mon", 1), ("tue", 12), ("wed", 3)]
    assert collect_sorted_rows(table.read(["tue", "sun"])) == [("tue", 12)]
    assert list_data_files(tmp_path / "data" / "day=mon") == monday_files
    assert list_data_files(tmp_path) == list_data_files(tmp_path / "data")


def test_rewrite_can_empty_partition(spark, tmp_path):
    table = open_table(spark, tmp_path)
    add(table, mon=1, tue=2, wed=1)
    table.rewrite(["mon", "tue"], lambda df: df.filter("total > 1"))
    assert collect_sorted_rows(table.read()) == [("tue", 2), ("wed", 1)]


@pytest.mark.parametrize(
    ("marker", "changes", "total"), [("staged", 1, 1), ("done", 2, 11)]
)
def test_interrupted_merge_is_applied_once_or_not_at_all(
    spark, tmp_path, marker, changes, total
):
    add(open_table(spark, tmp_path), mon=1)
    with stopped_before(
        Storage, "write_marker", lambda _, path, *args: path.endswith(marker)
    ):
        add(open_table(spark, tmp_path), mon=10)
    table = open_table(spark, tmp_path)
    assert table.recover() == changes
    assert collect_sorted_rows(table.read()) == [("mon", total)]


def test_partition_lost_during_overwrite_is_restored(spark, tmp_path):
    table = open_table(spark, tmp_path)
    add(table, mon=1)
    with stopped_before(StoredTable, "overwrite"):
        add(table, mon=10)
    table.truncate(["mon"])
    add(open_table(spark, tmp_path), mon=100)
    assert collect_sorted_rows(table.read()) == [("mon", 111)]


def test_append_does_not_commit_orphaned_files_from_killed_append(spark, tmp_path):
    schema = "day string, total bigint"
    table = open_table(spark, tmp_path)
    ledger = Ledger(spark, str(tmp_path / "ledger"), schema)
    for subdir in ("data", "ledger"):
        orphaned_task_dir = (
            tmp_path / subdir / "_temporary" / "0" / "task_1_0001_m_000000"
        )
        orphaned_task_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(schema, [("mon", 1)]), orphaned_task_dir / "part-0.parquet"
        )
    df = make_df(spark, schema, [("mon", 1)])
    table.append(df)
    ledger.record(df)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(ledger.entries())
        == [("mon", 1)]
    )
    assert len(list_data_files(tmp_path)) == 2


def test_recover_returns_committed_change_count(spark, tmp_path):
    table = open_table(spark, tmp_path)
    (tmp_path / "changes").mkdir()
    for change_count in range(20):
        assert table.recover() == change_count
        for state in ("staged", "done"):
            (tmp_path / "changes" / f"{change_count:010}.{state}").touch()


def test_table_rejects_directory_with_unmanaged_data_or_different_schema(
    spark, tmp_path
):
    (tmp_path / "foreign" / "data" / "day=mon").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no table"):
        open_table(spark, tmp_path / "foreign")
    StoredTable(
        spark, str(tmp_path / "other"), {"day": "string", "name": "string"}, "day"
    )
    with pytest.raises(FileExistsError, match="different kind"):
        open_table(spark, tmp_path / "other")
