"""Table maintenance jobs for a data folder. Each builds a new stored table and reads it back."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.inputs import temporary_log_files
from logtally.plans.upkeep.daily_counts import DailyCountTable
from logtally.plans.upkeep.log_table import LogTable
from logtally.plans.upkeep.retention import Archive
from logtally.plans.upkeep.search_index import SearchIndex
from logtally.sources.tables import read_table
from logtally.workspace import new_run_folder


def log_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the hourly files into the request table and return per-file statistics."""
    table = LogTable(spark, new_run_folder(spark, "requests"))
    with temporary_log_files(spark, data_dir) as lines:
        table.load_new_files(lines)
    return table.describe_files()


def log_table_replace_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recent files into the archive, replacing any existing rows from the same files."""
    table = LogTable(spark, new_run_folder(spark, "requests"))
    table.import_archive(read_table(spark, data_dir, "access_records"))
    table.merge_delivery(read_table(spark, data_dir, "access_lines"))
    return table.read().drop("log_date")


def log_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archived and recent files by IP address and host, and return the index."""
    index = SearchIndex(spark, new_run_folder(spark, "index"))
    index.index_archive(read_table(spark, data_dir, "access_records"))
    index.index_delivery(read_table(spark, data_dir, "access_lines"))
    return index.read()


def daily_counts_incremental(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (datetime(2024, 3, 2), datetime(2024, 3, 7)),
) -> DataFrame:
    """Build daily host counts with one run per ``run_times`` cutoff and one for later uploads."""
    uploads = read_table(spark, data_dir, "log_uploads")
    lines = read_table(spark, data_dir, "access_lines")
    table = DailyCountTable(spark, new_run_folder(spark, "daily-counts"))
    for cutoff in [*sorted(run_times), None]:
        table.apply_uploads(uploads, lines, cutoff)
    return table.read()


def log_retention(
    spark: SparkSession,
    data_dir: str,
    delete_before: date = date(2024, 1, 25),
    mask_before: date = date(2024, 2, 13),
) -> DataFrame:
    """Store a copy of the archive, apply the deletion and masking cutoffs, and return it."""
    archive = Archive(spark, new_run_folder(spark, "archive"))
    archive.store(read_table(spark, data_dir, "access_records"))
    archive.age(delete_before, mask_before)
    return archive.read()
