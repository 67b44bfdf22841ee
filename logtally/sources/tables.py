"""Readers for a data directory's tables, each a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from logtally.schema import RECORD_FIELDS, to_ddl
from logtally.storage import Storage, join

TABLE_SCHEMAS = {
    "access_records": to_ddl({"file_name": "string", **RECORD_FIELDS}),
    "access_lines": "line_id bigint, file_name string, line_text string",
    "log_uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz",
    "report_runs": (
        "run_id bigint, submitted_at timestamp_ntz, report string, start_hour string,"
        " end_hour string, start_date string, days_ago string, hours_ago string,"
        " remote_ip string, host string, out_name string"
    ),
    "noise_rules": "rule_id bigint, match_field string, match_value string, remark string",
    "audit_targets": "audit_name string, host string, path string, recipients string",
    "address_blocks": "block_id bigint, cidr string, network_name string",
    "address_labels": (
        "label_id bigint, remote_ip string, automated boolean, labelled_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join(data_dir, f"{name}.parquet")
    )


def read_partitioned(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema_ddl: str,
    partition_by: str,
) -> DataFrame:
    """Read ``folder/<partition_by>=<value>`` with string partition values; empty if none exist."""
    df = spark.read.load(folder, file_format, f"{schema_ddl}, {partition_by} string")
    # With no partition directories, Spark would expect the partition column in the data files.
    return (
        df
        if Storage(spark).has_match(join(folder, f"{partition_by}=*"))
        else df.limit(0)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a table's existing files, followed by new files as they are added."""
    basename = f"{name}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Storage(spark).is_file(join(data_dir, basename)):
        # The streaming file source rejects a single file path, but accepts a glob matching it.
        return reader.parquet(join(data_dir, f"{{{basename}}}"))
    return reader.parquet(join(data_dir, basename))
