"""Partitioned exports too large for a single report: per-host reports and the archive by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from logtally.functions.files import (
    day_to_folder,
    file_day,
    folder_to_day,
    to_safe_file_name,
)
from logtally.functions.http import normalize_account
from logtally.functions.measures import time_range
from logtally.functions.pseudonyms import pseudonymize
from logtally.operators.filters import filter_valid_hosts, filter_out_noise
from logtally.schema import LOG_COLUMNS, REQUEST_FIELDS, to_ddl
from logtally.settings import DEFAULT_NOISE, Noise
from logtally.sinks.csv_reports import read_csv, require_replaceable, write_partitioned
from logtally.storage import join
from logtally.workspace import intermediate_tables

_HOST_LIST = "host_list"
_TOKEN_COLUMNS = {"remote_ip": "address_token", "email": "account_token"}
_PSEUDONYMISED_FIELDS = {
    _TOKEN_COLUMNS.get(name, name): data_type
    for name, data_type in REQUEST_FIELDS.items()
    if name != "params"
}


def write_host_reports(
    requests: DataFrame, out_dir: str, noise: Noise = DEFAULT_NOISE
) -> None:
    """Write one report per valid host to ``out_dir/hosts``, overwriting all existing reports.

    Host values are client-controlled, so directory names are sanitized with ``to_safe_file_name``.
    A single rebalance shuffle yields one file per small host and splits large hosts across several.
    Summary statistics are saved in a table alongside the reports to avoid listing or rereading them.
    """
    spark = requests.sparkSession
    hosts_dir = join(out_dir, "hosts")
    require_replaceable(spark, join(out_dir, _HOST_LIST))
    with intermediate_tables(spark) as materialize:
        valid_requests = materialize(
            filter_valid_hosts(filter_out_noise(requests, noise)).select(*LOG_COLUMNS)
        )
        rows = valid_requests.hint("rebalance", "host").withColumn(
            "report", to_safe_file_name("host")
        )
        write_partitioned(rows, hosts_dir, "report")
        (
            valid_requests.groupBy("host")
            .agg(count("*").alias("row_count"), *time_range("first_time", "last_time"))
            .withColumn(
                "location",
                concat(lit(join(hosts_dir, "report=")), to_safe_file_name("host")),
            )
            .write.parquet(join(out_dir, _HOST_LIST), "overwrite")
        )


def describe_host_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each host report's ``row_count``, first and last timestamps, and ``location``."""
    return spark.read.parquet(join(out_dir, _HOST_LIST))


def export_by_day(requests: DataFrame, out_dir: str) -> None:
    """Write all requests as CSV to ``out_dir/days``, partitioned by ``file_day``.

    The archive is already ordered by file, so each task writes its input without a shuffle. Input
    splits are small, which also limits the size of the output files, each read back by one task.
    """
    rows = requests.select(day_to_folder(file_day()).alias("file_day"), *LOG_COLUMNS)
    write_partitioned(rows, join(out_dir, "days"), "file_day")


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the rows written by ``export_by_day``, with their ``file_day``."""
    schema = to_ddl({**REQUEST_FIELDS, "file_day": "string"})
    rows = read_csv(spark, join(out_dir, "days"), schema, multiLine=True)
    return rows.select(folder_to_day("file_day").alias("file_day"), *LOG_COLUMNS)


def export_pseudonymised(requests: DataFrame, out_dir: str, secret: str) -> None:
    """Export all requests for external analysts as daily Parquet partitions in ``out_dir/pseudonymised``.

    IP addresses and accounts are replaced with deterministic tokens derived only from the value
    and the secret, so exports that share a secret can be joined. Query strings are dropped because
    they often contain personal data.
    """
    tokens = {
        "address_token": pseudonymize(col("remote_ip"), "address", secret),
        "account_token": pseudonymize(normalize_account(), "account", secret),
    }
    partition_col = day_to_folder(file_day()).alias("file_day")
    rows = requests.withColumns(tokens).select(partition_col, *_PSEUDONYMISED_FIELDS)
    write_partitioned(rows, join(out_dir, "pseudonymised"), "file_day", "parquet")


def read_pseudonymised(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the rows written by ``export_pseudonymised``, with their ``file_day``."""
    reader = spark.read.schema(to_ddl({**_PSEUDONYMISED_FIELDS, "file_day": "string"}))
    rows = reader.parquet(join(out_dir, "pseudonymised"))
    return rows.select(
        folder_to_day("file_day").alias("file_day"), *_PSEUDONYMISED_FIELDS
    )
