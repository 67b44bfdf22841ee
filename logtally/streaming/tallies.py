"""Streaming jobs that upsert one row per key: hourly host counts and latest account activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from logtally.functions.measures import sum_columns
from logtally.operators.filters import filter_signed_in, filter_valid_timestamps
from logtally.plans.reports import contents
from logtally.settings import DEFAULT_NOISE, Noise
from logtally.sinks.stored_table import StoredTable
from logtally.sinks.tiered_table import TieredTable
from logtally.streaming.runner import LiveTable, start_merging

_COUNT_FIELDS = {"date": "date", "hour": "int", "host": "string", "count": "bigint"}
_ACCOUNT_FIELDS = {
    "account": "string",
    "request_count": "bigint",
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
    "last_ip": "string",
    "last_host": "string",
}


def hourly_counts(
    requests: DataFrame,
    folder: str,
    every: str | None = None,
    noise: Noise = DEFAULT_NOISE,
) -> LiveTable:
    """Maintain hourly request counts per host. Late requests update their hour, however old."""
    table = StoredTable(requests.sparkSession, folder, _COUNT_FIELDS, "date")

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("date", "hour", "host").agg(*sum_columns("count"))

    query = start_merging(
        requests,
        table,
        lambda batch_df: contents.hourly_counts(batch_df, noise),
        lambda counts_df: table.merge(counts_df, sum_counts),
        every,
    )
    return LiveTable(query, table.read)


def last_seen(requests: DataFrame, folder: str, every: str | None = None) -> LiveTable:
    """Maintain each account's request count, first and last seen times, and latest IP and host.

    The latest request is chosen by event time, not arrival order, with ties broken by greatest IP
    and then host. The table is tiered because any batch can update accounts throughout it.
    """

    def aggregate_by_account(df: DataFrame) -> DataFrame:
        latest = F.max(struct("last_seen", "last_ip", "last_host")).alias("latest")
        return (
            df.groupBy("account")
            .agg(
                *sum_columns("request_count"),
                F.min("first_seen").alias("first_seen"),
                latest
            )
            .select("account", "request_count", "first_seen", "latest.*")
        )

    activity_df = filter_valid_timestamps(filter_signed_in(requests)).select(
        "account",
        lit(1).alias("request_count"),
        col("timestamp").alias("first_seen"),
        col("timestamp").alias("last_seen"),
        col("remote_ip").alias("last_ip"),
        col("host").alias("last_host"),
    )
    table = TieredTable(
        requests.sparkSession, folder, _ACCOUNT_FIELDS, aggregate_by_account
    )
    query = start_merging(activity_df, table, aggregate_by_account, table.upsert, every)
    return LiveTable(query, table.current)
