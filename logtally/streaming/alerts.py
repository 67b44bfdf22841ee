"""Streaming jobs that raise alerts and retract those invalidated by late data.

Each maintains two date-partitioned tables: the cumulative counts in ``evidence``, and the alerts,
which are recomputed from those counts for every date affected by a micro-batch.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, isnotnull, lit, when

from logtally.functions.clock import to_date, period_start, add_seconds
from logtally.functions.http import is_failed_login, is_page, is_server_error
from logtally.functions.measures import request_count, sum_columns
from logtally.operators.filters import filter_valid_traffic, filter_valid_timestamps
from logtally.settings import FINANCE_LOGIN, DEFAULT_NOISE, LoginPage, Noise
from logtally.sinks.stored_table import StoredTable, Transform
from logtally.storage import join
from logtally.streaming.runner import LiveTable, start_merging

_QUARTER_HOUR_SECONDS = 900
_TEN_MINUTES_SECONDS = 600

_ERROR_FIELDS = {
    "host": "string",
    "window_start": "timestamp_ntz",
    "request_count": "bigint",
    "error_count": "bigint",
    "date": "date",
}
_FAILURE_FIELDS = {
    "remote_ip": "string",
    "timestamp": "timestamp_ntz",
    "failure_count": "bigint",
    "date": "date",
}


def error_alerts(
    requests: DataFrame,
    folder: str,
    every: str | None = None,
    noise: Noise = DEFAULT_NOISE,
    min_errors: int = 5,
) -> LiveTable:
    """Alert on one-hour sliding windows in which a host's server error rate is at least 50%.

    Windows slide every 15 minutes. Requests are pre-aggregated into 15-minute buckets, and each
    bucket is then exploded into the four windows that contain it.
    """

    def sum_counts(windows_df: DataFrame) -> DataFrame:
        agg_exprs = sum_columns("request_count", "error_count")
        return windows_df.groupBy("date", "host", "window_start").agg(*agg_exprs)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        window_starts = array(
            *(add_seconds("quarter", -i * _QUARTER_HOUR_SECONDS) for i in range(4))
        )
        return sum_counts(
            filter_valid_traffic(batch_df, noise)
            .groupBy(
                "host",
                period_start("timestamp", _QUARTER_HOUR_SECONDS).alias("quarter"),
            )
            .agg(request_count(), count_if(is_server_error()).alias("error_count"))
            .withColumn("window_start", explode(window_starts))
            .withColumn("date", to_date("window_start"))
        )

    def detect_alerts(windows_df: DataFrame) -> DataFrame:
        errors = col("error_count")
        return windows_df.filter(
            (errors >= min_errors) & (2 * errors >= col("request_count"))
        )

    return _start_alerting(
        requests,
        folder,
        _ERROR_FIELDS,
        aggregate_batch,
        sum_counts,
        detect_alerts,
        every,
    )


def login_guessing_alerts(
    requests: DataFrame,
    folder: str,
    every: str | None = None,
    page: LoginPage = FINANCE_LOGIN,
    min_failures: int = 5,
) -> LiveTable:
    """Alert on IPs with at least ``min_failures`` failed logins in a ten-minute tumbling window.

    ``alert_at`` is the time of the failure that reached the threshold. A late-arriving failure
    can move it earlier, so failure counts are stored per second.
    """

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("date", "remote_ip", "timestamp").agg(
            *sum_columns("failure_count")
        )

    def detect_alerts(counts_df: DataFrame) -> DataFrame:
        keys = ["date", "remote_ip", "window_start"]
        running_total = F.sum("failure_count").over(
            Window.partitionBy(*keys).orderBy("timestamp")
        )
        return (
            counts_df.withColumn(
                "window_start", period_start("timestamp", _TEN_MINUTES_SECONDS)
            )
            .withColumn(
                "alert_at", when(running_total >= min_failures, col("timestamp"))
            )
            .groupBy(*keys)
            .agg(*sum_columns("failure_count"), F.min("alert_at").alias("alert_at"))
            .filter(isnotnull("alert_at"))
        )

    failures_df = filter_valid_timestamps(
        requests.filter(is_page(page) & is_failed_login() & isnotnull("remote_ip"))
    ).withColumns({"date": to_date("timestamp"), "failure_count": lit(1)})
    return _start_alerting(
        failures_df,
        folder,
        _FAILURE_FIELDS,
        sum_counts,
        sum_counts,
        detect_alerts,
        every,
    )


def _start_alerting(
    stream_df: DataFrame,
    folder: str,
    evidence_fields: Mapping[str, str],
    aggregate_batch: Transform,
    combine: Transform,
    detect_alerts: Transform,
    every: str | None,
) -> LiveTable:
    spark = stream_df.sparkSession
    evidence_table = StoredTable(
        spark, join(folder, "evidence"), evidence_fields, "date"
    )
    alerts_table = StoredTable(
        spark, folder, dict(detect_alerts(evidence_table.read([])).dtypes), "date"
    )

    def refresh_alerts(updates_df: DataFrame) -> None:
        dates = evidence_table.partitions_of(updates_df)
        alerts_table.overwrite(detect_alerts(evidence_table.read(dates)), dates)

    query = start_merging(
        stream_df,
        evidence_table,
        aggregate_batch,
        lambda df: evidence_table.merge(df, combine),
        every,
        refresh_alerts,
    )
    return LiveTable(query, lambda: alerts_table.read().drop("date"))
