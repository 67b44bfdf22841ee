"""Peak concurrency and outage detection per host."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, isnotnull, lit, stack, when

from logtally.functions.clock import HOUR_SECONDS, from_epoch_millis, to_epoch_seconds
from logtally.functions.http import is_server_error
from logtally.functions.measures import first_peak, sum_columns, time_range
from logtally.operators.filters import filter_valid_timestamps, filter_valid_hosts
from logtally.operators.timeline import with_following_min
from logtally.settings import MONITOR_AGENT


def compute_peak_concurrency(requests: DataFrame) -> DataFrame:
    """Compute each host's peak number of concurrent requests and when it was first reached.

    A request ends on the whole second at which it is logged. Concurrency therefore only rises
    within a second, peaking at the last start, so the sweep line needs just one row per host and
    second. Hours are processed in parallel; only their peaks and net changes are combined per host.
    """
    hour_window = Window.partitionBy("host", "hour").orderBy("second")
    hourly_stats = (
        _count_starts_and_ends(requests)
        .withColumn("hour", floor(col("second") / HOUR_SECONDS))
        .withColumn("change", col("starts") - col("ends"))
        .withColumn("level", F.sum("change").over(hour_window) + col("ends"))
        .groupBy("host", "hour")
        .agg(
            *sum_columns("starts", "change"),
            first_peak("level", "fullest_at").alias("peak")
        )
    )
    carryover = F.sum("change").over(Window.partitionBy("host").orderBy("hour")) - col(
        "change"
    )
    peak = first_peak("level", "peak.at")
    return (
        hourly_stats.withColumn("level", carryover + col("peak.height"))
        .groupBy("host")
        .agg(
            F.sum("starts").alias("request_count"),
            peak["height"].alias("peak_count"),
            from_epoch_millis(peak["at"]).alias("peak_at"),
        )
    )


def detect_outages(
    requests: DataFrame, monitor_agent: str = MONITOR_AGENT
) -> DataFrame:
    """Find runs of consecutive probe timestamps at which the uptime monitor got a server error.

    All failures in an outage share the next timestamp at which every probe succeeded, so that
    timestamp is both the outage's grouping key and its ``recovered_at``.
    """
    probes = (
        filter_valid_timestamps(requests.filter(col("user_agent") == monitor_agent))
        .filter(isnotnull("host") & isnotnull("status"))
        .groupBy("host", "timestamp")
        .agg(count_if(is_server_error()).alias("failed_count"))
    )
    is_down = col("failed_count") > 0
    return (
        with_following_min(
            probes, ["host"], when(~is_down, col("timestamp")), "recovered_at"
        )
        .filter(is_down)
        .groupBy("host", "recovered_at")
        .agg(*time_range("started_at", "last_failed_at"), *sum_columns("failed_count"))
        .select("host", "started_at", "last_failed_at", "recovered_at", "failed_count")
    )


def _count_starts_and_ends(requests: DataFrame) -> DataFrame:
    """Count, per host, the requests that start during each second and that finish at its end.

    ``fullest_at`` is the epoch millisecond of the last request start in that second, or the
    beginning of the second if no request starts in it.
    """
    start_ms = col("end") - col("request_time")
    last_second_ms = col("end") - 1000
    events = stack(lit(2), start_ms, lit(True), last_second_ms, lit(False))
    return (
        filter_valid_timestamps(
            filter_valid_hosts(requests).filter(col("request_time") > 0)
        )
        .withColumn("end", to_epoch_seconds("timestamp") * 1000)
        .select("host", events.alias("at", "is_start"))
        .groupBy("host", floor(col("at") / 1000).alias("second"))
        .agg(
            count_if("is_start").alias("starts"),
            count_if(~col("is_start")).alias("ends"),
            F.max("at").alias("fullest_at"),
        )
    )
