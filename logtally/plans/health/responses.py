"""Daily status code and response-time metrics per host."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from logtally.functions.measures import bytes_total, request_count
from logtally.operators.joins import join_lookup
from logtally.operators.timeline import with_running_total

# Maps each output column to the lowest code in its HTTP status class.
_STATUS_CLASSES = {
    "ok_count": 200,
    "redirect_count": 300,
    "client_error_count": 400,
    "server_error_count": 500,
}


def compute_daily_status(traffic: DataFrame) -> DataFrame:
    """Compute status class counts, server error rate and total bytes per date and host."""
    status_counts = [
        count_if(col("status").between(min_code, min_code + 99)).alias(name)
        for name, min_code in _STATUS_CLASSES.items()
    ]
    other_count = col("request_count") - sum(map(col, _STATUS_CLASSES))
    error_rate = col("server_error_count") / col("request_count")
    return (
        traffic.groupBy("date", "host")
        .agg(request_count(), *status_counts, bytes_total())
        .select(
            "date",
            "host",
            "request_count",
            *_STATUS_CLASSES,
            other_count.alias("other_count"),
            error_rate.alias("error_rate"),
            "bytes_total",
        )
    )


def compute_daily_percentiles(
    traffic: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles, mean and max of ``request_time`` per date and host.

    Requests are pre-aggregated to a count per value before the shuffle, and the percentiles are
    derived from the cumulative counts of that histogram.
    """
    keys = ["date", "host"]
    request_time = col("request_time")
    count = col("count")
    histogram = traffic.filter(request_time >= 0).groupBy(*keys, "request_time").count()
    group_totals = histogram.groupBy(*keys).agg(F.sum(count).alias("request_count"))

    def compute_percentile(percentile: int) -> Column:
        reaches_rank = 100 * col("so_far") >= percentile * col("request_count")
        return F.min(when(reaches_rank, request_time)).alias(f"p{percentile}_ms")

    return (
        join_lookup(
            with_running_total(histogram, keys, request_time, count, "so_far"),
            group_totals,
            keys,
        )
        .groupBy(*keys, "request_count")
        .agg(
            (F.sum(request_time.cast("double") * count) / F.sum(count)).alias(
                "mean_ms"
            ),
            *map(compute_percentile, percentiles),
            F.max(request_time).alias("max_ms"),
        )
    )
