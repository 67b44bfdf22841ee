"""Estimate distinct visitors, response-time quantiles and heavy-hitter URLs with sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from logtally.functions.clock import week_start
from logtally.functions.columns import create_named_map
from logtally.functions.measures import request_count, sum_columns
from logtally.schema import ALL_HOSTS
from logtally.sinks.stored_table import StoredTable

# 2^14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Retains at most 15,000 values, with a rank error of 0.06% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 5000
_COUNTERS_PER_FREQUENT_VALUE = 12
_NUM_MERGE_GROUPS = 256

_SUMMARY_FIELDS = {
    "date": "date",
    "host": "string",
    "request_count": "bigint",
    "sketch": "binary",
}


class VisitorSketchStore:
    """Stores a HyperLogLog sketch of client IPs per host and date in ``folder``.

    Sketches merge losslessly, so longer periods can be queried without rescanning the logs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, _SUMMARY_FIELDS, "date")

    def store(self, traffic: DataFrame) -> None:
        """Build sketches for the dates in ``traffic`` and overwrite those date partitions."""
        sketch = hll_sketch_agg(xxhash64("remote_ip"), _HLL_LG_CONFIG_K).alias("sketch")
        daily_sketches = traffic.groupBy("date", "host").agg(request_count(), sketch)
        self._table.overwrite(self._table.clustered(daily_sketches))

    def estimates(self) -> DataFrame:
        """Return exact request counts and estimated visitors per host by day, week and all time."""
        periods = create_named_map(
            day=col("date").cast("string"),
            week=week_start("date").cast("string"),
            all=lit("all"),
        )
        visitor_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
        return (
            self._table.read()
            .select("*", explode(periods).alias("grain", "period"))
            .groupBy("grain", "period", "host")
            .agg(
                *sum_columns("request_count"),
                visitor_estimate.alias("visitor_estimate"),
            )
        )


def estimate_request_time_quantiles(
    traffic: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ``request_time`` quantiles per host and across all hosts using KLL sketches.

    Each estimate is an observed value with a rank error below 0.1% of the group size.
    """
    fractions = lit([percentile / 100 for percentile in percentiles])
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(merged_sketch, fractions).cast(
        "array<int>"
    )
    sketch = kll_sketch_agg_bigint("request_time", _QUANTILE_SKETCH_SIZE).alias(
        "sketch"
    )
    return (
        traffic.filter(col("request_time") >= 0)
        .groupBy("host", _assign_merge_group())
        .agg(request_count(), sketch)
        .withColumn("host", explode(array("host", lit(ALL_HOSTS))))
        .groupBy("host")
        .agg(
            *sum_columns("request_count"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_urls(traffic: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the (host, path) pairs that account for at least ``min_share`` of all requests.

    The first pass finds candidates using a fixed number of counters. The second pass counts them
    exactly and puts all other URLs in one bucket, so the full set of distinct URLs is never held
    in memory or shuffled.
    """
    urls = traffic.filter(isnotnull("path")).withColumn("url", xxhash64("host", "path"))
    is_candidate = col("url").isin(_find_frequent_items(urls, "url", min_share))
    # This unpartitioned window only sees one row per candidate, plus one for all other URLs.
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        urls.groupBy(
            *(when(is_candidate, col(name)).alias(name) for name in ("host", "path"))
        )
        .agg(count("*").alias("request_estimate"))
        .withColumn("total_count", F.sum("request_estimate").over(global_window))
        .filter(isnotnull("host"))
        .filter(col("request_estimate") / col("total_count") >= min_share)
    )


def _find_frequent_items(df: DataFrame, column_name: str, min_share: float) -> list:
    """Return every value that occurs in at least ``min_share`` of the rows.

    May include false positives with a share above three quarters of ``min_share``. The
    frequent-items sketch never underestimates (Misra and Gries, "Finding Repeated Elements",
    1982), and this many counters keep overestimates small, so the list is complete and short.
    """
    num_counters = lit(math.ceil(_COUNTERS_PER_FREQUENT_VALUE / min_share))
    sketch = call_function(
        "approx_top_k_accumulate", col(column_name), num_counters
    ).alias("sketch")
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), num_counters
    ).alias("sketch")
    estimates = call_function("approx_top_k_estimate", col("sketch"), num_counters)
    frequent_items = (
        df.groupBy(_assign_merge_group())
        .agg(count("*").alias("total"), sketch)
        # Group by a constant so that empty input yields no rows instead of merging zero sketches.
        .groupBy(lit("all"))
        .agg(*sum_columns("total"), merged_sketch)
        .select("total", inline_outer(estimates))
        .filter(col("count") / col("total") >= min_share)
    )
    return [row.item for row in frequent_items.collect()]


def _assign_merge_group() -> Column:
    """Bucket input partitions for a two-stage merge, so no single task receives every sketch."""
    return (spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")
