"""Traffic analyses by client IP address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from logtally.functions.measures import (
    bytes_total,
    first_peak,
    request_count,
    sum_columns,
    time_range,
)
from logtally.operators.address_blocks import with_cidr_block
from logtally.operators.filters import with_date_and_hour
from logtally.operators.ranking import top_per_group
from logtally.operators.timeline import with_rolling_total
from logtally.plans.quality.exclusions import get_rule_values


def network_traffic(records: DataFrame, cidr_blocks: DataFrame) -> DataFrame:
    """Aggregate all requests by network, using a longest-prefix match on the IP address."""
    ip_totals = records.groupBy("remote_ip").agg(request_count(), bytes_total())
    network_name = coalesce("block.network_name", lit("(unnamed)"))
    return (
        with_cidr_block(ip_totals, cidr_blocks)
        .groupBy(
            when(isnull("block"), "(unmatched)")
            .otherwise(network_name)
            .alias("network")
        )
        .agg(
            *sum_columns("request_count"),
            F.count("remote_ip").alias("address_count"),
            *sum_columns("bytes_total"),
        )
    )


def build_address_profiles(requests: DataFrame) -> DataFrame:
    """Return one row per IP address with its volume, time range, distinct counts and error rate."""
    valid_requests = _filter_has_ip_and_timestamp(requests)
    host_request_count = when(isnotnull("host"), col("request_count")).otherwise(0)
    volume_stats = (
        valid_requests.groupBy("remote_ip", "host")
        .agg(
            request_count(),
            *time_range("first_seen", "last_seen"),
            count_if(col("status").between(400, 599)).alias("error_count"),
            bytes_total(),
        )
        .groupBy("remote_ip")
        .agg(
            first_peak(host_request_count, "host")["at"].alias("top_host"),
            *sum_columns("request_count", "error_count", "bytes_total"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count("host").alias("host_count"),
        )
    )
    distinct_counts = valid_requests.groupBy("remote_ip").agg(
        count_distinct("date").alias("active_days"),
        count_distinct("path").alias("path_count"),
        count_distinct("user_agent").alias("agent_count"),
    )
    return volume_stats.join(distinct_counts, "remote_ip").select(
        "remote_ip",
        "request_count",
        "first_seen",
        "last_seen",
        "active_days",
        "host_count",
        "path_count",
        "agent_count",
        (col("error_count") / col("request_count")).alias("error_share"),
        "bytes_total",
        "top_host",
    )


def rank_top_addresses(traffic: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` IP addresses by request count per date and host, with their share."""
    keys = ["date", "host"]
    counts = traffic.groupBy(*keys, "remote_ip").agg(request_count())
    totals = counts.groupBy(*keys).agg(F.sum("request_count").alias("total"))
    share = col("request_count") / col("total")
    return (
        top_per_group(counts, keys, [desc("request_count"), "remote_ip"], top_n)
        .join(totals, keys)
        .select(*keys, "remote_ip", "rank", "request_count", share.alias("share"))
    )


def compute_peak_rates(
    requests: DataFrame, limit: int = 30, window_seconds: int = 60
) -> DataFrame:
    """Compute each IP's peak sliding-window request count and its requests over the rate limit."""
    per_second = (
        _filter_has_ip_and_timestamp(requests)
        .groupBy("remote_ip", "timestamp")
        .agg(request_count())
    )
    count = col("request_count")
    peak = first_peak("load", "timestamp")
    return (
        with_rolling_total(per_second, ["remote_ip"], count, window_seconds, "load")
        .groupBy("remote_ip")
        .agg(
            *sum_columns("request_count"),
            peak["height"].alias("peak_count"),
            peak["at"].alias("peak_at"),
            F.sum(when(col("load") > limit, count).otherwise(0)).alias(
                "over_limit_count"
            ),
        )
    )


def scanner_candidates(
    requests: DataFrame, rules: DataFrame, min_paths: int = 10
) -> DataFrame:
    """Find (date, IP) pairs where at least half the requests are 404s, across many distinct paths.

    ``listed`` indicates whether the IP address is already in the noise rules.
    """
    is_not_found = col("status") == 404
    listed_ips = get_rule_values(rules, "remote_ip").withColumn("listed", lit(True))
    candidates = (
        _filter_has_ip_and_timestamp(requests)
        .groupBy("date", "remote_ip")
        .agg(
            request_count(),
            count_if(is_not_found).alias("not_found_count"),
            count_distinct(when(is_not_found, col("path"))).alias("missing_path_count"),
            count_distinct("host").alias("host_count"),
        )
        .filter(2 * col("not_found_count") >= col("request_count"))
        .filter(col("missing_path_count") >= min_paths)
    )
    return candidates.join(listed_ips, "remote_ip", "left").select(
        *candidates.columns, isnotnull("listed").alias("listed")
    )


def _filter_has_ip_and_timestamp(requests: DataFrame) -> DataFrame:
    """Keep requests with an IP and a timestamp, including noise, which these analyses need."""
    return with_date_and_hour(requests.filter(isnotnull("remote_ip")))
