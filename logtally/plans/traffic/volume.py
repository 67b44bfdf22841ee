"""Request counts across periods and hosts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    lpad,
    stack,
    substring_index,
    try_divide,
    when,
)

from logtally.functions.clock import week_start
from logtally.functions.columns import evaluate_once, create_named_map
from logtally.functions.http import is_real_traffic, normalize_host
from logtally.functions.measures import request_count, sum_columns
from logtally.operators.filters import filter_valid_timestamps
from logtally.operators.joins import join_lookup
from logtally.operators.ranking import top_per_group
from logtally.schema import ALL_HOSTS
from logtally.settings import DEFAULT_NOISE, Noise
from logtally.workspace import materialized


def roll_up_counts(traffic: DataFrame) -> DataFrame:
    """Count requests by hour, day, month and overall, per host and across all hosts.

    Requests are pre-aggregated by hour, so only the hourly counts are exploded to each grain.
    """
    day = col("date").cast("string")
    periods = create_named_map(
        hour=concat_ws(" ", day, lpad("hour", 2, "0")),
        day=day,
        month=substring_index(day, "-", 2),
        all=lit("all"),
    )
    return (
        traffic.groupBy("date", "hour", "host")
        .agg(request_count())
        .select(explode(periods).alias("grain", "period"), "host", "request_count")
        .withColumn("host", explode(array("host", lit(ALL_HOSTS))))
        .groupBy("grain", "period", "host")
        .agg(*sum_columns("request_count"))
    )


def rank_top_hosts(traffic: DataFrame, size: int = 10) -> DataFrame:
    """Return the top hosts per date, with their traffic share and previous-day rank.

    A date can have millions of guessed host names, so a full ranking is avoided. A top host's
    previous rank is computed by counting the hosts that sorted at or above it the day before.
    """
    counts = materialized(traffic.groupBy("date", "host").agg(request_count()))
    totals = counts.groupBy("date").agg(F.sum("request_count").alias("total"))
    top_hosts = top_per_group(counts, ["date"], [desc("request_count"), "host"], size)

    previous_counts = (
        top_hosts.select(date_sub("date", 1).alias("date"), "host")
        .join(counts, ["date", "host"])
        .toDF("date", "leader", "leader_count")
    )
    ranks_at_or_above = (col("request_count") > col("leader_count")) | (
        (col("request_count") == col("leader_count")) & (col("host") <= col("leader"))
    )
    previous_ranks = (
        join_lookup(counts, previous_counts, ["date"], "inner")
        .filter(ranks_at_or_above)
        .groupBy(date_add("date", 1).alias("date"), col("leader").alias("host"))
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    share = (col("request_count") / col("total")).alias("share")
    return (
        top_hosts.join(totals, "date")
        .join(previous_ranks, ["date", "host"], "left")
        .select("date", "host", "rank", "request_count", share, "previous_rank")
    )


def compute_weekly_change(
    traffic: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Compute the week-over-week change in requests per host. Both bounds must be Mondays."""
    week = col("week")
    count = col("count")
    zero = lit(0).cast("bigint")
    stacked_counts = stack(lit(2), week, count, zero, week + 7, zero, count)
    current = col("request_count")
    previous = col("previous_count")
    state = (
        when(previous == 0, "new").when(current == 0, "silent").otherwise("continuing")
    )
    return (
        traffic.filter(
            col("date").between(first_week - timedelta(7), last_week + timedelta(6))
        )
        .groupBy("host", week_start("date").alias("week"))
        .count()
        .select("host", stacked_counts)
        .toDF("host", "week_start", "request_count", "previous_count")
        .filter(col("week_start").between(first_week, last_week))
        .groupBy("week_start", "host")
        .agg(*sum_columns("request_count", "previous_count"))
        .withColumns(
            {"change_ratio": try_divide(current - previous, previous), "state": state}
        )
    )


def build_site_inventory(
    requests: DataFrame, noise: Noise = DEFAULT_NOISE
) -> DataFrame:
    """Count real and noise requests per site, grouping hosts by their normalized name.

    A site with noise but hardly any real requests is a candidate for decommissioning.
    """
    is_real = is_real_traffic(noise)
    real_timestamp = when(is_real, col("timestamp"))
    return (
        filter_valid_timestamps(requests)
        .groupBy("host")
        .agg(
            count_if(is_real).alias("real_count"),
            count_if(~is_real).alias("noise_count"),
            F.min(real_timestamp).alias("first_real_at"),
            F.max(real_timestamp).alias("last_real_at"),
        )
        .withColumn("site", evaluate_once(normalize_host()))
        .groupBy("site")
        .agg(
            F.count("*").alias("spelling_count"),
            *sum_columns("real_count", "noise_count"),
            F.min("first_real_at").alias("first_real_at"),
            F.max("last_real_at").alias("last_real_at"),
        )
        .filter(col("site").contains("."))
    )
