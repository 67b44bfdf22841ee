"""Visitor metrics per host. Visitors are identified by IP address."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from logtally.functions.columns import sum_or_zero
from logtally.functions.http import classify_user_agent
from logtally.functions.measures import address_count, request_count
from logtally.operators.overlap import find_overlapping_sets


def count_daily_visitors(traffic: DataFrame) -> DataFrame:
    """Compute exact daily, new and rolling seven-day distinct visitor counts per date and host.

    Each active date covers the interval until the visitor's next one, capped at seven days. A
    visitor's intervals never overlap, so the rolling distinct count reduces to a sum.
    """
    visitor_window = Window.partitionBy("host", "remote_ip").orderBy("date")
    days_covered = least(datediff(lead("date").over(visitor_window), "date"), lit(7))
    is_visit_date = col("age") == 0
    visitor_count = col("count")
    return (
        traffic.select("host", "remote_ip", "date")
        .distinct()
        .withColumns(
            {"new": lag("date").over(visitor_window).isNull(), "days": days_covered}
        )
        .groupBy("host", "date", "new", "days")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("date", "age").alias("date"), "host")
        .agg(
            sum_or_zero(when(is_visit_date, visitor_count)).alias("visitor_count"),
            sum_or_zero(when(is_visit_date & col("new"), visitor_count)).alias(
                "new_visitor_count"
            ),
            sum_or_zero(visitor_count).alias("visitor_count_7d"),
        )
        .filter(col("visitor_count") > 0)
    )


def build_retention_cohorts(
    traffic: DataFrame, first_day: date, num_weeks: int
) -> DataFrame:
    """Group each host's visitors into cohorts by first active week and compute weekly retention.

    Weeks start at ``first_day``, and requests outside the ``num_weeks`` range are ignored.
    Visitors with the same set of active weeks are pre-aggregated before the explode.
    """
    last_day = first_day + timedelta(weeks=num_weeks, days=-1)
    week_index = floor(datediff("date", lit(first_day)) / 7).cast("int")
    first_week = col("weeks")[0]
    visitor_count = col("count")
    cohort_week = date_add(lit(first_day), 7 * first_week).alias("cohort_week")
    retained = when(
        array_contains("weeks", first_week + col("weeks_later")), visitor_count
    )
    return (
        traffic.filter(col("date").between(first_day, last_day))
        .select("host", "remote_ip", week_index.alias("week"))
        .distinct()
        .groupBy("host", "remote_ip")
        .agg(sort_array(collect_list("week")).alias("weeks"))
        .groupBy("host", "weeks")
        .count()
        .withColumn(
            "weeks_later", explode(sequence(lit(0), num_weeks - 1 - first_week))
        )
        .groupBy("host", cohort_week, "weeks_later")
        .agg(
            F.sum(visitor_count).alias("cohort_size"),
            sum_or_zero(retained).alias("active_count"),
        )
        .withColumn("share", col("active_count") / col("cohort_size"))
    )


def count_by_agent_type(traffic: DataFrame) -> DataFrame:
    """Count requests and IP addresses per host and user agent type."""
    host_total = F.sum("request_count").over(Window.partitionBy("host"))
    return (
        traffic.groupBy("host", classify_user_agent().alias("kind"))
        .agg(request_count(), address_count())
        .withColumn("share", col("request_count") / host_total)
    )


def compute_audience_overlap(traffic: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute Jaccard similarity for host pairs with at least ``min_shared`` visitors in common."""
    audiences = traffic.select(
        col("host").alias("set_id"), col("remote_ip").alias("member")
    )
    union_size = col("size_a") + col("size_b") - col("shared_count")
    return find_overlapping_sets(audiences, min_shared).select(
        col("set_a").alias("host_a"),
        col("set_b").alias("host_b"),
        "shared_count",
        (col("shared_count") / union_size).alias("jaccard"),
    )
