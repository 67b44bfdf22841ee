"""Per-host traffic time series. Rows per host are bounded by the date range, not traffic volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    median,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    weekday,
)

from logtally.functions.clock import HOUR_SECONDS, add_seconds
from logtally.functions.columns import evaluate_once
from logtally.functions.files import file_hour
from logtally.functions.measures import request_count, sum_columns
from logtally.workspace import materialized

_HOURS_PER_WEEK = 7 * 24


def count_by_host_and_date(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("host", "date").agg(request_count())


def build_daily_series(
    counts: DataFrame, first_day: date, last_day: date, min_days: int
) -> DataFrame:
    """Zero-fill ``count_by_host_and_date`` output for hosts with ``min_days`` or more active days."""
    counts_by_date = map_from_entries(collect_list(struct("date", "request_count")))
    filled_count = coalesce(try_element_at("by_date", "date"), lit(0))
    return (
        counts.filter(col("date").between(first_day, last_day))
        .groupBy("host")
        .agg(counts_by_date.alias("by_date"))
        .filter(size("by_date") >= min_days)
        .withColumn("date", explode(sequence(lit(first_day), lit(last_day))))
        .select("host", "date", filled_count.alias("request_count"))
    )


def build_hourly_series(
    traffic: DataFrame,
    logs: DataFrame,
    first_day: date,
    last_day: date,
    min_days: int = 7,
) -> DataFrame:
    """Return zero-filled hourly counts and rolling 24-hour sums per host.

    Only hosts active on at least ``min_days`` dates are included. ``file_present`` distinguishes
    an hour with no traffic from one whose ``file_name`` is missing from ``logs``.
    """
    slot = datediff("date", lit(first_day)) * 24 + col("hour")
    last_slot = (last_day - first_day).days * 24 + 23
    counts = materialized(
        traffic.filter(col("date").between(first_day, last_day))
        .groupBy("host", "date", slot.alias("slot"))
        .agg(request_count())
    )
    host_hour_grid = (
        counts.groupBy("host")
        .agg(count_distinct("date").alias("days"))
        .filter(col("days") >= min_days)
        .select("host", explode(sequence(lit(0), lit(last_slot))).alias("slot"))
    )
    files = logs.select("file_name").distinct()
    files = files.withColumn("hour_start", evaluate_once(file_hour()))
    hour_start = add_seconds(
        lit(first_day).cast("timestamp_ntz"), col("slot") * HOUR_SECONDS
    )
    window_24h = Window.partitionBy("host").orderBy("slot").rowsBetween(-23, 0)
    return (
        host_hour_grid.join(counts, ["host", "slot"], "left")
        .fillna(0, "request_count")
        .withColumns(
            {
                "hour_start": hour_start,
                "count_24h": F.sum("request_count").over(window_24h),
            }
        )
        .join(files, "hour_start", "left")
        .withColumn("file_present", isnotnull("file_name"))
        .select("host", "hour_start", "request_count", "count_24h", "file_present")
    )


def find_anomalous_days(
    traffic: DataFrame,
    first_day: date,
    last_day: date,
    min_days: int = 7,
    min_spread: float = 5.0,
    max_score: float = 5.0,
) -> DataFrame:
    """Find outliers in each host's daily counts, using separate weekday and weekend baselines.

    The baseline is the median and the spread is the median absolute deviation (MAD), so a spike
    cannot skew them. ``min_spread`` is a floor that prevents false positives on low-traffic hosts.
    """
    baseline_window = Window.partitionBy("host", "weekend")
    deviation = col("request_count") - col("usual_count")
    spread = greatest(median(F.abs(deviation)).over(baseline_window), lit(min_spread))
    return (
        build_daily_series(
            count_by_host_and_date(traffic), first_day, last_day, min_days
        )
        .withColumn("weekend", weekday("date") >= 5)
        .withColumn("usual_count", median("request_count").over(baseline_window))
        .withColumn("score", deviation / spread)
        .filter(F.abs("score") > max_score)
        .drop("weekend")
    )


def find_quiet_hours(
    traffic: DataFrame, first_day: date, last_day: date, hours: int = 4
) -> DataFrame:
    """Find each host's lowest-traffic window of the week, breaking ties by earliest start.

    ``weekday`` (1 is Monday) and ``hour`` give the window start. It may wrap from Sunday to Monday.
    A sliding sum can only decrease when an hour with requests leaves the window, so only those
    starts and the first hour of the week are evaluated. This keeps sparse hosts cheap to process.
    """
    next_slots = transform(
        map_keys("counts"), lambda slot: (slot + 1) % _HOURS_PER_WEEK
    )
    candidate_starts = array_prepend(next_slots, 0)

    def summarize_window(start: Column) -> Column:
        slots = ((start + offset) % _HOURS_PER_WEEK for offset in range(hours))
        counts = (coalesce(try_element_at("counts", slot), lit(0)) for slot in slots)
        return struct(sum(counts).alias("count"), start.alias("start"))

    window_start = col("quietest.start")
    return (
        traffic.filter(col("date").between(first_day, last_day))
        .groupBy("host", (weekday("date") * 24 + col("hour")).alias("slot"))
        .agg(request_count())
        .groupBy("host")
        .agg(
            map_from_entries(collect_list(struct("slot", "request_count"))).alias(
                "counts"
            ),
            *sum_columns("request_count"),
        )
        .withColumn(
            "quietest", array_min(transform(candidate_starts, summarize_window))
        )
        .select(
            "host",
            (floor(window_start / 24) + 1).cast("int").alias("weekday"),
            (window_start % 24).alias("hour"),
            col("quietest.count").alias("window_count"),
            "request_count",
        )
    )
