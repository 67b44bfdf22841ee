"""Detection of periodic callers, such as monitors and pollers not yet in the noise rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from logtally.functions.clock import to_epoch_seconds
from logtally.functions.columns import sum_or_zero
from logtally.functions.measures import request_count, sum_columns
from logtally.operators.joins import join_lookup
from logtally.operators.neighbours import count_transitions
from logtally.plans.content.navigation import VISITOR_KEYS
from logtally.task_sizes import bounded_tasks, even_joins
from logtally.workspace import intermediate_tables, materialized


def periodic_callers(
    traffic: DataFrame, min_period: int = 5, min_gaps: int = 10
) -> DataFrame:
    """Find callers with at least 80% of their request gaps within 10% of their median gap.

    A gap is the number of seconds between a caller's consecutive distinct timestamps, and the
    period is the lower median gap. Only a caller's gap histogram is ever sorted in a single task,
    and a year of data has fewer than 8,000 distinct gaps per caller. Requests without an IP
    address or user agent count only towards their host's total.

    ``traffic`` is scanned twice: to count requests and assign caller IDs, then to read the
    timestamps of callers with enough requests. Timestamps and gaps are then shuffled by
    ``caller_id`` instead of three string keys.
    """

    def compute_gap(previous: Column, current: Column) -> Column:
        return current.withField(
            "gap", current["second"] - previous["second"]
        ).dropFields("second")

    spark = traffic.sparkSession
    with bounded_tasks(traffic), even_joins(spark), intermediate_tables(spark) as store:
        callers = traffic.groupBy(*VISITOR_KEYS).agg(request_count())
        callers = store(callers.withColumn("caller_id", monotonically_increasing_id()))
        candidates = callers.filter(col("request_count") > min_gaps).dropna(
            subset=VISITOR_KEYS
        )

        events = traffic.select(
            *VISITOR_KEYS, to_epoch_seconds("timestamp").alias("second")
        )
        # A shuffle hash join holds one partition of callers per task and avoids sorting hot keys.
        events = join_lookup(
            events, candidates.hint("shuffle_hash"), VISITOR_KEYS, "inner"
        )
        events = store(events.select("caller_id", "second"))
        gap_histogram = count_transitions(
            events, ["caller_id"], ["second"], compute_gap, store
        ).select("step.*", "count")

        periodic_callers = _detect_periods(gap_histogram, min_period, min_gaps).join(
            candidates, "caller_id"
        )
        host_totals = (
            callers.groupBy("host")
            .agg(*sum_columns("request_count"))
            .toDF("host", "host_count")
        )
        metric_cols = "period_seconds", "gap_count", "regular_count", "request_count"
        share = (col("request_count") / col("host_count")).alias("host_share")
        return materialized(
            join_lookup(periodic_callers, host_totals, ["host"]).select(
                *VISITOR_KEYS, *metric_cols, share
            )
        )


def _detect_periods(
    gap_histogram: DataFrame, min_period: int, min_gaps: int
) -> DataFrame:
    """Return the period of each periodic ``caller_id``, given its ``count`` per ``gap``."""
    gap = col("gap")
    period = col("period_seconds")
    gap_count = col("gap_count")
    caller_window = Window.partitionBy("caller_id")
    is_at_or_above_median = 2 * col("so_far") >= gap_count
    is_regular = 10 * F.abs(gap - period) <= period
    # Apply the ordered window first so that all three window functions share one sort.
    return (
        gap_histogram.withColumn(
            "so_far", F.sum("count").over(caller_window.orderBy(gap))
        )
        .withColumn("gap_count", F.sum("count").over(caller_window))
        .filter(gap_count >= min_gaps)
        .withColumn("upper_gap", when(is_at_or_above_median, gap))
        .withColumn("period_seconds", F.min("upper_gap").over(caller_window))
        .groupBy("caller_id", period, gap_count)
        .agg(sum_or_zero(when(is_regular, col("count"))).alias("regular_count"))
        .filter((period >= min_period) & (5 * col("regular_count") >= 4 * gap_count))
    )
