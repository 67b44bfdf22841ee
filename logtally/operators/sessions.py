"""Sessionization of each key's events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from logtally.functions.clock import period_number, add_seconds


def aggregate_to_spans(
    events: DataFrame, keys: Sequence[str], gap_seconds: int, *measures: Column
) -> DataFrame:
    """Aggregate events into spans with ``started_at``, ``ended_at`` and the given ``measures``.

    Events in one tumbling window of ``gap_seconds`` always share a session, so they are
    pre-aggregated before the shuffle. With a 30-minute gap, a key has at most 48 spans a day.
    """
    return (
        events.groupBy(*keys, period_number("timestamp", gap_seconds).alias("_period"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            *measures
        )
        .drop("_period")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, *measures: Column
) -> DataFrame:
    """Merge each key's spans into sessions if they overlap or are at most ``gap_seconds`` apart.

    Sessions are themselves spans, so stored sessions can be merged with late-arriving spans.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = count_if("_after_gap").over(window)
    return (
        spans.withColumn(
            "_after_gap", col("started_at") > add_seconds(max_previous_end, gap_seconds)
        )
        .withColumn("_session", session_id)
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *measures
        )
        .drop("_session")
    )
