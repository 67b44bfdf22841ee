"""Transitions between consecutive events with the same key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from logtally.session import get_shuffle_partitions
from logtally.workspace import Store, materialized


def count_transitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_transition: Callable[[Column, Column], Column],
    store: Store = materialized,
) -> DataFrame:
    """Count transitions between a key's consecutive distinct events, as ``step`` and ``count``.

    An event is a struct of the ``keys`` and ``order_by`` columns. ``build_transition`` maps two
    consecutive events to a transition, or to null to skip the pair. ``df`` is read twice, so it
    should be materialized.

    Events are range-partitioned evenly, splitting a key if necessary, so even a key whose events
    share one timestamp is distributed. Events are paired within each range, and only the first
    and last are kept for pairing across range boundaries. Each task sorts one range, with at most
    one range per shuffle partition; ``bounded_tasks`` scales the partition count to the input.
    """
    previous = col("previous")
    event = col("event")
    same_key = previous.dropFields(*order_by) == event.dropFields(*order_by)
    transition = when(
        same_key & (previous != event), build_transition(previous, event)
    ).alias("step")
    first = when(previous.isNull(), event)
    last = when(col("is_last"), event)
    endpoints = struct("range", first.alias("first"), last.alias("last"))
    boundary = when(previous.isNull() | col("is_last"), endpoints).alias("border")
    # Range bounds are randomly sampled, so transitions and boundaries must share one evaluation.
    counts = store(
        _pair_events_within_ranges(df, keys, order_by)
        .groupBy(transition, boundary)
        .count()
    )
    # The unpartitioned window is safe because it only sees one row per range.
    cross_range_counts = (
        counts.filter(isnotnull("border"))
        .groupBy("border.range")
        .agg(F.max("border.first").alias("event"), F.max("border.last").alias("last"))
        .withColumn("previous", lag("last").over(Window.orderBy("range")))
        .select(transition, lit(1))
    )
    return (
        counts.drop("border")
        .union(cross_range_counts)
        .filter(isnotnull("step"))
        .groupBy("step")
        .agg(F.sum("count").alias("count"))
    )


def _pair_events_within_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each ``event`` with its ``range`` partition and the ``previous`` event in it."""
    # The order of the keys is irrelevant, and a leading hash is faster to compare than strings.
    sort_cols = ["_key_hash", *keys, *order_by]
    range_window = Window.partitionBy("range").orderBy(*sort_cols)
    event = struct(*keys, *order_by)
    # Without an explicit count, Spark would size ranges by compressed bytes, which puts too many
    # rows in a range when events are small.
    num_ranges = get_shuffle_partitions(df.sparkSession)
    return (
        df.select(*keys, *order_by)
        .withColumns({"_key_hash": xxhash64(*keys), "_origin": spark_partition_id()})
        .repartitionByRange(num_ranges, *sort_cols, "_origin")
        .withColumn("range", spark_partition_id())
        .repartitionById(num_ranges, "range")
        .select(
            "range",
            event.alias("event"),
            lag(event).over(range_window).alias("previous"),
            lead("range").over(range_window).isNull().alias("is_last"),
        )
    )
