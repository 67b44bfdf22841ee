"""Skew-tolerant running and rolling aggregates per key.

A window partitioned by key alone would sort all requests of a busy host or gateway in one task.
These operators split each key's rows into slices, process the slices in parallel, and carry only
one partial aggregate per slice forward to later slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    sequence,
)

from logtally.functions.clock import to_epoch_seconds
from logtally.operators.joins import join_lookup

_SLICE_SECONDS = 3600
_SLICE_WIDTH = 4096


def with_running_total(
    df: DataFrame, keys: Sequence[str], position: Column, value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over the key's rows up to this row's integer ``position``."""
    return _with_running_aggregate(
        df, keys, position, value, output_col, F.sum, _null_safe_add
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` among the key's rows strictly before this row's ``timestamp``.

    If ``value`` is a struct whose first field is the timestamp, this is a backward as-of lookup.
    """
    position = to_epoch_seconds("timestamp")
    return _with_running_aggregate(
        df, keys, position, value, output_col, F.max, greatest, inclusive=False
    )


def with_following_min(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the minimum ``value`` among the key's rows at or after this row's ``timestamp``.

    If ``value`` sorts by timestamp first and is null on rows that should not match, this is a
    forward as-of lookup.
    """
    return _with_running_aggregate(
        df, keys, -to_epoch_seconds("timestamp"), value, output_col, F.min, least
    )


def with_rolling_total(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    window_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the per-key sum of ``value`` over the trailing ``window_seconds``, including this row.

    ``df`` has one row per key and ``timestamp``. Rows near the end of a slice are replicated into
    the next one, so that each slice can be summed independently.
    """
    width = max(_SLICE_SECONDS, window_seconds)
    row_slice = floor(col("_at") / width)
    last_slice = floor((col("_at") + window_seconds - 1) / width)
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_at")
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        df.withColumn("_at", to_epoch_seconds("timestamp"))
        .withColumn("_slice", explode(sequence(row_slice, last_slice)))
        .withColumn(output_col, F.sum(value).over(window))
        .filter(col("_slice") == row_slice)
        .drop("_at", "_slice")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    output_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add a running aggregate, computed per slice and combined with that of all earlier slices."""
    sliced = df.withColumns(
        {"_at": position, "_slice": floor(position / _SLICE_WIDTH), "_value": value}
    )
    frame_bounds = Window.unboundedPreceding, 0 if inclusive else -1
    slice_window = (
        Window.partitionBy(*keys, "_slice").orderBy("_at").rangeBetween(*frame_bounds)
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced.groupBy(*keys, "_slice")
        .agg(aggregate("_value").alias("_value"))
        .select(
            *keys, "_slice", aggregate("_value").over(prefix_window).alias("_carried")
        )
    )
    local_aggregates = sliced.withColumn(
        "_local", aggregate("_value").over(slice_window)
    )
    return join_lookup(local_aggregates, prefix_aggregates, [*keys, "_slice"]).select(
        *df.columns, combine(col("_local"), col("_carried")).alias(output_col)
    )
