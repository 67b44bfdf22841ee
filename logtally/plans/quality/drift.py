"""Day-over-day drift detection for log columns.

Lines are parsed by position, so a change in the fields a proxy logs raises no error. Instead, it
shows up as a spike in a column's null count, new value count or drift.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from logtally.functions.columns import create_named_map, sum_or_zero
from logtally.functions.files import file_day
from logtally.operators.joins import join_lookup
from logtally.schema import LOG_COLUMNS
from logtally.workspace import materialized

_PROFILE_KEYS = ["file_day", "column_name"]


def compute_column_drift(records: DataFrame) -> DataFrame:
    """Profile each log column except the timestamp per ``file_day`` and compute its daily drift.

    ``new_count`` is the number of distinct values absent from the previous day with records.
    ``drift`` is the total variation distance between the two days' value distributions: the
    fraction of rows that would have to change for them to match. Increases and decreases in
    relative frequency balance out, so summing the increases of the current day's values suffices.
    """
    fields = {
        name: col(name).cast("string") for name in LOG_COLUMNS if name != "timestamp"
    }
    unpivoted = explode(create_named_map(**fields)).alias("column_name", "value")
    counts = (
        records.select(file_day().alias("file_day"), unpivoted)
        .groupBy(*_PROFILE_KEYS, "value")
        .count()
    )
    counts = materialized(counts)
    column_window = Window.partitionBy("column_name").orderBy("file_day")
    daily_totals = counts.groupBy(*_PROFILE_KEYS).agg(F.sum("count").alias("row_count"))
    daily_totals = daily_totals.withColumn("day", row_number().over(column_window))

    # Counts are pre-aggregated to one row per value and day, so frequent values cause no skew.
    value_window = Window.partitionBy("column_name", "value").orderBy("day")
    count = col("count")
    day = col("day")
    is_not_null = isnotnull("value")
    share = count / col("row_count")
    prev_share = when(
        lag(day).over(value_window) == day - 1, lag(share).over(value_window)
    ).otherwise(0.0)
    most_frequent = F.min(when(is_not_null, struct((-count).alias("rarity"), "value")))
    return (
        join_lookup(counts, daily_totals, _PROFILE_KEYS)
        .withColumn("before", prev_share)
        .groupBy(*_PROFILE_KEYS, "row_count", "day")
        .agg(
            sum_or_zero(when(~is_not_null, count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
            when(day > 1, count_if(is_not_null & (col("before") == 0))).alias(
                "new_count"
            ),
            when(day > 1, F.sum(greatest(share - col("before"), lit(0.0)))).alias(
                "drift"
            ),
        )
        .drop("day")
    )
