"""Aggregate expressions shared across reports, aliased to their standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from logtally.functions.columns import column, sum_or_zero


def request_count() -> Column:
    return count("*").alias("request_count")


def address_count() -> Column:
    return count_distinct("remote_ip").alias("address_count")


def bytes_total() -> Column:
    return sum_or_zero("bytes_sent").alias("bytes_total")


def time_range(min_alias: str, max_alias: str) -> list[Column]:
    """Return the earliest and latest non-null timestamps."""
    return [F.min("timestamp").alias(min_alias), F.max("timestamp").alias(max_alias)]


def sum_columns(*names: str) -> list[Column]:
    """Sum pre-aggregated columns, preserving their names."""
    return [F.sum(name).alias(name) for name in names]


def first_peak(value: Column | str, position: Column | str) -> Column:
    """Return a struct of the maximum value (``height``) and its earliest position (``at``)."""
    peak = F.min(struct((-column(value)).alias("depth"), column(position).alias("at")))
    return struct((-peak["depth"]).alias("height"), peak["at"].alias("at"))
