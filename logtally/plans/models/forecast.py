"""Forecast each host's daily request count one week ahead.

The model fits separate levels for weekdays and weekends, plus a day-of-week effect with shrinkage.
Counts are square-root transformed, which roughly stabilises the variance and puts the mean near
the median count, the optimal prediction under absolute error.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    median,
    sqrt,
    try_divide,
    weekday,
    when,
)

from logtally.plans.traffic.rhythm import build_daily_series

# Exponential decay: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.8
# Clip days to this many median absolute deviations from the median to limit the impact of spikes.
_MAX_DEVIATIONS = 2.5
# Standard deviation of the square root of a Poisson count.
_MIN_DEVIATION = 0.5


def forecast_next_week(
    daily_counts: DataFrame, first_day: date, last_day: date, min_days: int = 7
) -> DataFrame:
    """Return the ``forecast`` for the seven days after ``last_day``, trained on the days up to it.

    ``daily_counts`` is the output of ``count_by_host_and_date``. Only hosts with traffic on at
    least ``min_days`` of the training days are forecast.
    """
    if (last_day - first_day).days < 6:
        raise ValueError("a forecast needs at least a week to learn from")
    history = build_daily_series(
        daily_counts, first_day, last_day, min_days
    ).withColumns(
        {
            "root": sqrt("request_count"),
            "weeks_ago": floor(datediff(lit(last_day), "date") / 7),
            "weekday": weekday("date"),
            "weekend": weekday("date") >= 5,
        }
    )
    fitted = _with_weekday_effect(_with_level(_filter_comparable_weeks(history)))
    forecast = F.pow(greatest(col("level") + col("effect"), lit(0)), 2)
    return fitted.filter(col("weeks_ago") == 0).select(
        "host", date_add("date", 7).alias("date"), forecast.alias("forecast")
    )


def with_actual_counts(forecasts: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Add the observed request count for each forecast date as ``actual_count``."""
    return forecasts.join(daily_counts, ["host", "date"], "left").select(
        *forecasts.columns, coalesce("request_count", lit(0)).alias("actual_count")
    )


def _filter_comparable_weeks(history: DataFrame) -> DataFrame:
    """Drop weeks whose volume differs from the latest week's by over 4x, plus a noise margin.

    This excludes history from before a level shift, such as a host's launch or retirement.
    """
    week_level = col("week_level")
    latest_level = F.max(when(col("weeks_ago") == 0, week_level)).over(
        Window.partitionBy("host")
    )
    margin = 6 * _MIN_DEVIATION
    return (
        history.withColumn(
            "week_level", median("root").over(Window.partitionBy("host", "weeks_ago"))
        )
        .withColumn(
            "comparable",
            greatest(week_level, latest_level)
            <= 2 * least(week_level, latest_level) + margin,
        )
        .filter("comparable")
    )


def _with_level(history: DataFrame) -> DataFrame:
    """Add the host's weekday or weekend ``level`` and each day's clipped ``residual`` from it."""
    day_type_window = Window.partitionBy("host", "weekend")
    deviation = col("root") - col("usual")
    median_abs_deviation = median(F.abs(deviation)).over(Window.partitionBy("host"))
    weight = F.pow(lit(_WEEKLY_DECAY), "weeks_ago")
    adjustment = F.sum(weight * col("clipped")).over(day_type_window) / F.sum(
        weight
    ).over(day_type_window)
    return (
        history.withColumn("usual", median("root").over(day_type_window))
        .withColumn(
            "limit",
            _MAX_DEVIATIONS * greatest(median_abs_deviation, lit(_MIN_DEVIATION)),
        )
        .withColumn("clipped", greatest(-col("limit"), least("limit", deviation)))
        .withColumn("level", col("usual") + adjustment)
        .withColumn("residual", col("usual") + col("clipped") - col("level"))
    )


def _with_weekday_effect(history: DataFrame) -> DataFrame:
    """Add ``effect``: the mean residual per day of week, shrunk by the noise share of variance."""
    host_window = Window.partitionBy("host")
    weekday_mean = col("weekday_mean")
    between_variance = F.sum(weekday_mean**2).over(host_window) / (7 - 2)
    within_variance = try_divide(
        F.sum((col("residual") - weekday_mean) ** 2).over(host_window),
        count("*").over(host_window) - 7,
    )
    shrinkage_factor = greatest(
        1 - try_divide(within_variance, between_variance), lit(0)
    )
    return history.withColumn(
        "weekday_mean", avg("residual").over(Window.partitionBy("host", "weekday"))
    ).withColumn("effect", shrinkage_factor * weekday_mean)
