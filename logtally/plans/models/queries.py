"""Queries that train and apply models on the archived requests in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.inputs import read_archived_requests, read_archived_traffic
from logtally.plans.models import clusters, forecast, oddities, robots, routes
from logtally.plans.traffic.rhythm import count_by_host_and_date
from logtally.sources.tables import read_table
from logtally.workspace import materialized


def automated_address_classifier(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = datetime(2024, 3, 7)
) -> DataFrame:
    """Score how likely each IP is a robot, even one spoofing a browser, for the noise list."""
    labels = read_table(spark, data_dir, "address_labels")
    return robots.predict_robot_scores(
        read_archived_requests(spark, data_dir), labels, hold_out_from
    )


def host_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 22),
    last_day: date = date(2024, 2, 18),
) -> DataFrame:
    """Return forecast and actual daily requests per host for the week after the training period."""
    daily_counts = materialized(
        count_by_host_and_date(read_archived_traffic(spark, data_dir))
    )
    forecasts = forecast.forecast_next_week(daily_counts, first_day, last_day)
    return forecast.with_actual_counts(forecasts, daily_counts)


def host_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form three host clusters by hourly profile (e.g. office hours) to plan shared capacity."""
    return clusters.cluster_host_profiles(read_archived_traffic(spark, data_dir))


def path_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each host's route templates and count requests per route rather than per ID."""
    return routes.discover_route_templates(read_archived_traffic(spark, data_dir))


def unusual_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's 20 most anomalous request patterns, with reasons, for security review."""
    return oddities.rank_unusual_requests(read_archived_traffic(spark, data_dir))
