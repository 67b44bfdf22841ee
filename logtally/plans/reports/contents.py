"""Transformations and sort orders for the five reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from logtally.functions.http import is_page
from logtally.functions.measures import request_count
from logtally.operators.filters import filter_valid_traffic, filter_out_noise
from logtally.schema import LOG_COLUMNS
from logtally.settings import FINANCE_LOGIN, DEFAULT_NOISE, LoginPage, Noise

HOURLY_ORDER = ("date", "hour", "host")
TIME_ORDER = ("timestamp",)


def daily_order() -> list[Column]:
    """Return the daily sort order: date then request count descending, with host as tiebreaker."""
    return [desc("date"), desc("request_count"), asc("host")]


def daily_counts(requests: DataFrame, noise: Noise = DEFAULT_NOISE) -> DataFrame:
    return (
        filter_valid_traffic(requests, noise)
        .groupBy("date", "host")
        .agg(request_count())
    )


def hourly_counts(requests: DataFrame, noise: Noise = DEFAULT_NOISE) -> DataFrame:
    return filter_valid_traffic(requests, noise).groupBy("date", "hour", "host").count()


def filter_requests_by_ip(
    requests: DataFrame, ip_address: str, noise: Noise = DEFAULT_NOISE
) -> DataFrame:
    return (
        filter_out_noise(requests, noise)
        .filter(col("remote_ip") == ip_address)
        .select(*LOG_COLUMNS)
    )


def filter_requests_by_host(
    requests: DataFrame, host: str, noise: Noise = DEFAULT_NOISE
) -> DataFrame:
    return (
        filter_out_noise(requests, noise)
        .filter(col("host") == host)
        .select(*LOG_COLUMNS)
    )


def filter_login_requests(
    requests: DataFrame, page: LoginPage = FINANCE_LOGIN
) -> DataFrame:
    """Return all requests to the login page. Noise is kept because audits must be complete."""
    return requests.filter(is_page(page)).select(*LOG_COLUMNS)
