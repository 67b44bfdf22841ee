"""Filters that select the requests included in reports. String comparisons are always exact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, trim

from logtally.functions.clock import to_date
from logtally.functions.http import normalize_account, has_valid_host, is_real_traffic
from logtally.settings import DEFAULT_NOISE, Noise


def filter_out_noise(requests: DataFrame, noise: Noise = DEFAULT_NOISE) -> DataFrame:
    return requests.filter(is_real_traffic(noise))


def filter_valid_hosts(requests: DataFrame) -> DataFrame:
    return requests.filter(has_valid_host())


def filter_valid_timestamps(requests: DataFrame) -> DataFrame:
    return requests.filter(col("timestamp").isNotNull())


def with_date_and_hour(requests: DataFrame) -> DataFrame:
    """Derive ``date`` and ``hour`` from ``timestamp``, dropping requests where it is null."""
    return filter_valid_timestamps(requests).withColumns(
        {"date": to_date("timestamp"), "hour": hour("timestamp")}
    )


def filter_valid_traffic(
    requests: DataFrame, noise: Noise = DEFAULT_NOISE
) -> DataFrame:
    """Keep the requests used in traffic metrics: non-noise, with a valid host and timestamp.

    ``date`` and ``hour`` are derived from the timestamp and may differ from the source file's.
    """
    return with_date_and_hour(filter_valid_hosts(filter_out_noise(requests, noise)))


def filter_signed_in(requests: DataFrame) -> DataFrame:
    """Keep requests from signed-in users and add the normalized ``account`` column."""
    return requests.filter(trim("email") != "").withColumn(
        "account", normalize_account()
    )
