"""Host health queries over the archived requests in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.health import availability, responses
from logtally.plans.inputs import read_archived_requests, read_archived_traffic


def host_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily host report with status classes, error rate and bytes served."""
    return responses.compute_daily_status(read_archived_traffic(spark, data_dir))


def host_request_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily response-time percentiles per host, for comparison against SLOs."""
    return responses.compute_daily_percentiles(read_archived_traffic(spark, data_dir))


def host_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's peak concurrency, including noise traffic, for capacity planning."""
    return availability.compute_peak_concurrency(
        read_archived_requests(spark, data_dir)
    )


def monitor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's outages as detected by the uptime monitor."""
    return availability.detect_outages(read_archived_requests(spark, data_dir))
