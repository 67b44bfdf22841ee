"""Approximate and sampling queries over the archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.sampling import sample_per_group
from logtally.plans.estimates import sketches
from logtally.plans.inputs import read_archived_traffic
from logtally.schema import LOG_COLUMNS
from logtally.workspace import new_run_folder


def approx_host_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct clients per host from stored daily sketches."""
    sketch_store = sketches.VisitorSketchStore(spark, new_run_folder(spark, "visitors"))
    sketch_store.store(read_archived_traffic(spark, data_dir))
    return sketch_store.estimates()


def approx_request_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-time quantiles over the whole archive, per host and overall ('*')."""
    return sketches.estimate_request_time_quantiles(
        read_archived_traffic(spark, data_dir)
    )


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs (at least 0.2% of all requests) as candidates for caching."""
    return sketches.find_heavy_hitter_urls(read_archived_traffic(spark, data_dir))


def request_sample_by_host(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Randomly sample each host's requests, as a preview before requesting its full extract."""
    requests = read_archived_traffic(spark, data_dir).select(*LOG_COLUMNS)
    sample = sample_per_group(requests, ["host"], size, seed)
    return sample.withColumnRenamed("group_size", "host_request_count")
