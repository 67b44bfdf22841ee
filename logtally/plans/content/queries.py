"""Content queries over the archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.content import caching, funnel, navigation, paths
from logtally.plans.inputs import read_archived_requests, read_archived_traffic


def top_paths_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's 20 most requested paths, with distinct client counts and total bytes."""
    return paths.find_top_paths(read_archived_traffic(spark, data_dir))


def path_folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's request and byte totals by folder, up to three levels deep."""
    return paths.compute_folder_totals(read_archived_traffic(spark, data_dir))


def broken_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously working paths that are still requested but now return 404."""
    return paths.broken_paths(read_archived_traffic(spark, data_dir))


def query_param_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts and value cardinality for each host's query parameters."""
    return paths.compute_parameter_usage(read_archived_traffic(spark, data_dir))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests into visits, with a 30-minute inactivity timeout."""
    return navigation.sessionize_visits(read_archived_traffic(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transition counts and shares for each host."""
    return navigation.compute_page_transitions(read_archived_traffic(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host's pages by PageRank over visitors' page transitions."""
    return navigation.page_importance(read_archived_traffic(spark, data_dir))


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's conversion funnel from the home page through its application forms."""
    return funnel.compute_funnel(
        read_archived_traffic(spark, data_dir), funnel.application_steps()
    )


def proxy_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests and bytes that a proxy cache would have saved each host."""
    return caching.compute_cache_savings(read_archived_requests(spark, data_dir))
