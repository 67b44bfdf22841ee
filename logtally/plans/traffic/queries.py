"""Entry points for traffic analyses of the archived logs in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.inputs import read_archived_requests, read_archived_traffic
from logtally.plans.traffic import audience, pollers, rhythm, volume
from logtally.sources.tables import read_table

FIRST_DAY = date(2024, 1, 22)
LAST_DAY = date(2024, 2, 26)


def host_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request counts by hour, day, month and overall, per host and for all hosts ('*')."""
    return volume.roll_up_counts(read_archived_traffic(spark, data_dir))


def top_hosts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hosts by request count, with their share and previous-day rank."""
    return volume.rank_top_hosts(read_archived_traffic(spark, data_dir))


def host_weekly_change(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2024, 1, 29),
    last_week: date = date(2024, 2, 19),
) -> DataFrame:
    """Compute week-over-week growth per host and identify hosts that became active or inactive."""
    return volume.compute_weekly_change(
        read_archived_traffic(spark, data_dir), first_week, last_week
    )


def host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged host name variants into sites and measure each site's non-noise traffic."""
    return volume.build_site_inventory(read_archived_requests(spark, data_dir))


def host_hourly_series(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Build gap-filled hourly series for charts, distinguishing zero traffic from missing files."""
    records = read_table(spark, data_dir, "access_records")
    return rhythm.build_hourly_series(
        read_archived_traffic(spark, data_dir), records, first_day, last_day
    )


def host_traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Find days on which a host's request count deviates sharply from its baseline."""
    return rhythm.find_anomalous_days(
        read_archived_traffic(spark, data_dir), first_day, last_day
    )


def host_quiet_hours(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = date(2024, 2, 25),
) -> DataFrame:
    """Find each host's lowest-traffic four-hour maintenance window over five full weeks."""
    return rhythm.find_quiet_hours(
        read_archived_traffic(spark, data_dir), first_day, last_day
    )


def host_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, new and rolling seven-day distinct visitors per host."""
    return audience.count_daily_visitors(read_archived_traffic(spark, data_dir))


def agent_kind_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each host's traffic by user agent type: bot, tool, mobile or desktop browser."""
    return audience.count_by_agent_type(read_archived_traffic(spark, data_dir))


def host_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host pairs with shared visitors, which may indicate merge candidates or dependencies."""
    return audience.compute_audience_overlap(read_archived_traffic(spark, data_dir))


def visitor_retention_cohorts(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_DAY, weeks: int = 5
) -> DataFrame:
    """Compute weekly visitor retention per host, with cohorts based on the first active week."""
    return audience.build_retention_cohorts(
        read_archived_traffic(spark, data_dir), first_day, weeks
    )


def periodic_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periodic callers that inflate request counts, as candidates for the noise rules."""
    return pollers.periodic_callers(read_archived_traffic(spark, data_dir))
