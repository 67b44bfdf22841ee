"""Entry points for security analyses of the archived logs in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.inputs import read_archived_requests, read_archived_traffic
from logtally.plans.security import accounts, addresses, logins
from logtally.sources.tables import read_table


def network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, IP address and byte counts per source network."""
    records = read_table(spark, data_dir, "access_records")
    return addresses.network_traffic(
        records, read_table(spark, data_dir, "address_blocks")
    )


def address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP address to help identify those that need a full per-IP report."""
    return addresses.build_address_profiles(read_archived_requests(spark, data_dir))


def top_addresses_by_host_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three IP addresses by request count for each row of the daily host report."""
    return addresses.rank_top_addresses(read_archived_traffic(spark, data_dir))


def address_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's peak requests per minute and its count over a limit of 30 per minute."""
    return addresses.compute_peak_rates(read_archived_requests(spark, data_dir))


def scanner_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely scanner IP addresses and flag those already in the noise rules."""
    rules = read_table(spark, data_dir, "noise_rules")
    return addresses.scanner_candidates(read_archived_requests(spark, data_dir), rules)


def login_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more failed logins on audited pages, and whether success followed."""
    targets = read_table(spark, data_dir, "audit_targets")
    return logins.find_failure_streaks(read_archived_requests(spark, data_dir), targets)


def login_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each finance login page request to an account."""
    return logins.attribute_logins(read_archived_requests(spark, data_dir))


def account_access_review(
    spark: SparkSession, data_dir: str, dormant_before: datetime = datetime(2024, 2, 13)
) -> DataFrame:
    """Aggregate usage per account and host, and flag dormant access."""
    return accounts.build_access_review(
        read_archived_requests(spark, data_dir), dormant_before
    )


def account_new_addresses(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 2, 19)
) -> DataFrame:
    """Find existing accounts with requests from an IP address they had not used before."""
    return accounts.find_new_addresses(read_archived_requests(spark, data_dir), since)


def account_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared IPs, which may indicate shared devices or credentials."""
    return accounts.group_connected_accounts(
        read_table(spark, data_dir, "access_records")
    )


def incident_reach(
    spark: SparkSession, data_dir: str, address: str = "203.0.113.66"
) -> DataFrame:
    """Find the accounts and IP addresses within eight hops of a malicious IP address."""
    return accounts.incident_reach(
        read_table(spark, data_dir, "access_records"), address
    )
