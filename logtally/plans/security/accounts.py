"""Authenticated account activity: host access, source IPs and accounts linked by shared IPs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from logtally.functions.clock import (
    from_epoch_seconds,
    to_epoch_seconds,
    timestamp_ntz_literal,
)
from logtally.functions.http import is_denied
from logtally.functions.measures import first_peak, request_count, time_range
from logtally.operators.filters import (
    with_date_and_hour,
    filter_signed_in,
    filter_valid_timestamps,
    filter_valid_hosts,
)
from logtally.operators.graph import connected_components, compute_hop_distances
from logtally.operators.joins import join_lookup, with_group_aggregates
from logtally.operators.timeline import with_preceding_max
from logtally.workspace import materialized

# An IP address used by more accounts than this is treated as a gateway and does not link them.
MAX_ACCOUNTS_PER_ADDRESS = 5


def build_access_review(requests: DataFrame, dormant_before: datetime) -> DataFrame:
    """Aggregate usage per account and host, flagged ``dormant`` if last seen before the cutoff."""
    return (
        with_date_and_hour(filter_signed_in(filter_valid_hosts(requests)))
        .groupBy("account", "host")
        .agg(
            request_count(),
            count_if(is_denied()).alias("denied_count"),
            count_distinct("date").alias("active_days"),
            *time_range("first_seen", "last_seen"),
        )
        .withColumn("dormant", col("last_seen") < timestamp_ntz_literal(dormant_before))
    )


def find_new_addresses(requests: DataFrame, since: datetime) -> DataFrame:
    """Find IP addresses first used at or after ``since`` by accounts seen before that time.

    ``previous_at`` and ``previous_ip`` identify the account's preceding request. For that lookup,
    the history before ``since`` is reduced to each account's latest request.
    """
    activity = filter_valid_timestamps(
        filter_signed_in(requests.filter(isnotnull("remote_ip")))
    )
    recent_time = when(
        col("timestamp") >= timestamp_ntz_literal(since), col("timestamp")
    )
    activity = materialized(
        activity.groupBy("account", "remote_ip", recent_time.alias("recent_time")).agg(
            F.max(to_epoch_seconds("timestamp")).alias("second"), request_count()
        )
    )
    history = activity.filter(isnull("recent_time"))
    new_ips = (
        activity.groupBy("account", "remote_ip")
        .agg(
            F.min("recent_time").alias("timestamp"),
            F.sum("request_count").alias("request_count"),
            bool_and(isnotnull("recent_time")).alias("new"),
        )
        .filter("new")
    )
    new_ips = join_lookup(
        new_ips, history.select("account").distinct(), ["account"], "left_semi"
    )

    latest = first_peak("second", "remote_ip")
    events = activity.groupBy("account", "recent_time").agg(
        from_epoch_seconds(latest["height"]).alias("timestamp"),
        latest["at"].alias("address"),
    )
    previous_events = with_preceding_max(
        events, ["account"], struct("timestamp", "address"), "previous"
    )
    return join_lookup(new_ips, previous_events, ["account", "timestamp"]).select(
        "account",
        "remote_ip",
        col("timestamp").alias("first_seen"),
        "request_count",
        col("previous.timestamp").alias("previous_at"),
        col("previous.address").alias("previous_ip"),
    )


def group_connected_accounts(
    records: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_ADDRESS
) -> DataFrame:
    """Group accounts into connected components based on shared IP addresses.

    Each group is labelled with its minimum account name. An address's ``owner`` is its minimum
    account, and its other accounts get an edge to that owner. The graph therefore contains only
    accounts, and only those that share an address.
    """
    account_ips = materialized(_build_account_address_edges(records))
    is_non_gateway = col("users") <= max_accounts
    edges = (
        account_ips.filter(is_non_gateway)
        .select("account", "owner")
        .toDF("source", "target")
    )
    members = (
        account_ips.groupBy("account")
        .agg(count_if(is_non_gateway & (col("account") == col("owner"))).alias("owned"))
        .join(
            connected_components(edges).toDF("account", "component"), "account", "left"
        )
        .select(
            "account", coalesce("component", "account").alias("group_name"), "owned"
        )
    )
    return with_group_aggregates(
        members, ["group_name"], account_count=count("*"), address_count=F.sum("owned")
    ).drop("owned")


def incident_reach(
    records: DataFrame,
    address: str,
    max_hops: int = 8,
    max_accounts: int = MAX_ACCOUNTS_PER_ADDRESS,
) -> DataFrame:
    """Return the accounts and IP addresses reachable from ``address``, with their hop distance.

    The traversal does not pass through gateways, but it may start at one.
    """

    def make_node(kind: str, name: Column) -> Column:
        return struct(lit(kind).alias("kind"), name.alias("name"))

    ip_node = make_node("address", col("remote_ip"))
    account_node = make_node("account", col("account"))
    edges = (
        _build_account_address_edges(records)
        .filter((col("users") <= max_accounts) | (col("remote_ip") == address))
        .select(
            stack(lit(2), ip_node, account_node, account_node, ip_node).alias(
                "source", "target"
            )
        )
    )
    origin = make_node("address", lit(address)).alias("node")
    start_nodes = records.sparkSession.range(1, numPartitions=1).select(origin)
    return compute_hop_distances(edges, start_nodes, max_hops).select(
        "node.kind", "node.name", "hops"
    )


def _build_account_address_edges(records: DataFrame) -> DataFrame:
    """Return distinct (account, IP) pairs with each IP's ``users`` count and ``owner``."""
    signed_in = filter_signed_in(records.filter(isnotnull("remote_ip")))
    edges = signed_in.select("account", "remote_ip").distinct()
    return with_group_aggregates(
        edges, ["remote_ip"], users=count("*"), owner=F.min("account")
    )
