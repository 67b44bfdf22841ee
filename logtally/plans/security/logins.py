"""Login page analyses: failed login streaks and account attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    struct,
    when,
)

from logtally.functions.clock import add_seconds
from logtally.functions.http import (
    normalize_account,
    is_failed_login,
    is_page,
    is_successful_login,
)
from logtally.functions.measures import sum_columns
from logtally.operators.filters import filter_valid_timestamps
from logtally.operators.joins import join_lookup
from logtally.operators.sessions import merge_spans, aggregate_to_spans
from logtally.operators.timeline import with_following_min
from logtally.settings import FINANCE_LOGIN, LoginPage
from logtally.workspace import materialized


def find_failure_streaks(
    requests: DataFrame,
    targets: DataFrame,
    min_failures: int = 5,
    gap_seconds: int = 600,
) -> DataFrame:
    """Find failed login streaks per IP and audited host, and any successful login that ends them.

    A streak ends on a success or a gap longer than ``gap_seconds``. Within the same second,
    failures are ordered first. Failures are grouped by the next success, then sessionized by gap.
    """
    client_keys = ["host", "remote_ip"]
    attempts = (
        filter_valid_timestamps(requests)
        .filter(isnotnull("remote_ip") & (is_failed_login() | is_successful_login()))
        .join(targets, ["host", "path"], "left_semi")
        .groupBy(*client_keys, "timestamp")
        .agg(
            count_if(is_failed_login()).alias("failure_count"),
            bool_or(is_successful_login()).alias("succeeded"),
        )
    )
    success_time = when(col("succeeded"), col("timestamp"))
    failures = with_following_min(
        materialized(attempts), client_keys, success_time, "next_success"
    ).filter(col("failure_count") > 0)
    keys = [*client_keys, "next_success"]
    aggs = sum_columns("failure_count")
    streaks = merge_spans(
        aggregate_to_spans(failures, keys, gap_seconds, *aggs), keys, gap_seconds, *aggs
    )
    ended_in_success = col("next_success") <= add_seconds("ended_at", gap_seconds)
    return (
        streaks.filter(col("failure_count") >= min_failures)
        .withColumn("succeeded_at", when(ended_in_success, col("next_success")))
        .drop("next_success")
    )


def attribute_logins(
    requests: DataFrame, page: LoginPage = FINANCE_LOGIN, within_seconds: int = 600
) -> DataFrame:
    """Attribute each login page request to an ``account`` and record the ``basis`` for the match.

    A login request is usually logged before the user is authenticated. A request with an account
    keeps it (basis 'own'). Otherwise it gets the first account seen on the host from the same IP
    address and user agent in the next ``within_seconds`` (basis 'later').
    """
    client_keys = ["remote_ip", "user_agent"]
    host_requests = materialized(
        filter_valid_timestamps(requests.filter(col("host") == page.host))
        .withColumns({"account": normalize_account(), "login": is_page(page)})
        .filter(col("login") | isnotnull("account"))
        .select(*client_keys, "timestamp", "method", "status", "account", "login")
    )
    events = (
        host_requests.dropna(subset=client_keys)
        .groupBy(*client_keys, "timestamp")
        .agg(F.min("account").alias("account"), bool_or("login").alias("login"))
    )
    account_event = when(isnotnull("account"), struct("timestamp", "account"))
    inferred_accounts = (
        with_following_min(events, client_keys, account_event, "next")
        .filter("login")
        .filter(col("next.timestamp") <= add_seconds("timestamp", within_seconds))
        .select(*client_keys, "timestamp", col("next.account").alias("later"))
    )
    basis = when(isnotnull("account"), "own").when(isnotnull("later"), "later")
    return join_lookup(
        host_requests.filter("login"), inferred_accounts, [*client_keys, "timestamp"]
    ).select(
        "timestamp",
        "remote_ip",
        "method",
        "status",
        coalesce("account", "later").alias("account"),
        basis.otherwise("none").alias("basis"),
    )
