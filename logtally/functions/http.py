"""Expressions that classify and normalize HTTP request fields: client, host, page and status."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, regexp_replace, trim, when

from logtally.functions.columns import any_of
from logtally.settings import DEFAULT_NOISE, LoginPage, Noise

_ROBOT_WORDS = ("bot", "crawl", "spider")
_BROWSER_PREFIX = "mozilla/"
_MOBILE_WORDS = ("mobile", "tablet")


def is_real_traffic(noise: Noise = DEFAULT_NOISE) -> Column:
    """Return whether a request passes the IP address and user agent noise filters. Never null."""

    def is_allowed(column_name: str, denylist: tuple[str, ...]) -> Column:
        value = col(column_name)
        unlisted = ~value.isin(*denylist) if denylist else lit(True)
        return (
            value.isNull() | unlisted
            if noise.keep_unknown
            else value.isNotNull() & unlisted
        )

    return is_allowed("remote_ip", noise.addresses) & is_allowed(
        "user_agent", noise.agents
    )


def has_valid_host() -> Column:
    """Return whether the host contains a dot. This is a loose check, so IPv4 addresses pass."""
    return col("host").contains(".")


def is_page(page: LoginPage) -> Column:
    return (col("host") == page.host) & (col("path") == page.path)


def is_server_error() -> Column:
    return col("status").between(500, 599)


def is_denied() -> Column:
    return col("status").isin(401, 403)


def is_failed_login() -> Column:
    """Return whether a request, assumed to be to a login page, is a POST denied with 401 or 403."""
    return (col("method") == "POST") & is_denied()


def is_successful_login() -> Column:
    """Return whether a request, assumed to be to a login page, is a POST redirected with 302."""
    return (col("method") == "POST") & (col("status") == 302)


def normalize_account() -> Column:
    """Return the signed-in user's ``email``, trimmed and lowercased; null if missing or blank."""
    return nullif(lower(trim("email")), lit(""))


def normalize_host() -> Column:
    """Trim and lowercase the host, and strip any port or trailing dot."""
    return regexp_replace(lower(trim("host")), r"\.?(?::[0-9]+)?\z", "")


def classify_user_agent() -> Column:
    """Classify the self-reported user agent as robot, tool, mobile or desktop."""
    agent = lower("user_agent")
    return (
        when(any_of(map(agent.contains, _ROBOT_WORDS)), "robot")
        .when(~agent.startswith(_BROWSER_PREFIX), "tool")
        .when(any_of(map(agent.contains, _MOBILE_WORDS)), "mobile")
        .otherwise("desktop")
    )
