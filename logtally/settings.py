"""Organisation-specific settings. Every job takes these as arguments."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Noise:
    """Internal automated clients to exclude from reports.

    Requests with no IP address or no user agent cannot be distinguished from noise and are also
    excluded, unless ``keep_unknown`` is set.
    """

    addresses: tuple[str, ...] = ()
    agents: tuple[str, ...] = ()
    keep_unknown: bool = False


@dataclass(frozen=True)
class LoginPage:
    """A page whose requests are audited, and the name under which the audit is stored."""

    audit_name: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.audit_name):
            raise ValueError(f"{self.audit_name!r} cannot name a stored audit")


# The internal vulnerability scanner, the uptime monitor and the finance system's login page.
SCANNER_ADDRESS = "10.6.20.97"
MONITOR_AGENT = "monitor-bot/1.0"
DEFAULT_NOISE = Noise(addresses=(SCANNER_ADDRESS,), agents=(MONITOR_AGENT,))
FINANCE_LOGIN = LoginPage("finance_logins", "finance.example.org", "/OA_HTML/AppsLogin")

# Session timeout: a visit ends when the client has been inactive for longer than this.
VISIT_GAP_SECONDS = 1800

# The environment variable that holds the secret used to pseudonymise exports.
SECRET_ENV_VAR = "LOGTALLY_EXPORT_SECRET"
