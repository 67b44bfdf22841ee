"""Append-only streaming jobs for the request table and the audit trail."""

from pyspark.sql import DataFrame

from logtally.functions.files import file_date, to_safe_file_name
from logtally.plans.reports.audits import match_audit_targets
from logtally.streaming.runner import LiveTable, start_appending


def land_requests(
    requests: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Append each request exactly once, partitioned by its source file's ``log_date``."""
    return start_appending(
        requests.withColumn("log_date", file_date()), folder, "log_date", every
    )


def audit_trail(
    requests: DataFrame, targets: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Append each request to an audited page once per matching audit, partitioned by ``audit``."""
    audit_df = match_audit_targets(requests, targets).withColumn(
        "audit", to_safe_file_name("audit_name")
    )
    return start_appending(audit_df, folder, "audit", every)
