"""Reports, audits and analyses of hourly web access logs on Apache Spark."""

__version__ = "0.1.0"
