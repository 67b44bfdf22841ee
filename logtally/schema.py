"""The access log schema.

The library names its datasets by processing stage:

* *lines* are raw text: ``file_name`` and ``line_text``;
* *records* have the twelve log columns, with ``timestamp`` as an unparsed string;
* *requests* have the same columns, with ``timestamp`` parsed as a wall-clock time;
* *traffic* is the requests that pass ``operators.filters.filter_valid_traffic``, with ``date``
  and ``hour`` added.
"""

from collections.abc import Mapping

# The fields of a log line, in the order in which the proxy writes them.
RECORD_FIELDS = {
    "timestamp": "string",
    "remote_ip": "string",
    "host": "string",
    "path": "string",
    "params": "string",
    "method": "string",
    "protocol": "string",
    "status": "int",
    "request_time": "int",
    "bytes_sent": "int",
    "user_agent": "string",
    "email": "string",
}
REQUEST_FIELDS = {**RECORD_FIELDS, "timestamp": "timestamp_ntz"}
LOG_COLUMNS = tuple(RECORD_FIELDS)
NUMBER_COLUMNS = tuple(name for name, dtype in RECORD_FIELDS.items() if dtype == "int")

# Hourly file names are the hour (yyyyMMddHH) followed by this suffix.
FILE_SUFFIX = ".nginx.access.csv"

# Sentinel for rows aggregated across all hosts. It cannot collide with a valid host name.
ALL_HOSTS = "*"


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
