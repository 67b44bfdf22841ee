"""Builders for small test inputs. All names, addresses and accounts are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logtally.operators.filters import filter_valid_traffic
from logtally.schema import FILE_SUFFIX, LOG_COLUMNS
from logtally.sources.parsing import with_time
from logtally.sources.tables import TABLE_SCHEMAS

NOON = datetime(2024, 3, 1, 12)
LOGIN = {"host": "finance.example.org", "path": "/OA_HTML/AppsLogin"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def after_noon(seconds: float) -> datetime:
    """Return ``NOON`` plus the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def hourly_file_name(time: datetime) -> str:
    return f"{time:%Y%m%d%H}{FILE_SUFFIX}"


def record(time: datetime = NOON, **overrides) -> dict:
    """Build a default request record with the timestamp and hourly file name for ``time``."""
    return {
        "file_name": hourly_file_name(time),
        "timestamp": f"{time.isoformat()}+08:00",
        "remote_ip": "192.0.2.1",
        "host": "www.example.org",
        "path": "/",
        "params": None,
        "method": "GET",
        "protocol": "HTTP/1.1",
        "status": 200,
        "request_time": 3,
        "bytes_sent": 512,
        "user_agent": "Mozilla/5.0",
        "email": None,
    } | overrides


def to_csv_line(row: Mapping) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row[name] for name in LOG_COLUMNS)
    return buffer.getvalue()


def make_line_rows(records: Iterable[Mapping], first_id: int = 0) -> list[dict]:
    """Convert records to ``access_lines`` rows, preserving any existing ``line_text``."""
    return [
        {
            "line_id": line_id,
            "file_name": row["file_name"],
            "line_text": row["line_text"] if "line_text" in row else to_csv_line(row),
        }
        for line_id, row in enumerate(records, first_id)
    ]


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a table name in ``TABLE_SCHEMAS``."""
    fields = (field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema(
        [(name.strip("`"), _ARROW_TYPES[dtype]) for name, dtype in fields]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def make_lines_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, "access_lines", make_line_rows(records))


def make_requests_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return with_time(make_df(spark, "access_records", records))


def make_traffic_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return filter_valid_traffic(make_requests_df(spark, records))


def write_log_files(folder: Path, records: Iterable[Mapping]) -> str:
    """Append each record to the log file given by its ``file_name``."""
    folder.mkdir(parents=True, exist_ok=True)
    for row in make_line_rows(records):
        with open(folder / row["file_name"], "a", encoding="utf-8") as file:
            file.write(row["line_text"] + "\n")
    return str(folder)


def write_data_dir(folder: Path, **tables: list) -> str:
    """Write the given tables to a data directory. All other tables are written empty."""
    for name in TABLE_SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=1000)
    return str(folder)


def read_report_parts(report_dir: str | Path) -> list[list[list[str]]]:
    """Read each part file of a report with Python's CSV reader, including the header row."""
    return [
        _read_csv_rows(part) for part in sorted(Path(report_dir).glob("part-*.csv"))
    ]


def read_listed_rows(files: Iterable[str]) -> list[dict[str, str]]:
    """Read a report's rows from its list of files, as a downstream consumer would."""
    parts = [_read_csv_rows(Path(name.removeprefix("file:"))) for name in files]
    assert parts and all(part[0] == parts[0][0] for part in parts)
    return [
        dict(zip(header, row, strict=True)) for header, *rows in parts for row in rows
    ]


def read_report_rows(report_dir: str | Path) -> list[dict[str, str]]:
    """Read the rows of a report that must have exactly one part file."""
    [[header, *rows]] = read_report_parts(report_dir)
    return [dict(zip(header, row, strict=True)) for row in rows]


def list_data_files(folder: str | Path) -> set[Path]:
    """List part files recursively. Spark gives every file it writes a unique name."""
    return set(Path(folder).rglob("part-*"))


def _read_csv_rows(path: Path) -> list[list[str]]:
    return list(csv.reader(io.StringIO(path.read_bytes().decode(), "")))
