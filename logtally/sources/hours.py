"""Hour windows for selecting the hourly files that a job reads."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from logtally.functions.files import is_hourly_file
from logtally.schema import FILE_SUFFIX

HOUR = timedelta(hours=1)

_MAX_LISTED_HOURS = 100 * 24


def parse_hour(hour_key: str) -> datetime:
    """Parse ``yyyyMMddHH`` into the start of that hour. Raises ``ValueError`` if invalid."""
    match = re.fullmatch(r"(\d{4})(\d\d)(\d\d)(\d\d)", hour_key, re.ASCII)
    if not match:
        raise ValueError(f"{hour_key!r} is not an hour of the form yyyyMMddHH")
    try:
        return datetime(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{hour_key!r} is not a real hour: {error}") from None


def format_hour(hour: datetime) -> str:
    return f"{hour.year:04}{hour:%m%d%H}"


def file_of_hour(hour: datetime) -> str:
    return format_hour(hour) + FILE_SUFFIX


def hour_of_file(file_name: str) -> datetime | None:
    """Parse the hour from an hourly file name, or return ``None`` for any other name."""
    if not file_name.endswith(FILE_SUFFIX):
        return None
    try:
        return parse_hour(file_name.removesuffix(FILE_SUFFIX))
    except ValueError:
        return None


def file_name_in(file_names: Iterable[str]) -> Column:
    """Build a predicate matching ``file_name`` against the valid hourly names in ``file_names``."""
    # A SQL string takes a single JVM call, whereas ``isin`` makes one call per name.
    in_list = ", ".join(f"'{name}'" for name in file_names if hour_of_file(name))
    return expr(f"file_name IN ({in_list})") if in_list else lit(False)


@dataclass(frozen=True)
class HourWindow:
    """An inclusive range of wall-clock hours, empty if ``first`` is after ``last``."""

    first: datetime
    last: datetime

    @classmethod
    def between(cls, start_hour: str, end_hour: str) -> "HourWindow":
        return cls(parse_hour(start_hour), parse_hour(end_hour))

    @classmethod
    def whole_days(cls, first_day: date, last_day: date) -> "HourWindow":
        return cls(
            datetime.combine(first_day, time(0)), datetime.combine(last_day, time(23))
        )

    @classmethod
    def last_hours(cls, hours: int, now: datetime | None = None) -> "HourWindow":
        """Return the last ``hours`` full hours. The current hour's file is still incomplete."""
        if hours < 1:
            raise ValueError("a window must reach back at least one hour")
        current_hour = (now or datetime.now()).replace(
            minute=0, second=0, microsecond=0, tzinfo=None
        )
        return cls(current_hour - hours * HOUR, current_hour - HOUR)

    @classmethod
    def last_days(
        cls, days: int, start_date: date | None = None, now: datetime | None = None
    ) -> "HourWindow":
        """Return the ``24 * days`` full hours before ``start_date``, or before now if omitted."""
        end = datetime.combine(start_date, time.min) if start_date else now
        return cls.last_hours(24 * days, end)

    @property
    def start_hour(self) -> str:
        return format_hour(self.first)

    @property
    def end_hour(self) -> str:
        return format_hour(self.last)

    @property
    def hour_count(self) -> int:
        return max(0, (self.last - self.first) // HOUR + 1)

    def holds_file(self) -> Column:
        """Build a predicate that checks whether ``file_name`` is an hourly file in this window.

        Spark pushes it down to file listings and Parquet statistics, then evaluates it again on
        every row. An IN lookup is much cheaper than validating the date in a name, so validation
        is used only for windows too long to enumerate.
        """
        in_range = col("file_name").between(
            file_of_hour(self.first), file_of_hour(self.last)
        )
        if self.hour_count > _MAX_LISTED_HOURS:
            return in_range & is_hourly_file()
        hours = (self.first + offset * HOUR for offset in range(self.hour_count))
        return in_range & file_name_in(map(file_of_hour, hours))
