"""A stored table loaded from hourly files, where a redelivered file replaces its existing rows."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from logtally.functions.files import file_date
from logtally.sinks.stored_table import StoredTable
from logtally.sources.hours import HourWindow, file_name_in, hour_of_file


class FileTable(StoredTable):
    """A table whose ``fields`` include ``file_name``, partitioned by that file's ``log_date``.

    With ``sort_by``, each partition's rows are clustered and sorted, so that point lookups can
    skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Mapping[str, str],
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, {**fields, "log_date": "date"}, "log_date")
        self._sort_by = sort_by

    def read_window(self, window: HourWindow) -> DataFrame:
        """Read the rows from files in ``window``, listing only the matching date partitions."""
        first_day = window.first.date().isoformat()
        last_day = window.last.date().isoformat()
        days = [day for day in self.partitions() if first_day <= day <= last_day]
        return self.read(days).filter(window.holds_file())

    def replace_days(self, rows: DataFrame) -> None:
        """Write ``rows``, overwriting the partitions for their file dates."""
        self.recover()
        self.overwrite(rows.withColumn("log_date", file_date()))

    def replace_files(self, file_names: Collection[str], rows: DataFrame) -> None:
        """Replace the stored data for the given hourly files with their data in ``rows``.

        Only partitions that already contain one of the files are rewritten; all other files are
        appended. Partial output from an interrupted call is detected and replaced the same way.
        """
        self.recover()
        rows = rows.withColumn("log_date", file_date())
        day_by_file = {
            name: hour_of_file(name).date().isoformat() for name in file_names
        }
        stale_days = self.partitions().intersection(day_by_file.values())
        if stale_days:
            stale_days = self.partitions_of(
                self.read(stale_days).filter(file_name_in(day_by_file))
            )
        if stale_days:
            is_replaced = file_name_in(
                name for name, day in day_by_file.items() if day in stale_days
            )
            self.rewrite(
                stale_days,
                lambda df: df.filter(~is_replaced).unionByName(
                    rows.filter(is_replaced)
                ),
            )
        if new_files := [
            name for name, day in day_by_file.items() if day not in stale_days
        ]:
            self.append(rows.filter(file_name_in(new_files)))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self._sort_by:
            rows = self.clustered(rows).sortWithinPartitions("log_date", *self._sort_by)
        return super()._writer(rows)
