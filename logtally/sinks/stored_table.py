"""A partitioned Parquet table that supports crash-safe updates without a table format.

``<folder>/data`` is plain partitioned Parquet that any reader can use. Spark cannot overwrite
partitions atomically, so a commit that depends on existing rows is first staged and logged in
``<folder>/changes``, and only then copied into place. A restart completes an interrupted copy.
A table supports one writer at a time. Write tasks sort their rows by partition, so all writes
read their input in small splits.
"""

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from logtally.schema import to_ddl
from logtally.sinks.appending import append_parquet
from logtally.storage import Storage, join
from logtally.task_sizes import small_splits

_log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_PARTITION_VALUE_PATTERN = re.compile(r"[0-9A-Za-z][0-9A-Za-z_-]*")
_LAYOUT_FILE = "table.json"


def is_stored_table(spark: SparkSession, folder: str) -> bool:
    return Storage(spark).exists(join(folder, _LAYOUT_FILE))


class StoredTable:
    """A table with the schema ``fields``, partitioned by one column.

    Partitions are dates or hash buckets, so their number grows with time rather than with data
    volume. Each is identified by its partition value as a string.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Mapping[str, str],
        partition_by: str,
    ):
        self.spark = spark
        self.folder = folder
        self.fields = fields
        self.partition_by = partition_by
        self.location = join(folder, "data")
        self._changes = join(folder, "changes")
        self._storage = Storage(spark)
        self._claim_folder()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            return self._load(self.location)
        existing = sorted(self.partitions().intersection(partitions))
        return self._load(
            *map(self._partition_folder, existing), basePath=self.location
        )

    def partitions(self) -> set[str]:
        """Return the table's existing partition values."""
        prefix = f"{self.partition_by}="
        names = self._storage.names(self.location)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        values_df = df.select(self.partition_by).distinct()
        return {
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        }

    def append(self, df: DataFrame) -> None:
        with small_splits(df.sparkSession):
            append_parquet(self._writer(df), self.location)

    def overwrite(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        ``df`` must not depend on this table, so that a failed call can safely be retried.
        """
        existing = self.partitions().intersection(partitions)
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        with small_splits(df.sparkSession):
            writer.mode("overwrite").parquet(self.location)
        if existing:
            self.truncate(existing - self.partitions_of(df))

    def truncate(self, partitions: Collection[str]) -> None:
        """Overwrite the given partitions, where they exist, with an empty DataFrame."""
        columns = [
            lit(None).cast(dtype).alias(name) for name, dtype in self.fields.items()
        ]
        empty_df = (
            self.spark.range(0, numPartitions=1)
            .select(*columns)
            .drop(self.partition_by)
        )
        for value in sorted(self.partitions().intersection(partitions)):
            empty_df.write.mode("overwrite").parquet(self._partition_folder(value))

    def rewrite(self, partitions: Collection[str], transform: Transform) -> None:
        """Apply ``transform`` to the rows of ``partitions`` and replace them in one commit.

        The result may create new partitions, but must not write to unlisted existing ones.
        """
        version = self.recover()
        with self._storage.scratch(self.folder) as staging_dir:
            updated_df = transform(self.read(partitions)).select(*self.fields)
            # Large tasks would write large row groups, which the copy step could not split.
            with small_splits(updated_df.sparkSession):
                updated_df.write.parquet(join(staging_dir, "rows"))
            manifest = {
                "scratch": staging_dir.rpartition("/")[2],
                "partitions": sorted(partitions),
            }
            self._storage.write_marker(
                self._marker(version, "staged"), json.dumps(manifest)
            )
            self._publish(version)

    def merge(self, updates_df: DataFrame, combine: Transform) -> None:
        """Upsert in one commit, using ``combine`` to aggregate existing and new rows.

        Only the partitions present in ``updates_df`` are read and written. It is evaluated twice,
        so consider caching it.
        """

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return self.clustered(combine(existing_df.unionByName(updates_df)))

        self.rewrite(self.partitions_of(updates_df), merge_updates)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance shuffled rows so each partition gets a few large files, not one per task."""
        return df.hint("rebalance", self.partition_by)

    def recover(self) -> int:
        """Complete any interrupted commit and return the total number of commits."""
        count = self._staged_count()
        if count and not self._storage.exists(self._marker(count - 1, "done")):
            _log.warning(
                "finishing the interrupted change %d of %s", count - 1, self.folder
            )
            self._publish(count - 1)
        return count

    def _claim_folder(self) -> None:
        """Create or validate the table metadata, so unrelated files are never overwritten."""
        layout_path = join(self.folder, _LAYOUT_FILE)
        layout = {"fields": dict(self.fields), "partition_by": self.partition_by}
        if not self._storage.exists(layout_path):
            if self._storage.names(self.location):
                raise FileExistsError(
                    f"{self.location} holds files that belong to no table"
                )
            self._storage.make_folder(self.location)
            self._storage.write_marker(layout_path, json.dumps(layout))
        elif json.loads(self._storage.read_marker(layout_path)) != layout:
            raise FileExistsError(f"{self.folder} holds a different kind of table")

    def _staged_count(self) -> int:
        """Binary search for the first unused version. Streams create too many commits to list."""

        def is_unused(version: int) -> bool:
            return not self._storage.exists(self._marker(version, "staged"))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_unused)

    def _publish(self, version: int) -> None:
        manifest = json.loads(
            self._storage.read_marker(self._marker(version, "staged"))
        )
        self.overwrite(
            self._load(join(self.folder, manifest["scratch"], "rows")),
            manifest["partitions"],
        )
        self._storage.write_marker(self._marker(version, "done"))
        _log.info("made change %d of %s", version, self.folder)

    def _marker(self, version: int, state: str) -> str:
        return join(self._changes, f"{version:010}.{state}")

    def _partition_folder(self, value: str) -> str:
        if not _PARTITION_VALUE_PATTERN.fullmatch(value):
            raise ValueError(f"{value!r} is not a partition that this library writes")
        return join(self.location, f"{self.partition_by}={value}")

    def _load(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.fields)).options(**options)
        return reader.parquet(*paths).select(*self.fields)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.fields).write.partitionBy(self.partition_by)
