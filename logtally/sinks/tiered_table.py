"""An aggregate table with tiered compaction, so upsert cost scales with the size of the update."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logtally.sinks.stored_table import StoredTable, Transform

_FAN_IN = 4


class TieredTable(StoredTable):
    """Writes each upsert to its own partition and merges on read using ``combine``.

    Every fourth upsert compacts the previous three, every sixteenth the previous fifteen, and so
    on. After n upserts, a row has been rewritten about log n times and a key has about log n rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Mapping[str, str],
        combine: Transform,
    ):
        super().__init__(spark, folder, {**fields, "tier": "string"}, "tier")
        self._combine = combine

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows in one commit, compacting the lower tiers when they are full."""
        level, slot = 0, self.recover() + 1
        while slot % _FAN_IN == 0:
            level, slot = level + 1, slot // _FAN_IN
        lower_tiers = [
            f"{lower}-{index}" for lower in range(level) for index in range(1, _FAN_IN)
        ]

        def compact(existing_df: DataFrame) -> DataFrame:
            df = (
                self._combine(existing_df.drop("tier").unionByName(updates_df))
                if lower_tiers
                else updates_df
            )
            return df.withColumn("tier", lit(f"{level}-{slot % _FAN_IN}"))

        self.rewrite(lower_tiers, compact)

    def current(self) -> DataFrame:
        """Merge all tiers and return one row per key."""
        return self._combine(self.read().drop("tier"))
