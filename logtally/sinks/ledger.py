"""Track completed work so that a restarted job can skip it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logtally.sinks.appending import append_parquet
from logtally.storage import Storage


@dataclass(frozen=True)
class Ledger:
    """An append-only Parquet table. A job adds an entry only after its output is committed."""

    spark: SparkSession
    folder: str
    schema: str

    def entries(self) -> DataFrame:
        """Return a snapshot of the current entries. Later appends are not visible in it."""
        Storage(self.spark).make_folder(self.folder)
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def record(self, entries: DataFrame) -> None:
        append_parquet(entries.hint("rebalance").write, self.folder)
