"""The stored archive and its retention policy: mask PII first, delete whole days later."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logtally.functions.files import day_to_folder, file_day, folder_to_day
from logtally.functions.network import mask_address
from logtally.schema import RECORD_FIELDS
from logtally.sinks.stored_table import StoredTable

_log = logging.getLogger(__name__)

_FIELDS = {
    "file_name": "string",
    **RECORD_FIELDS,
    "masked": "boolean",
    "file_day": "string",
}


class Archive:
    """Raw log records in ``folder``, partitioned by the date in their file name."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, _FIELDS, "file_day")

    def read(self) -> DataFrame:
        return self._table.read().drop("file_day")

    def store(self, records: DataFrame) -> None:
        """Write ``records``, overwriting the date partitions they cover."""
        df = records.withColumns(
            {"masked": lit(False), "file_day": day_to_folder(file_day())}
        )
        self._table.recover()
        self._table.overwrite(df)

    def age(self, delete_before: date, mask_before: date) -> None:
        """Truncate partitions before ``delete_before`` and mask those before ``mask_before``.

        Both operations replace the data files, so the old values are physically removed. Newer
        partitions and those already processed by an earlier run are not rewritten.
        """
        self._table.recover()
        df = self._table.read()
        day = folder_to_day("file_day")
        is_expired = day < delete_before.strftime("%Y%m%d")
        needs_masking = (
            ~is_expired & (day < mask_before.strftime("%Y%m%d")) & ~col("masked")
        )
        days_to_truncate = self._table.partitions_of(df.filter(is_expired))
        days_to_mask = self._table.partitions_of(df.filter(needs_masking))
        _log.info(
            "emptying the days %s and masking %s",
            sorted(days_to_truncate),
            sorted(days_to_mask),
        )
        self._table.truncate(days_to_truncate)
        if days_to_mask:
            self._table.rewrite(days_to_mask, without_personal_fields)


def without_personal_fields(records: DataFrame) -> DataFrame:
    """Null out the email and query string, and mask the IP address to its network prefix."""
    null_string = lit(None).cast("string")
    return records.withColumns(
        {
            "remote_ip": mask_address("remote_ip"),
            "params": null_string,
            "email": null_string,
            "masked": lit(True),
        }
    )
