"""Spark settings that scale the number of tasks with the input while bounding task size.

Spark sizes tasks by compressed bytes, but a sort holds uncompressed rows, and access log rows take
about twenty times their Parquet size. These settings only apply to actions that run inside the
``with`` block, so results must be written before it exits.
"""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from logtally.session import get_shuffle_partitions
from logtally.workspace import held_setting

TASK_BYTES = 16 * 1024**2

# Number of small files that fit in one split, matching the ratio of Spark's defaults.
_FILES_PER_SPLIT = 32


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Read files in splits of at most ``TASK_BYTES``. Parquet row groups are never split."""
    with (
        _cap_size_setting(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES),
        _cap_size_setting(
            spark, "spark.sql.files.openCostInBytes", TASK_BYTES // _FILES_PER_SPLIT
        ),
    ):
        yield


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Apply ``small_splits`` and give each shuffle at least as many partitions as ``rows`` has.

    AQE coalesces small partitions up to ``TASK_BYTES``. Counting a scan's partitions reads no data,
    but it triggers any shuffles upstream of ``rows``, so materialize such inputs first.
    """
    spark = rows.sparkSession
    with small_splits(spark):
        # A DataFrame caches its plan, so create a new one to pick up the smaller split size.
        num_partitions = max(
            rows.select("*").rdd.getNumPartitions(), get_shuffle_partitions(spark)
        )
        with (
            held_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
            _cap_size_setting(
                spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES
            ),
        ):
            yield


@contextmanager
def even_joins(spark: SparkSession) -> Iterator[None]:
    """Split skewed join partitions that exceed both ``TASK_BYTES`` and twice the median size.

    Rows with a hot key compress so well that Spark's default thresholds leave millions in one task.
    """
    with (
        _cap_size_setting(
            spark,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            TASK_BYTES,
        ),
        held_setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"),
    ):
        yield


def _cap_size_setting(
    spark: SparkSession, key: str, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap a size setting, such as ``128m``, at ``max_bytes``."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    current_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return held_setting(spark, key, str(min(current_bytes, max_bytes)))
