"""Storage for intermediate results that must survive executor loss."""

import atexit
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from logtally.session import get_shuffle_partitions
from logtally.storage import Storage, join

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_FALLBACK_SETTING = "spark.logtally.fallbackFolder"
_WORKSPACE_SETTING = "spark.logtally.workspace"
# Without this, even a small cached aggregate keeps as many partitions as the largest shuffle needs.
_CACHED_PLAN_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
# Without this, shuffle files from a completed write remain until the next garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark rejects tables with more buckets than this.
_MAX_BUCKETS = 100_000

_SETTINGS_LOCK = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_restore_stacks: dict[tuple[SparkSession, str], ExitStack] = {}

Store = Callable[..., DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A session without that setting gets a new folder on its default file system, which lasts as
    long as this process. A cluster whose default is each machine's own disk is refused.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or _get_fallback_folder(spark)


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's files."""
    return join(_get_workspace(spark), f"{prefix}-{uuid4().hex}")


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a scratch directory on shared storage that is deleted if the block succeeds."""
    return Storage(spark).scratch(_get_workspace(spark))


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Place the session's run directories in a scratch directory that is deleted on success.

    Results must be written or collected inside the block, because they may read those directories.
    """
    with scratch_folder(spark) as scratch_dir, _override_setting(
        spark, _WORKSPACE_SETTING, scratch_dir
    ):
        yield


def materialized(
    rows: DataFrame,
    bucket_by: str | None = None,
    buckets: int | None = None,
    parent: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a table in the shared directory and read it back, truncating the lineage.

    Unlike a checkpoint, a written table has accurate size statistics for broadcast decisions.
    Joins and aggregations on the ``bucket_by`` column need no shuffle of this table.
    Each task writes one file per bucket it has rows for, so a task should hold few distinct keys.
    """
    spark = rows.sparkSession
    table_name = f"step_{uuid4().hex}"
    table_path = join(parent or _get_workspace(spark), table_name)
    writer = rows.write.format("parquet").options(path=table_path, compression="zstd")
    with held_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        if bucket_by:
            buckets = min(buckets or get_shuffle_partitions(spark), _MAX_BUCKETS)
            writer.bucketBy(buckets, bucket_by).saveAsTable(table_name)
        else:
            writer.save()
    if not bucket_by:
        return spark.read.schema(rows.schema).parquet(table_path)
    # Scans get bucketing metadata only from the catalog. Dropping an external table keeps its files.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of ``materialized`` whose tables are deleted if the block succeeds."""
    with scratch_folder(spark) as scratch_dir:
        yield partial(materialized, parent=scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with held_setting(rows.sparkSession, _CACHED_PLAN_PARTITIONING_SETTING, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def held_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. The first thread to enter sets it; the last to exit restores it."""
    session_key = spark, key
    with _SETTINGS_LOCK:
        if not _setting_ref_counts[session_key]:
            _setting_restore_stacks[session_key] = ExitStack()
            _setting_restore_stacks[session_key].enter_context(
                _override_setting(spark, key, value)
            )
        _setting_ref_counts[session_key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _setting_ref_counts[session_key] -= 1
            if not _setting_ref_counts[session_key]:
                del _setting_ref_counts[session_key]
                _setting_restore_stacks.pop(session_key).close()


def _get_workspace(spark: SparkSession) -> str:
    return spark.conf.get(_WORKSPACE_SETTING, None) or get_shared_folder(spark)


def _get_fallback_folder(spark: SparkSession) -> str:
    with _SETTINGS_LOCK:
        if spark.conf.get(_FALLBACK_SETTING, None) is None:
            storage = Storage(spark)
            parent = storage.default_scratch_area()
            is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
            if parent.startswith("file:") and not is_local_mode:
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            cleanup_stack = ExitStack()
            spark.conf.set(
                _FALLBACK_SETTING, cleanup_stack.enter_context(storage.scratch(parent))
            )
            atexit.register(cleanup_stack.close)
        return spark.conf.get(_FALLBACK_SETTING)


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
