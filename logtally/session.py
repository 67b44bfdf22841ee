"""SparkSession setup for the library's jobs. The jobs also run in any other session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str = "logtally",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the existing SparkSession or create a new one.

    On a cluster, the master, the memory, ``spark.checkpoint.dir`` and the storage credentials
    (``spark.hadoop.fs.*``) come from ``spark-submit``. With ``local_cores`` the session runs in
    local mode, with shuffle partitions, file splits and listing parallelism tuned accordingly.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.sql.files.openCostInBytes", "256k")
            .config(
                "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
            )
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> Iterator:
    """Like ``map``, but run in a thread pool so concurrent Spark jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        yield from (future.result() for future in futures)
