"""Simulation of the requests and bytes that a proxy cache would have saved each host.

Whether a request is a hit depends recursively on the previous miss, which no window function can
express. Requests are therefore aggregated to one row per URL and second, sorted by Spark, and
scanned sequentially as a stream of Arrow batches. A URL has at most 86,400 rows a day, and its
full history never has to fit in memory.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    lag,
    least,
    length,
    lit,
    posexplode,
    sha2,
    unhex,
    when,
)

from logtally.functions.clock import to_epoch_seconds
from logtally.functions.columns import sum_or_zero
from logtally.functions.http import normalize_account
from logtally.functions.measures import bytes_total, request_count, sum_columns
from logtally.operators.filters import filter_valid_timestamps, filter_valid_hosts

CACHE_TTL_SECONDS = (60, 3600, 86_400)


def compute_cache_savings(
    requests: DataFrame, ttls: Sequence[int] = CACHE_TTL_SECONDS
) -> DataFrame:
    """Compute cacheable and saved requests and bytes per host and TTL (``lifetime_seconds``).

    Successful unauthenticated GETs are cacheable. The cache starts empty and has no size limit,
    and hits do not refresh the TTL. Within a second, the largest response comes first.
    """
    is_cacheable = (
        (col("method") == "GET") & (col("status") == 200) & normalize_account().isNull()
    )
    cache_key = concat_ws(" ", length("path"), "path", coalesce("params", lit("")))
    url_hash = unhex(sha2(cache_key, 256)).alias("url")
    per_second = (
        filter_valid_timestamps(
            filter_valid_hosts(requests.filter(is_cacheable & isnotnull("path")))
        )
        .fillna(0, "bytes_sent")
        .groupBy("host", url_hash, to_epoch_seconds("timestamp").alias("at"))
        .agg(request_count(), bytes_total(), F.max("bytes_sent").alias("first_bytes"))
    )
    # Each URL starts with a gap long enough to expire every TTL, so all URLs can share one clock.
    gap = col("at") - lag("at").over(Window.partitionBy("host", "url").orderBy("at"))
    per_second = per_second.withColumn("pause", least(gap, lit(max(ttls)))).drop(
        "url", "at"
    )

    is_miss = col("missed")
    fetched_bytes = sum_or_zero(when(is_miss, col("first_bytes")))
    return (
        _flag_cache_misses(per_second, ttls)
        .select("*", posexplode("misses").alias("lifetime", "missed"))
        .groupBy("host", lit(list(ttls))[col("lifetime")].alias("lifetime_seconds"))
        .agg(
            *sum_columns("request_count"),
            (F.sum("request_count") - count_if(is_miss)).alias("hit_count"),
            *sum_columns("bytes_total"),
            (F.sum("bytes_total") - fetched_bytes).alias("bytes_saved"),
        )
    )


def _flag_cache_misses(per_second: DataFrame, ttls: Sequence[int]) -> DataFrame:
    """Flag, per TTL, whether each second's first request is a cache miss. Rows must be sorted."""
    if min(ttls) < 1:
        raise ValueError("a lifetime must be at least one second")

    def simulate_cache(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elapsed, expiries = 0, [0] * len(ttls)
        for batch in batches:
            clock = elapsed + np.cumsum(batch["pause"].to_numpy())
            misses = np.zeros((len(batch), len(ttls)), bool)
            for ttl_index, ttl in enumerate(ttls):
                next_miss = clock.searchsorted(clock + ttl).tolist()
                miss_indices = [int(clock.searchsorted(expiries[ttl_index]))]
                while miss_indices[-1] < len(next_miss):
                    miss_indices.append(next_miss[miss_indices[-1]])
                if miss_rows := miss_indices[:-1]:
                    misses[miss_rows, ttl_index] = True
                    expiries[ttl_index] = clock[miss_rows[-1]] + ttl
            elapsed = clock[-1]
            offsets = np.arange(len(batch) + 1) * len(ttls)
            yield batch.append_column(
                "misses", pa.ListArray.from_arrays(offsets, misses.ravel())
            )

    return per_second.mapInArrow(
        simulate_cache, f"{per_second.schema.toDDL()}, misses array<boolean>"
    )
