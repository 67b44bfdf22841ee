"""Uniform samples of a fixed size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    ln,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from logtally.functions.columns import null_safe_hash
from logtally.operators.joins import broadcast_if_small, join_lookup
from logtally.operators.ranking import top_per_group
from logtally.workspace import materialized


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int, buckets: int = 2048
) -> DataFrame:
    """Sample ``size`` rows from each group without replacement, and add the ``group_size``.

    Every row is equally likely, including duplicates. The sample depends only on row content
    and the seed, so it is deterministic across task retries and file layout changes.

    The first pass counts each group's rows in hash ``buckets`` and draws a sample quota for each
    bucket. The second pass shuffles only the few selected buckets and samples their rows.
    """
    hashed = df.withColumn("_row", null_safe_hash(*df.columns))
    hashed = hashed.withColumn("_bucket", pmod("_row", buckets))
    bucket_keys = [*keys, "_bucket"]
    bucket_hash = xxhash64(*bucket_keys)

    bucket_counts = hashed.groupBy(*bucket_keys).agg(count("*").alias("_tickets"))
    group_sizes = bucket_counts.groupBy(*keys).agg(
        F.sum("_tickets").alias("group_size")
    )
    quotas = _sample_weighted(
        bucket_counts, keys, null_safe_hash(lit(seed), *bucket_keys), size
    ).groupBy(*bucket_keys)
    quotas = materialized(
        join_lookup(quotas.agg(count("*").alias("_quota")), group_sizes, keys)
    )

    sampled_buckets = broadcast_if_small(quotas.select(bucket_hash.alias("_drawn")))
    candidates = (
        hashed.join(sampled_buckets, bucket_hash == col("_drawn"), "left_semi")
        .groupBy(*hashed.columns)
        .agg(count("*").alias("_tickets"))
    )
    return (
        join_lookup(
            _sample_weighted(
                candidates, bucket_keys, null_safe_hash(lit(seed), "_row"), size
            ),
            quotas,
            bucket_keys,
        )
        .filter(col("rank") <= col("_quota"))
        .select(*df.columns, "group_size")
    )


def _sample_weighted(
    df: DataFrame, keys: Sequence[str], row_seed: Column, size: int
) -> DataFrame:
    """Sample ``size`` items per group without replacement, where a row is ``_tickets`` items.

    A row appears once per sampled item, with that item's ``rank``.

    Each item has an exponentially distributed sort key, and the smallest keys are selected. The
    gaps between a row's ordered sort keys are also exponential. So each row generates only its
    smallest sort key, regardless of its weight, and only the top rows generate further ones.
    """

    def next_sort_key(sort_key: Column, ordinal: Column) -> Column:
        bits = shiftrightunsigned(xxhash64("_identity", ordinal.cast("bigint")), 11)
        return sort_key - ln((bits + 1) / 2**53) / (col("_tickets") - ordinal + 1)

    df = df.withColumn("_identity", row_seed)
    candidates = (
        top_per_group(df, keys, [next_sort_key(lit(0.0), lit(1)), "_identity"], size)
        .withColumn("_number", explode(sequence(lit(1), least("_tickets", lit(size)))))
        .withColumn(
            "_lot", aggregate(sequence(lit(1), "_number"), lit(0.0), next_sort_key)
        )
    )
    return top_per_group(candidates, keys, ["_lot", "_identity"], size)
