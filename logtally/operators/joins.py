"""Skew-tolerant joins, where the larger side may have hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

# About 50 MB with up to three numeric columns.
MAX_BROADCAST_ROWS = 2_000_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits the
    skewed partitions of ``df``. It splits only when both sides come directly from a shuffle and
    nothing downstream relies on their partitioning, which a plain join with an aggregate on the
    same keys never satisfies. A null-safe join shuffles on derived keys, so it always qualifies.
    Null keys match each other.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    Unlike a window function, this does not require a whole group in one task.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return join_lookup(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    Intended for materialized tables with a few numeric columns.
    """
    return broadcast(df) if df.count() <= max_rows else df
