"""Longest-prefix matching of IP addresses to CIDR blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    isnotnull,
    lit,
    struct,
)

from logtally.functions.columns import evaluate_once
from logtally.functions.network import (
    cidr_prefix_length,
    cidr_address_to_long,
    ipv4_to_long,
    network_prefix,
)


def with_cidr_block(addresses: DataFrame, cidr_blocks: DataFrame) -> DataFrame:
    """Add ``block``: the ``block_id`` and ``network_name`` of the longest-prefix match, or null.

    ``addresses`` must have one row per ``remote_ip``. To avoid a range join, each address is
    equi-joined on its network prefix once per distinct prefix length (at most 33). Ties go to the
    smallest ``block_id``, and invalid CIDR blocks are ignored.
    """
    prefix_length = cidr_prefix_length("cidr")
    sort_key = struct((-prefix_length).alias("breadth"), "block_id", "network_name")
    prefix_lookup = (
        cidr_blocks.filter(prefix_length.isNotNull())
        .groupBy(
            prefix_length.alias("_length"),
            network_prefix(cidr_address_to_long("cidr"), prefix_length).alias("_bits"),
        )
        .agg(F.min(sort_key).alias("block"))
    )
    distinct_lengths = cidr_blocks.agg(collect_set(prefix_length)).first()[0]
    return (
        addresses.withColumn("_number", evaluate_once(ipv4_to_long("remote_ip")))
        .withColumn("_length", explode_outer(lit(distinct_lengths).cast("array<int>")))
        .withColumn("_bits", network_prefix("_number", "_length"))
        .join(prefix_lookup, ["_length", "_bits"], "left")
        .filter(
            isnotnull("block")
            | col("_length").eqNullSafe(min(distinct_lengths, default=None))
        )
        .groupBy(*addresses.columns)
        .agg(F.min("block").dropFields("breadth").alias("block"))
    )
