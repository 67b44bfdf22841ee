"""An exact set-overlap join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from logtally.operators.joins import join_lookup, with_group_aggregates
from logtally.operators.ranking import top_per_group
from logtally.workspace import Store, intermediate_tables, materialized


def find_overlapping_sets(
    memberships: DataFrame, min_shared: int, tile_size: int = 128
) -> DataFrame:
    """Return the pairs of sets that share at least ``min_shared`` members.

    ``memberships`` has ``set_id`` and ``member``. The result has ``set_a`` < ``set_b``, their
    ``size_a`` and ``size_b``, and ``shared_count``.

    A self-join on ``member`` would be quadratic in the highest member frequency: a scanner that
    probes a million host names would produce half a trillion pairs. Prefix filtering
    (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006) avoids that without
    missing any pairs. If two sets share k members, the rarest of those is not among the k - 1
    most frequent members of either set. So only the rarer members generate candidate pairs, and
    the frequent members are looked up afterwards for those candidates.

    Sets that are identical apart from members unique to them are treated as duplicates, such as
    host names probed by the same few scanners. Only one representative is compared, and its
    results are expanded to the duplicates at the end.
    """
    with intermediate_tables(memberships.sparkSession) as store:
        with_sizes = with_group_aggregates(
            store(memberships.distinct()), ["set_id"], size=count("*")
        )
        shared = store(
            _filter_shared_members(with_sizes.filter(col("size") >= min_shared))
        )
        set_groups = materialized(_group_identical_sets(shared, min_shared))
        representatives = set_groups.filter(col("set_id") == col("first")).select(
            "set_id"
        )
        deduplicated = store(
            join_lookup(shared, representatives, ["set_id"], "left_semi").select(
                "set_id", "member"
            )
        )
        pairs = materialized(
            _count_shared_members(deduplicated, min_shared, tile_size, store)
        )

    set_groups = set_groups.withColumn("set", struct("set_id", "size"))
    for side in "ab":
        group_lookup = set_groups.select("first", "set").toDF(f"set_{side}", side)
        pairs = join_lookup(
            pairs.hint("rebalance"), group_lookup, [f"set_{side}"], "inner"
        )
    duplicates = set_groups.filter(col("twin_count") > 1).withColumn(
        "set_id", col("set")
    )
    duplicates = _generate_tiled_pairs(
        duplicates, ["first", "shared_count"], "twin_count", tile_size
    )
    return (
        pairs.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b"), "shared_count"
        )
        .union(duplicates.select("set_a", "set_b", "shared_count"))
        .select("a.set_id", "b.set_id", "a.size", "b.size", "shared_count")
        .toDF("set_a", "set_b", "size_a", "size_b", "shared_count")
    )


def _filter_shared_members(memberships: DataFrame) -> DataFrame:
    """Keep rows whose member occurs in more than one set, adding its frequency as ``reach``."""
    with_frequency = with_group_aggregates(memberships, ["member"], reach=count("*"))
    return with_frequency.filter(col("reach") > 1)


def _group_identical_sets(shared: DataFrame, min_shared: int) -> DataFrame:
    """Group sets with at least ``min_shared`` shared members by a digest of those members.

    Each set gets its group's representative (``first``) and size (``twin_count``).
    """
    digest = array(*(bit_xor(xxhash64(lit(seed), "member")) for seed in range(2)))
    sets = (
        shared.groupBy("set_id", "size")
        .agg(count("*").alias("shared_count"), digest.alias("digest"))
        .filter(col("shared_count") >= min_shared)
    )
    return with_group_aggregates(
        sets, ["digest"], first=F.min("set_id"), twin_count=count("*")
    )


def _count_shared_members(
    memberships: DataFrame, min_shared: int, tile_size: int, store: Store
) -> DataFrame:
    shared = store(_filter_shared_members(memberships))
    frequent_members = store(
        top_per_group(shared, ["set_id"], [desc("reach"), "member"], min_shared)
        .groupBy("set_id")
        .agg(
            collect_list(when(col("rank") < min_shared, col("member"))).alias("widest")
        )
    )
    prefixes = join_lookup(shared, frequent_members, ["set_id"]).filter(
        ~array_contains("widest", col("member"))
    )
    pairs = (
        _generate_tiled_pairs(prefixes, ["member"], "reach", tile_size)
        .groupBy("set_a", "set_b")
        .agg(count("*").alias("narrow_count"))
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, frequent_members.toDF(f"set_{side}", side), [f"set_{side}"]
        )
    return _add_frequent_member_counts(pairs, shared).filter(
        col("shared_count") >= min_shared
    )


def _generate_tiled_pairs(
    sets: DataFrame, keys: list[str], group_size_col: str, tile_size: int
) -> DataFrame:
    """Pair sets with equal ``keys``, splitting large groups into tiles to avoid join skew."""
    num_bands = ceil(col(group_size_col) / tile_size)
    band = pmod(xxhash64("set_id"), num_bands)
    all_bands = explode(sequence(lit(0), num_bands - 1))
    tile_keys = [*keys, "row", "column"]
    left = sets.select("set_id", *keys, band, all_bands).toDF("set_a", *tile_keys)
    right = sets.select("set_id", *keys, all_bands, band).toDF("set_b", *tile_keys)
    return left.join(right.hint("merge"), tile_keys).filter(col("set_a") < col("set_b"))


def _add_frequent_member_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Look up each side's frequent members (``a``, ``b``) in the other set and add the matches."""
    other_set = when(array_contains("a", col("member")), col("set_b"))
    probes = pairs.withColumn(
        "member", explode_outer(array_union("a", "b"))
    ).withColumn("set_id", other_set.otherwise(col("set_a")))
    joined = join_lookup(
        probes, memberships.select("set_id", "member", "reach"), ["set_id", "member"]
    )
    return joined.groupBy("set_a", "set_b").agg(
        (F.max("narrow_count") + count("reach")).alias("shared_count")
    )
