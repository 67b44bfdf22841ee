"""Analyses of paths and query strings as logged, without decoding or normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from logtally.functions.measures import address_count, bytes_total, request_count
from logtally.operators.joins import join_lookup
from logtally.operators.ranking import top_per_group


def find_top_paths(traffic: DataFrame, limit: int = 20) -> DataFrame:
    """Return each host's most requested paths, with distinct client counts and total bytes."""
    path_totals = (
        traffic.filter(isnotnull("path"))
        .groupBy("host", "path")
        .agg(request_count(), address_count(), bytes_total())
    )
    return top_per_group(
        path_totals, ["host"], [desc("request_count"), "path"], limit
    ).select("host", "path", "rank", "request_count", "address_count", "bytes_total")


def compute_folder_totals(traffic: DataFrame, max_depth: int = 3) -> DataFrame:
    """Sum requests and bytes per folder, including subfolders. The root, '/', has depth 1."""
    slash_count = octet_length("path") - octet_length(replace("path", lit("/")))
    prefix = call_function("substring_index", col("path"), lit("/"), col("depth"))
    return (
        traffic.filter(col("path").startswith("/"))
        .withColumn(
            "depth", explode(sequence(lit(1), least(slash_count, lit(max_depth))))
        )
        .groupBy("host", concat(prefix, lit("/")).alias("folder"), "depth")
        .agg(request_count(), bytes_total())
    )


def broken_paths(traffic: DataFrame, min_missing: int = 2) -> DataFrame:
    """Find paths whose GETs returned 404 at least ``min_missing`` times after their last 200."""
    get_requests = traffic.filter((col("method") == "GET") & isnotnull("path"))
    last_successes = (
        get_requests.filter(col("status") == 200)
        .groupBy("host", "path")
        .agg(F.max("timestamp").alias("last_ok_at"))
    )
    return (
        join_lookup(
            get_requests.filter(col("status") == 404),
            last_successes,
            ["host", "path"],
            "inner",
        )
        .filter(col("timestamp") > col("last_ok_at"))
        .groupBy("host", "path", "last_ok_at")
        .agg(
            F.min("timestamp").alias("first_missing_at"),
            count("*").alias("missing_count"),
            address_count(),
        )
        .filter(col("missing_count") >= min_missing)
    )


def compute_parameter_usage(traffic: DataFrame) -> DataFrame:
    """Count requests, occurrences and distinct values per host and query parameter name.

    Each request emits one row per name-value pair, plus a null-valued row per distinct name. The
    null-valued rows count the requests, so one pass computes all three metrics.
    """

    def parse_name(pair: Column) -> Column:
        return substring_index(pair, "=", 1)

    def parse_pair(pair: Column) -> Column:
        value = substr(pair, length(parse_name(pair)) + 2)
        return struct(parse_name(pair).alias("name"), value.alias("value"))

    def build_request_marker(name: Column) -> Column:
        return struct(name.alias("name"), lit(None).cast("string").alias("value"))

    names = array_distinct(transform("pieces", parse_name))
    entries = concat(
        transform("pieces", parse_pair), transform(names, build_request_marker)
    )
    return (
        traffic.filter(isnotnull("params"))
        .withColumn("pieces", split("params", "&"))
        .select("host", inline(entries))
        .filter(col("name") != "")
        .groupBy("host", "name", "value")
        .count()
        .groupBy("host", "name")
        .agg(
            F.sum(when(isnull("value"), col("count"))).alias("request_count"),
            F.sum(when(isnotnull("value"), col("count"))).alias("piece_count"),
            count("value").alias("value_count"),
        )
    )
