"""Request exclusions: noise, invalid rows and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, xxhash64

from logtally.functions.files import file_day
from logtally.functions.http import has_valid_host
from logtally.functions.measures import request_count
from logtally.operators.joins import broadcast_if_small, join_lookup
from logtally.schema import LOG_COLUMNS
from logtally.settings import DEFAULT_NOISE, Noise
from logtally.workspace import materialized

RULE_FIELDS = ("remote_ip", "user_agent")


def compute_exclusion_funnel(
    requests: DataFrame, noise: Noise = DEFAULT_NOISE
) -> DataFrame:
    """Count the requests dropped by each exclusion, and those remaining, per ``file_day``."""
    exclude_nulls = lit(not noise.keep_unknown)
    outcome = (
        when(exclude_nulls & isnull("remote_ip"), "null_ip")
        .when(col("remote_ip").isin(list(noise.addresses)), "scanner")
        .when(exclude_nulls & isnull("user_agent"), "null_agent")
        .when(col("user_agent").isin(list(noise.agents)), "monitor")
        .when(isnull("host"), "null_host")
        .when(~has_valid_host(), "junk_host")
        .when(isnull("timestamp"), "unreadable_time")
        .otherwise("counted")
    )
    day_total = F.sum("request_count").over(Window.partitionBy("file_day"))
    return (
        requests.groupBy(file_day().alias("file_day"), outcome.alias("outcome"))
        .agg(request_count())
        .withColumn("share", col("request_count") / day_total)
    )


def get_rule_values(rules: DataFrame, field: str) -> DataFrame:
    """Return the distinct noise rule values for ``field``, in a column of that name."""
    field_rules = rules.filter((col("match_field") == field) & isnotnull("match_value"))
    return field_rules.select(col("match_value").alias(field)).distinct()


def apply_noise_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop requests that match a noise rule. A null IP address or user agent never matches."""
    for field in RULE_FIELDS:
        requests = join_lookup(
            requests, get_rule_values(rules, field), [field], "left_anti"
        )
    return requests


def deduplicate_requests(records: DataFrame) -> DataFrame:
    """Return one row per distinct record, with its first file, occurrence count and file count.

    Duplicates are rare, so the first pass shuffles only row hashes. Records with a unique hash
    pass straight through; the rest are grouped by all log columns.
    """
    hashed = records.withColumn("fingerprint", xxhash64(*LOG_COLUMNS))
    duplicate_hashes = (
        hashed.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    duplicate_hashes = broadcast_if_small(materialized(duplicate_hashes))
    one = lit(1).cast("bigint")
    unique_records = join_lookup(hashed, duplicate_hashes, ["fingerprint"], "left_anti")
    return (
        join_lookup(hashed, duplicate_hashes, ["fingerprint"], "left_semi")
        .groupBy("fingerprint", *LOG_COLUMNS, "file_name")
        .count()
        .groupBy("fingerprint", *LOG_COLUMNS)
        .agg(
            F.min("file_name").alias("first_file"),
            F.sum("count").alias("copy_count"),
            count("*").alias("file_count"),
        )
        .drop("fingerprint")
        .union(unique_records.select(*LOG_COLUMNS, "file_name", one, one))
    )
