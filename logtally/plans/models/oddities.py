"""Unsupervised detection of requests that are anomalous for their host.

Each request is encoded as a few coarse features, and each host is modelled with one histogram per
feature (Goldstein and Dengel, "Histogram-based Outlier Score", 2012). Most requests therefore
aggregate into a few patterns. All features except the file extension have small, fixed domains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    element_at,
    floor,
    greatest,
    lit,
    log,
    log2,
    map_from_entries,
    octet_length,
    posexplode,
    struct,
    substring_index,
    when,
)

from logtally.functions.http import classify_user_agent
from logtally.functions.measures import request_count, sum_columns
from logtally.operators.joins import join_lookup, with_group_aggregates
from logtally.operators.ranking import top_per_group
from logtally.task_sizes import bounded_tasks
from logtally.workspace import intermediate_tables, materialized

_METHODS = ("GET", "HEAD", "POST", "PUT", "PATCH", "DELETE", "OPTIONS")
_PROTOCOLS = ("HTTP/1.0", "HTTP/1.1", "HTTP/2.0", "HTTP/3.0")
_EXAMPLE_COLUMNS = (
    "timestamp",
    "remote_ip",
    "method",
    "path",
    "params",
    "status",
    "user_agent",
)
_FILE_TYPE_FEATURE = "file_type"


def rank_unusual_requests(
    traffic: DataFrame, size: int = 20, prior_requests: int = 10
) -> DataFrame:
    """Rank each host's most anomalous request patterns, with the earliest request as an example.

    ``score`` is the sum over all features of the log2 frequency ratio between the host's most
    common value and the request's value; a fully typical request scores 0. ``reason`` is the
    feature that contributes most, and ``request_count`` is the number of requests in the pattern.

    Each host's histograms are smoothed with ``prior_requests`` pseudo-counts that follow the
    distribution across all hosts. The prior has less weight for hosts with more requests.
    """
    features = _encode_fixed_features()
    basename = substring_index("path", "/", -1)
    extension = when(
        basename.contains("."), substring_index(basename, ".", -1)
    ).otherwise("")
    feature_values = array(*features.values()).cast("array<string>")
    example = F.min(struct(*_EXAMPLE_COLUMNS)).alias("example")
    with bounded_tasks(traffic), intermediate_tables(traffic.sparkSession) as store:
        grouped = traffic.groupBy(
            "host", feature_values.alias("values"), extension.alias("ending")
        )
        patterns = store(grouped.agg(request_count(), example))
        rarities = store(_compute_rarities(patterns, prior_requests))
        is_extension = col("trait") == len(features)
        extension_rarities = rarities.filter(is_extension).select(
            "host", col("value").alias("ending"), "rarity"
        )
        scored = join_lookup(
            patterns, _build_host_models(rarities.filter(~is_extension)), ["host"]
        )
        scored = join_lookup(scored, extension_rarities, ["host", "ending"])

        feature_scores = [
            col("model")[index][col("values")[index]] for index in range(len(features))
        ]
        feature_scores.append(col("rarity"))
        scored = scored.withColumns(
            {"rarities": array(*feature_scores), "score": sum(feature_scores)}
        )
        rarest_position = array_position("rarities", array_max("rarities")).cast("int")
        reason = when(
            col("score") > 0,
            element_at(lit([*features, _FILE_TYPE_FEATURE]), rarest_position),
        )
        top_patterns = top_per_group(
            scored, ["host"], [desc("score"), "example", "rarities"], size
        )
        columns = (
            "host",
            "rank",
            "score",
            reason.alias("reason"),
            "request_count",
            "example.*",
        )
        return materialized(top_patterns.select(*columns))


def _encode_fixed_features() -> dict[str, Column]:
    """Encode each fixed-domain feature as a small integer, using -1 for missing values."""

    def bucket_log_scale(value: Column) -> Column:
        return floor(log(4.0, when(value >= 0, value.cast("bigint") + 1)))

    def encode_category(value: Column, categories: tuple[str, ...]) -> Column:
        return array_position(lit(list(categories)), value)

    path, status = col("path"), col("status")
    request_target = concat_ws("?", path, "params")
    features = {
        "method": encode_category(col("method"), _METHODS),
        "protocol": encode_category(col("protocol"), _PROTOCOLS),
        "status": when(status.between(100, 599), status),
        "agent": encode_category(
            classify_user_agent(), ("desktop", "mobile", "tool", "robot")
        ),
        "time_of_day": floor(col("hour") / 4),
        "odd_characters": request_target.rlike(r"""\.\.|/\.|//|[<>'"\;|`$]"""),
        "path_length": bucket_log_scale(octet_length(path)),
        "params_length": bucket_log_scale(octet_length("params")),
        "request_time": bucket_log_scale(col("request_time")),
        "bytes_sent": bucket_log_scale(col("bytes_sent")),
    }
    return {
        name: coalesce(value.cast("int"), lit(-1)) for name, value in features.items()
    }


def _compute_rarities(patterns: DataFrame, prior_requests: int) -> DataFrame:
    """Compute the smoothed ``rarity`` in bits per host, feature index (``trait``) and ``value``."""
    count = col("request_count")
    prior = col("prior")
    feature_values = posexplode(array_append("values", col("ending"))).alias(
        "trait", "value"
    )
    host_counts = patterns.select("host", count, feature_values).groupBy(
        "host", "trait", "value"
    )
    host_counts = host_counts.agg(*sum_columns("request_count"))
    global_counts = host_counts.groupBy("trait", "value").agg(
        *sum_columns("request_count")
    )
    priors = with_group_aggregates(
        global_counts, ["trait"], total=F.sum(count), most=F.max(count)
    ).select(
        "trait",
        "value",
        (prior_requests * count / col("total")).alias("prior"),
        (prior_requests * col("most") / col("total")).alias("greatest_prior"),
    )
    smoothed = join_lookup(host_counts, priors, ["trait", "value"])
    # After smoothing, the most likely value may be one never observed on this host.
    max_count = F.max(greatest(count + prior, "greatest_prior"))
    return with_group_aggregates(smoothed, ["host", "trait"], most=max_count).select(
        "host", "trait", "value", log2(col("most") / (count + prior)).alias("rarity")
    )


def _build_host_models(rarities: DataFrame) -> DataFrame:
    """Build each host's bounded-size ``model``: a map of fixed feature index to value to rarity."""
    return (
        rarities.groupBy("host", "trait")
        .agg(
            map_from_entries(collect_list(struct("value", "rarity"))).alias("rarities")
        )
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("trait", "rarities"))).alias("model"))
    )
