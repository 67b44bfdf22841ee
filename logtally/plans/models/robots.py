"""Classify IP addresses as robot or human from behavioural features and analyst labels."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    isnull,
    lit,
    log1p,
    sqrt,
    struct,
    substring_index,
    trim,
    when,
)

from logtally.functions.clock import period_number, timestamp_ntz_literal
from logtally.functions.http import classify_user_agent, is_denied
from logtally.workspace import materialized

_ASSET_EXTENSIONS = ("css", "js", "ico", "svg", "woff", "woff2")
# Counts are log-transformed, so approximate distinct counts suffice and cost a few bytes per IP.
_APPROX_DISTINCT_RSD = 0.1


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each IP address's latest non-null ``automated`` label and its ``labelled_at``."""
    latest = F.max(struct("labelled_at", "label_id", "automated")).alias("latest")
    return (
        labels.filter(isnotnull("automated"))
        .groupBy("remote_ip")
        .agg(latest)
        .select("remote_ip", "latest.automated", "latest.labelled_at")
    )


def build_behaviour_features(requests: DataFrame) -> DataFrame:
    """Build one row of numeric features per IP address in a single aggregation.

    No feature is derived from the address itself. A robot can spoof its user agent, but it rarely
    loads stylesheets, signs in or goes idle at night.
    """

    def sqrt_share(condition: Column) -> Column:
        return sqrt(count_if(condition) / count("*"))

    def log_distinct_count(value: Column | str) -> Column:
        return log1p(approx_count_distinct(value, _APPROX_DISTINCT_RSD))

    features = {
        "requests": log1p(count("*")),
        "hosts": log_distinct_count("host"),
        "paths": log_distinct_count("path"),
        "minutes": log_distinct_count(period_number("timestamp", 60)),
        "hours": log_distinct_count(period_number("timestamp", 3600)),
        "not_browser": sqrt_share(col("kind").isin("robot", "tool")),
        "no_agent": sqrt_share(isnull("user_agent")),
        "assets": sqrt_share(substring_index("path", ".", -1).isin(*_ASSET_EXTENSIONS)),
        "signed_in": sqrt_share(trim("email") != ""),
        "at_night": sqrt_share(hour("timestamp") < 6),
        "posts": sqrt_share(col("method") == "POST"),
        "rare_methods": sqrt_share(~col("method").isin("GET", "POST")),
        "not_modified": sqrt_share(col("status") == 304),
        "not_found": sqrt_share(col("status") == 404),
        "denied": sqrt_share(is_denied()),
    }
    return (
        requests.filter(isnotnull("remote_ip"))
        .withColumn("kind", classify_user_agent())
        .groupBy("remote_ip")
        .agg(*(value.alias(name) for name, value in features.items()))
    )


def predict_robot_scores(
    requests: DataFrame, labels: DataFrame, hold_out_from: datetime
) -> DataFrame:
    """Predict each IP address's robot probability by logistic regression on behavioural features.

    Addresses last labelled at or after ``hold_out_from`` are ``held_out``: none of their labels
    are used for training, so they can be used for evaluation. If the training set lacks either
    class, every address gets the Laplace-smoothed share of robots among the training labels.
    """
    features = build_behaviour_features(requests)
    is_held_out = coalesce(
        col("labelled_at") >= timestamp_ntz_literal(hold_out_from), lit(False)
    )
    addresses = materialized(
        features.join(get_latest_labels(labels), "remote_ip", "left").select(
            "remote_ip",
            is_held_out.alias("held_out"),
            when(~is_held_out, col("automated").cast("double")).alias("label"),
            array(*features.columns[1:]).alias("features"),
        )
    ).withColumn("features", array_to_vector("features"))

    training_set = addresses.filter(isnotnull("label"))
    label_count, robot_count = training_set.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < robot_count < label_count:
        # A fixed prior on the weights: regularisation weakens as the training set grows.
        model = LogisticRegression(regParam=max(5 / label_count, 1e-4), tol=1e-5).fit(
            training_set
        )
        scored = model.transform(addresses).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = addresses.withColumn(
            "score", lit((robot_count + 1) / (label_count + 2))
        )
    is_automated = (col("score") >= 0.5).alias("automated")
    return scored.select("remote_ip", "held_out", "score", is_automated)
