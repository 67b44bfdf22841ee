"""Route templates learned from the paths, such as ``/news/{id}/edit`` or ``/people/{name}``.

A *slot* is a place in a host's paths: what comes before it, and the file extension in it. A slot
is variable if the host serves many different values there. Only requests that succeeded count as
evidence, so a scanner's guesses teach nothing.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    lit,
    map_from_entries,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from logtally.functions.measures import first_peak, request_count, sum_columns
from logtally.operators.joins import join_lookup, with_group_aggregates
from logtally.workspace import intermediate_tables, materialized

NO_ROUTE = "(no route)"

_EXTENSION_PATTERN = r"(?:\.[A-Za-z][A-Za-z0-9]{0,4})?"
# Numbers, UUIDs and long hexadecimal values are always treated as identifiers.
_IDENTIFIER_PATTERN = (
    r"(?<=/)(?:[0-9]+|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
    r"|(?=[a-fA-F]*[0-9])\p{XDigit}{6,})"
    rf"(?={_EXTENSION_PATTERN}(?:/|\z))"
)
_SLOT_KEYS = ["host", "slot"]


def discover_route_templates(
    traffic: DataFrame,
    min_id_values: int = 8,
    min_name_values: int = 50,
    max_share: float = 0.2,
) -> DataFrame:
    """Return the request count, path count and most requested path per host and ``template``.

    A slot needs ``min_id_values`` distinct values containing a digit to become ``{id}``, or
    ``min_name_values`` without one to become ``{name}``. A value with more than ``max_share`` of
    the slot's requests stays a literal route, like ``/people/search``. Each iteration builds on
    the previous one's templates, so slots that follow a variable slot pool their counts. A host
    has converged once an iteration leaves it unchanged. Templates with no successful requests are
    treated as probes or typos and grouped into a single ``NO_ROUTE`` row per host.
    """
    routes = (
        traffic.filter(isnotnull("path"))
        .groupBy("host", col("path").alias("example_path"))
        .agg(
            request_count(),
            count_if(col("status").between(200, 399)).alias("served_count"),
        )
        .withColumns({"path_count": lit(1), "example_count": col("request_count")})
        .withColumn(
            "template", regexp_replace("example_path", _IDENTIFIER_PATTERN, "{id}")
        )
    )
    with intermediate_tables(traffic.sparkSession) as store:
        converged_routes = []
        while True:
            routes = store(
                _aggregate_by_template(routes).withColumn(
                    "route", unhex(md5("template"))
                )
            )
            segments = _extract_segments(routes)
            variable_values = _find_variable_values(
                segments, min_id_values, min_name_values, max_share
            )
            changes = store(
                _changes(
                    join_lookup(
                        segments, variable_values, [*_SLOT_KEYS, "value"], "inner"
                    )
                )
            )
            if changes.isEmpty():
                break
            changed_hosts = changes.select("host").distinct()
            converged_routes.append(
                join_lookup(routes, changed_hosts, ["host"], "left_anti")
            )
            routes = _apply_template_changes(
                join_lookup(routes, changed_hosts, ["host"], "left_semi"), changes
            )
        final_template = when(col("served_count") > 0, col("template")).otherwise(
            NO_ROUTE
        )
        routes = _aggregate_by_template(
            reduce(DataFrame.union, converged_routes, routes).withColumn(
                "template", final_template
            )
        )
        return materialized(
            routes.select(
                "host", "template", "request_count", "path_count", "example_path"
            )
        )


def _aggregate_by_template(routes: DataFrame) -> DataFrame:
    top_path = first_peak("example_count", "example_path")
    return routes.groupBy("host", "template").agg(
        *sum_columns("request_count", "served_count", "path_count"),
        top_path["at"].alias("example_path"),
        top_path["height"].alias("example_count"),
    )


def _extract_segments(routes: DataFrame) -> DataFrame:
    """Explode routes into literal segments, with their ``slot`` and candidate ``placeholder``."""
    value = col("value")
    placeholder_type = when(value.rlike(r"\A[^.]*[0-9]"), "{id}").otherwise("{name}")
    placeholder = concat(
        placeholder_type, regexp_extract(value, rf"{_EXTENSION_PATTERN}\z", 0)
    )
    prefix = call_function(
        "substring_index", col("template"), lit("/"), col("position")
    )
    return (
        routes.select(
            "*", posexplode(split("template", "/")).alias("position", "value")
        )
        .filter((value != "") & ~value.startswith("{"))
        .withColumn("placeholder", placeholder)
        .withColumn("slot", xxhash64(prefix, "placeholder"))
        .select(
            *_SLOT_KEYS, "route", "position", "value", "placeholder", "served_count"
        )
    )


def _find_variable_values(
    segments: DataFrame, min_id_values: int, min_name_values: int, max_share: float
) -> DataFrame:
    """Find values in high-cardinality slots with at most ``max_share`` of the slot's requests."""
    served_count = col("served_count")
    value_counts = segments.groupBy(*_SLOT_KEYS, "placeholder", "value").agg(
        *sum_columns("served_count")
    )
    min_cardinality = when(
        col("placeholder").startswith("{id}"), min_id_values
    ).otherwise(min_name_values)
    return (
        with_group_aggregates(
            value_counts,
            _SLOT_KEYS,
            variety=count_if(served_count > 0),
            total=F.sum(served_count),
        )
        .filter(
            (col("variety") >= min_cardinality)
            & (served_count <= max_share * col("total"))
        )
        .select(*_SLOT_KEYS, "value")
    )


def _changes(variable_segments: DataFrame) -> DataFrame:
    """Build a position-to-placeholder map for each route that has variable segments."""
    placeholders = map_from_entries(collect_list(struct("position", "placeholder")))
    return variable_segments.groupBy("host", "route").agg(
        placeholders.alias("placeholders")
    )


def _apply_template_changes(routes: DataFrame, changes: DataFrame) -> DataFrame:
    def replace_segment(segment: Column, position: Column) -> Column:
        return coalesce(try_element_at("placeholders", position), segment)

    return routes.join(changes, ["host", "route"], "left").withColumn(
        "template", array_join(transform(split("template", "/"), replace_segment), "/")
    )
