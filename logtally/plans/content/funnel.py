"""Funnel analysis: visitor conversion and drop-off across a sequence of pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    posexplode,
    when,
)

from logtally.functions.clock import add_seconds
from logtally.operators.timeline import with_preceding_max
from logtally.plans.content.navigation import VISITOR_KEYS
from logtally.workspace import intermediate_tables, materialized


def application_steps() -> list[Column]:
    """Return predicates for the home page, then the two steps of any application form."""
    path = col("path")
    return [path == "/", path.endswith("/apply/step-1"), path.endswith("/apply/step-2")]


def compute_funnel(
    traffic: DataFrame, steps: Sequence[Column], within_seconds: int = 3600
) -> DataFrame:
    """Count visitors per host and ``step``, with the conversion rate from step 1 as ``share``.

    A visitor reaches a step with a successful request for it and for each earlier step, at
    strictly increasing timestamps and ``within_seconds`` of the first. The latest possible start
    is always optimal, so each step needs one as-of lookup instead of a self-join of requests.
    """
    step_numbers = array(
        *(when(condition, number) for number, condition in enumerate(steps, 1))
    )
    step, started = col("step"), col("started")
    with intermediate_tables(traffic.sparkSession) as store:
        events = store(
            traffic.filter(col("status") == 200)
            .select(
                *VISITOR_KEYS,
                "timestamp",
                explode(array_compact(step_numbers)).alias("step")
            )
            .distinct()
        )
        reached = last_reached = events.filter(step == 1).withColumn(
            "started", col("timestamp")
        )
        for number in range(2, len(steps) + 1):
            combined = last_reached.unionByName(
                events.filter(step == number), allowMissingColumns=True
            )
            last_reached = store(
                with_preceding_max(combined, VISITOR_KEYS, started, "best")
                .select(*events.columns, col("best").alias("started"))
                .filter(step == number)
                .filter(col("timestamp") <= add_seconds(started, within_seconds))
            )
            reached = reached.union(last_reached)

        counts = array(
            *(count_if(step >= number) for number in range(1, len(steps) + 1))
        )
        return materialized(
            reached.groupBy(*VISITOR_KEYS)
            .agg(F.max(step).alias("step"))
            .groupBy("host")
            .agg(counts.alias("counts"))
            .select("*", posexplode("counts").alias("index", "visitor_count"))
            .select(
                "host",
                (col("index") + 1).alias("step"),
                "visitor_count",
                (col("visitor_count") / col("counts")[0]).alias("share"),
            )
        )
