"""Visits and page transitions. A visitor is identified by host, IP address and user agent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from logtally.functions.clock import add_seconds
from logtally.functions.measures import bytes_total, request_count, sum_columns
from logtally.operators.graph import page_rank
from logtally.operators.joins import with_group_aggregates
from logtally.operators.neighbours import count_transitions
from logtally.operators.sessions import merge_spans, aggregate_to_spans
from logtally.settings import VISIT_GAP_SECONDS
from logtally.task_sizes import bounded_tasks
from logtally.workspace import Store, intermediate_tables, materialized

VISITOR_KEYS = ("host", "remote_ip", "user_agent")


def sessionize_visits(
    traffic: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Return one row per visit, with its start and end, entry and exit paths, requests and bytes.

    Timestamp ties are broken by path.
    """
    event = struct("timestamp", "path")
    entry_exit = F.min(event).alias("entry"), F.max(event).alias("exit")
    spans = aggregate_to_spans(
        traffic, VISITOR_KEYS, gap_seconds, *entry_exit, request_count(), bytes_total()
    )
    visits = merge_spans(
        spans,
        VISITOR_KEYS,
        gap_seconds,
        F.min("entry")["path"].alias("entry_path"),
        F.max("exit")["path"].alias("exit_path"),
        *sum_columns("request_count", "bytes_total"),
    )
    # Bound the task size: min/max over a struct makes each task sort its entire input.
    with bounded_tasks(traffic):
        return materialized(visits)


def filter_page_views(traffic: DataFrame) -> DataFrame:
    """Keep successful GET requests for pages. Paths containing a dot are excluded as files."""
    is_page_view = (
        (col("method") == "GET") & (col("status") == 200) & ~col("path").contains(".")
    )
    return traffic.filter(is_page_view).select(*VISITOR_KEYS, "timestamp", "path")


def compute_page_transitions(
    traffic: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Count direct page-to-page transitions, with each one's ``share`` of those from its page."""
    with bounded_tasks(traffic), intermediate_tables(traffic.sparkSession) as store:
        transitions = materialized(
            _count_page_transitions(
                store(filter_page_views(traffic)), gap_seconds, store
            )
        )
    return (
        with_group_aggregates(
            transitions, ["host", "from_path"], departures=F.sum("move_count")
        )
        .withColumn("share", col("move_count") / col("departures"))
        .drop("departures")
    )


def page_importance(
    traffic: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute each viewed page's PageRank within its host, weighting edges by transition count."""
    with intermediate_tables(traffic.sparkSession) as store:
        with bounded_tasks(traffic):
            page_views = store(filter_page_views(traffic))
            transitions = _count_page_transitions(page_views, VISIT_GAP_SECONDS, store)
        pages = page_views.select("host", "path").distinct().toDF("graph", "node")
        edges = transitions.toDF("graph", "source", "target", "weight")
        return page_rank(pages, edges, iterations, damping).toDF(
            "host", "path", "score"
        )


def _count_page_transitions(
    page_views: DataFrame, gap_seconds: int, store: Store
) -> DataFrame:
    def build_transition(previous: Column, current: Column) -> Column:
        within_gap = current["timestamp"] <= add_seconds(
            previous["timestamp"], gap_seconds
        )
        path_cols = previous["path"].alias("from_path"), current["path"].alias(
            "to_path"
        )
        is_transition = within_gap & (previous["path"] != current["path"])
        return when(is_transition, struct(previous["host"].alias("host"), *path_cols))

    transitions = count_transitions(
        page_views, VISITOR_KEYS, ["timestamp", "path"], build_transition, store
    )
    return transitions.select("step.*", col("count").alias("move_count"))
