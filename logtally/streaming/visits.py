"""Streaming sessionization that merges two visits when a late request closes their gap."""

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, explode, sequence, xxhash64

from logtally.functions.clock import to_date, add_seconds
from logtally.functions.measures import request_count, sum_columns
from logtally.operators.filters import filter_valid_traffic
from logtally.operators.joins import broadcast_if_small
from logtally.operators.sessions import merge_spans, aggregate_to_spans
from logtally.plans.content.navigation import VISITOR_KEYS
from logtally.settings import DEFAULT_NOISE, VISIT_GAP_SECONDS, Noise
from logtally.sinks.stored_table import StoredTable
from logtally.streaming.runner import LiveTable, start_merging

_FIELDS = {
    **dict.fromkeys(VISITOR_KEYS, "string"),
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "request_count": "bigint",
    "dates": "string",
}


def live_visits(
    requests: DataFrame,
    folder: str,
    every: str | None = None,
    noise: Noise = DEFAULT_NOISE,
    gap_seconds: int = VISIT_GAP_SECONDS,
) -> LiveTable:
    """Maintain one row per visit, including visits that are still open.

    The table is partitioned by each visit's start and end date, so partition names alone identify
    which partitions new requests can affect, even if a visit began weeks ago.
    """
    table = StoredTable(requests.sparkSession, folder, _FIELDS, "dates")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate_to_spans(
            filter_valid_traffic(batch_df, noise),
            VISITOR_KEYS,
            gap_seconds,
            request_count(),
        )

    def merge_batch(spans_df: DataFrame) -> None:
        affected_dates = _collect_dates_within_gap(spans_df, gap_seconds)
        partitions = [
            name
            for name in table.partitions()
            if _partition_covers_any_date(name, affected_dates)
        ]
        table.rewrite(
            partitions,
            lambda existing_df: merge_visits(existing_df, spans_df, gap_seconds),
        )

    query = start_merging(requests, table, aggregate_batch, merge_batch, every)
    return LiveTable(query, lambda: table.read().drop("dates"))


def merge_visits(
    existing_df: DataFrame, spans_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge new spans into existing visits. Unaffected visitors pass through without a shuffle."""
    existing_df = existing_df.withColumn("visitor", xxhash64(*VISITOR_KEYS))
    visitors_df = broadcast_if_small(
        spans_df.select(xxhash64(*VISITOR_KEYS).alias("visitor"))
    )
    matched_df, unmatched_df = (
        existing_df.join(visitors_df, "visitor", how).drop("visitor")
        for how in ("left_semi", "left_anti")
    )
    combined_df = matched_df.drop("dates").unionByName(spans_df)
    merged_df = merge_spans(
        combined_df, VISITOR_KEYS, gap_seconds, *sum_columns("request_count")
    )
    date_range = concat_ws("_", to_date("started_at"), to_date("ended_at"))
    return unmatched_df.unionByName(
        merged_df.withColumn("dates", date_range).hint("rebalance", "dates")
    )


def _collect_dates_within_gap(spans_df: DataFrame, gap_seconds: int) -> list[str]:
    """Collect the distinct dates within ``gap_seconds`` of any span, sorted."""
    start_date = to_date(add_seconds("started_at", -gap_seconds))
    end_date = to_date(add_seconds("ended_at", gap_seconds))
    dates_df = spans_df.select(
        explode(sequence(start_date, end_date).cast("array<string>"))
    ).distinct()
    return sorted(row[0] for row in dates_df.collect())


def _partition_covers_any_date(partition: str, dates: list[str]) -> bool:
    """Return whether the partition's date range includes any of ``dates``, which must be sorted."""
    start_date, end_date = partition.split("_")
    index = bisect_left(dates, start_date)
    return index < len(dates) and dates[index] <= end_date
