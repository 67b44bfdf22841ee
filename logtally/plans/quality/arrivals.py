"""Measure the impact of late-arriving and redelivered files on reports that have already run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    when,
)

from logtally.functions.clock import hours_after_day_end
from logtally.functions.columns import sum_or_zero
from logtally.functions.measures import request_count, sum_columns
from logtally.operators.filters import with_date_and_hour
from logtally.plans.reports.run_windows import (
    in_run_windows,
    monthly_windows,
    plan_runs,
)
from logtally.schema import LOG_COLUMNS
from logtally.sources.hours import file_name_in
from logtally.sources.log_files import collect_hourly_file_names
from logtally.sources.parsing import parse_records
from logtally.sources.uploads import get_first_uploads


def compute_daily_completeness(
    requests: DataFrame, uploads: DataFrame, waits: Sequence[int] = (1, 5, 24, 96)
) -> DataFrame:
    """Count each date's requests that had been uploaded by ``hours_after`` hours after its end.

    This shows how long a daily job should wait for late data, and when a rerun is worthwhile.
    """
    has_arrived = col("first_uploaded_at") <= hours_after_day_end(
        "date", col("hours_after")
    )
    return (
        with_date_and_hour(requests)
        .groupBy("date", "file_name")
        .agg(request_count())
        .join(get_first_uploads(uploads), "file_name", "left")
        .withColumn("hours_after", explode(lit(sorted(set(waits)))))
        .groupBy("date", "hours_after")
        .agg(
            *sum_columns("request_count"),
            sum_or_zero(when(has_arrived, col("request_count"))).alias("arrived_count"),
        )
        .withColumn("share", col("arrived_count") / col("request_count"))
    )


def compute_run_coverage(
    runs: DataFrame, requests: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Count the total and late-arriving files and requests in each valid run's window.

    Reports silently skip missing files, so a run with late files needs a rerun. Files with no
    requests are not counted.
    """
    valid_runs = plan_runs(runs).filter(isnull("problem"))
    files = requests.groupBy("file_name").agg(request_count())
    files = files.join(get_first_uploads(uploads), "file_name", "left")
    is_late = isnull("first_uploaded_at") | (
        col("first_uploaded_at") > col("submitted_at")
    )
    run_metrics = (
        in_run_windows(files, monthly_windows(valid_runs))
        .groupBy("run_id")
        .agg(
            count("*").alias("file_count"),
            *sum_columns("request_count"),
            count_if(is_late).alias("late_file_count"),
            sum_or_zero(when(is_late, col("request_count"))).alias(
                "late_request_count"
            ),
        )
    )
    return valid_runs.select("run_id").join(run_metrics, "run_id", "left").fillna(0)


def diff_redelivered_files(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the unchanged, removed and added rows for each archived file redelivered in ``lines``.

    Rows are compared on all columns as multisets, so duplicates count. Only redelivered files
    are parsed.
    """
    is_redelivered = file_name_in(
        set(collect_hourly_file_names(records)) & set(collect_hourly_file_names(lines))
    )
    compare_columns = ["file_name", *LOG_COLUMNS]
    archived = records.filter(is_redelivered).select(
        *compare_columns, lit(False).alias("is_new")
    )
    redelivered = parse_records(lines.filter(is_redelivered)).select(
        *compare_columns, lit(True)
    )
    unchanged_count = least("old", "new")
    return (
        archived.union(redelivered)
        .groupBy(*compare_columns)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy("file_name")
        .agg(
            F.sum(unchanged_count).alias("kept_count"),
            F.sum(col("old") - unchanged_count).alias("removed_count"),
            F.sum(col("new") - unchanged_count).alias("added_count"),
        )
    )
