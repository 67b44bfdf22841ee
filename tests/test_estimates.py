"""Tests that validate sketch estimates and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from logtally.plans.estimates import queries, sketches
from logtally.schema import LOG_COLUMNS
from tests.builders import after_noon, record, make_traffic_df
from tests.compare import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["realistic", "hostile"])
def data_dir(request, sample_dir, hostile_dir) -> str:
    return hostile_dir if request.param == "hostile" else sample_dir("sf0.01")


def test_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(
        """
        SELECT unnest(['day', 'week', 'all']) AS grain,
            unnest([date::TEXT, date_trunc('week', date)::DATE::TEXT, 'all']), host, remote_ip
        FROM traffic
        """,
        data_dir,
    )
    visitor_counts = Counter(row[:3] for row in set(exact_rows))
    actual = collect_sorted_rows(queries.approx_host_visitors(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == Counter(row[:3] for row in exact_rows)
    assert {row[:3]: row[4] for row in actual} == pytest.approx(
        dict(visitor_counts), rel=0.04, abs=1
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = """
        SELECT coalesce(host, '*'), list(request_time ORDER BY request_time)
        FROM traffic WHERE request_time >= 0 GROUP BY ROLLUP (host)
    """
    times_by_host = dict(fetch_sql_rows(query, data_dir))
    actual = collect_sorted_rows(queries.approx_request_time_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        host: len(times_by_host[host]) for host in times_by_host
    }
    for host, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(times_by_host[host], value)
            upper_rank = bisect_right(times_by_host[host], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.001) * count
                and upper_rank >= (probability - 0.001) * count
            )


def test_sample_contains_up_to_twenty_source_rows_per_host(spark, data_dir):
    source_rows = fetch_sql_rows(
        f"SELECT {', '.join(LOG_COLUMNS)} FROM traffic", data_dir
    )
    host_index = LOG_COLUMNS.index("host")
    host_counts = Counter(row[host_index] for row in source_rows)
    sampled_rows = collect_sorted_rows(queries.request_sample_by_host(spark, data_dir))
    assert Counter(row[:-1] for row in sampled_rows) <= Counter(source_rows)
    assert Counter((row[host_index], row[-1]) for row in sampled_rows) == {
        (host, count): min(count, 20) for host, count in host_counts.items()
    }


def test_reprocessing_a_day_overwrites_its_sketch(spark, tmp_path):
    def make_daily_traffic(day: int, visitor_ids: range):
        return make_traffic_df(
            spark,
            [record(after_noon(day * 86_400), remote_ip=str(n)) for n in visitor_ids],
        )

    sketch_store = sketches.VisitorSketchStore(spark, str(tmp_path))
    sketch_store.store(
        make_daily_traffic(0, range(30_000)).union(
            make_daily_traffic(1, range(-9000, 0))
        )
    )
    sketch_store.store(make_daily_traffic(1, range(20_000, 40_000)))
    overall = sketch_store.estimates().filter("grain = 'all'").first()
    assert overall.request_count == 50_000
    assert overall.visitor_estimate == pytest.approx(40_000, rel=0.04)


def test_finds_heavy_hitter_among_many_rare_urls(spark):
    paths = ["/heavy"] * 10 + ["/nearly"] * 9 + [f"/{number}" for number in range(4981)]
    heavy_hitters_df = sketches.find_heavy_hitter_urls(
        make_traffic_df(spark, [record(path=path) for path in paths])
    )
    assert collect_sorted_rows(heavy_hitters_df) == [
        ("www.example.org", "/heavy", 10, 5000)
    ]


def test_sketches_remain_accurate_at_high_cardinality(spark):
    id_col = col("id")
    path_col = when(id_col < 400, "/heavy").when(id_col < 799, "/nearly")
    traffic_df = spark.range(200_000, numPartitions=5).select(
        lit("a.org").alias("host"),
        path_col.otherwise(id_col.cast("string")).alias("path"),
        id_col.cast("int").alias("request_time"),
    )
    assert collect_sorted_rows(sketches.find_heavy_hitter_urls(traffic_df)) == [
        ("a.org", "/heavy", 400, 200_000)
    ]
    for _, count, *quantiles in collect_sorted_rows(
        sketches.estimate_request_time_quantiles(traffic_df)
    ):
        assert count == 200_000
        assert quantiles == pytest.approx(
            [100_000, 180_000, 198_000], abs=0.001 * count
        )
