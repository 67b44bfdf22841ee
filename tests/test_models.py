"""Model tests: holdout accuracy on realistic data and known patterns in synthetic data."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest

from logtally.plans.models import clusters, forecast, oddities, queries, robots, routes
from logtally.plans.traffic.rhythm import count_by_host_and_date
from tests.builders import (
    NOON,
    after_noon,
    make_df,
    record,
    make_requests_df,
    make_traffic_df,
)
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows


def test_robot_classifier_meets_holdout_auc_threshold(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    query = """
        SELECT remote_ip, arg_max(automated, (labelled_at, label_id))
        FROM address_labels WHERE automated IS NOT NULL
        GROUP BY remote_ip HAVING max(labelled_at) >= '2024-03-07'
    """
    holdout_labels = dict(fetch_sql_rows(query, data_dir))
    scores = defaultdict(list)
    for address, held_out, score, automated in collect_sorted_rows(
        queries.automated_address_classifier(spark, data_dir)
    ):
        assert (
            held_out == (address in holdout_labels)
            and 0 <= score <= 1
            and automated == (score >= 0.5)
        )
        scores[holdout_labels.get(address)].append(score)
    assert min(len(scores[True]), len(scores[False])) >= 30
    assert (
        fmean(
            robot_score > human_score
            for robot_score in scores[True]
            for human_score in scores[False]
        )
        >= 0.9
    )


def test_holdout_labels_do_not_leak_into_scores(spark):
    records = [
        record(remote_ip=str(n), status=404 if n % 2 else 200) for n in range(12)
    ]
    training_labels = [(n, str(n), n % 2 == 1, after_noon(-9)) for n in range(10)]

    def score_with_holdout_label(label: bool):
        holdout_labels = [(20, "11", label, after_noon(-9)), (21, "11", label, NOON)]
        labels_df = make_df(spark, "address_labels", training_labels + holdout_labels)
        return robots.predict_robot_scores(
            make_requests_df(spark, records), labels_df, NOON
        )

    assert_same_rows(score_with_holdout_label(True), score_with_holdout_label(False))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, scale):
    count_rows = fetch_sql_rows(
        "SELECT host, date, count(*) FROM traffic GROUP BY ALL", sample_dir(scale)
    )
    counts = {(host, day): count for host, day, count in count_rows}
    forecast_error = naive_error = 0
    forecast_df = queries.host_traffic_forecast(spark, sample_dir(scale))
    for host, day, predicted, actual in collect_sorted_rows(forecast_df):
        assert actual == counts.get((host, day), 0) and 0 <= predicted < math.inf
        forecast_error += abs(predicted - actual)
        naive_error += abs(counts.get((host, day - timedelta(7)), 0) - actual)
    assert forecast_error < 0.95 * naive_error


def test_forecast_preserves_seasonality_despite_spikes_new_hosts_and_future_data(spark):
    monday = datetime(2024, 1, 1)
    baseline = [40, 40, 40, 40, 40, 4, 4] * 4 + [900]
    series = {
        "spike.org": [*baseline[:23], 900, *baseline[24:]],
        "new.org": [0] * 21 + baseline[21:],
    }
    records = [
        record(monday + timedelta(day), host=host)
        for host, counts in series.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    counts = count_by_host_and_date(make_traffic_df(spark, records))
    forecast_df = forecast.forecast_next_week(counts, monday.date(), date(2024, 1, 28))
    assert [
        predicted for *_, predicted in collect_sorted_rows(forecast_df)
    ] == pytest.approx(baseline[:7] * 2, rel=0.1)


def test_each_host_is_assigned_to_nearest_centroid(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    host_hours = fetch_sql_rows(
        "SELECT host, list(hour) FROM traffic GROUP BY host", data_dir
    )
    profiles = {
        host: [request_hours.count(hour) / len(request_hours) for hour in range(24)]
        for host, request_hours in host_hours
        if len(request_hours) >= 50
    }
    assignments = collect_sorted_rows(queries.host_profile_clusters(spark, data_dir))
    profiles_by_cluster = defaultdict(list)
    for host, _, cluster, _ in assignments:
        profiles_by_cluster[cluster].append(profiles[host])
    assert list(profiles_by_cluster) == [0, 1, 2] and len(assignments) == len(profiles)
    centroids = [
        list(map(fmean, zip(*group))) for group in profiles_by_cluster.values()
    ]
    for host, _, cluster, distance in assignments:
        distances = [math.dist(profiles[host], centroid) for centroid in centroids]
        assert distances[cluster] == min(distances) == pytest.approx(distance)


def test_two_distinct_profiles_produce_two_clusters(spark):
    hour_by_host = {"a.org": 0, "b.org": 1, "c.org": 0}
    records = [
        record(after_noon(3600 * hour), host=host)
        for host, hour in hour_by_host.items()
    ] * 50
    assert collect_sorted_rows(
        clusters.cluster_host_profiles(make_traffic_df(spark, records))
    ) == [(host, 50, hour, 0.0) for host, hour in hour_by_host.items()]


def test_route_templates_parameterize_ids_and_names_but_not_static_paths_or_404s(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("klmnopqrstuvwxyz", k=7)) for _ in range(60)})
    paths_by_template = {
        "/news/{id}/edit": [f"/news/{number}/edit" for number in range(3)],
        "/people/{name}": [f"/people/{word}" for word in words],
        "/people/{name}/photo": [f"/people/{word}/photo" for word in words[:5]],
        "/people/search": ["/people/search"] * 40,
        "/img/{id}.png": [f"/img/tile-{number}.png" for number in range(9)],
        "/api/v2": ["/api/v2"],
    }
    records = [
        record(path=path) for paths in paths_by_template.values() for path in paths
    ]
    records += [record(path=f"/{word}", status=404) for word in words]
    templates_df = routes.discover_route_templates(
        make_traffic_df(spark, records)
    ).select("template", "request_count")
    expected = {template: len(paths) for template, paths in paths_by_template.items()}
    assert dict(collect_sorted_rows(templates_df)) == expected | {
        routes.NO_ROUTE: len(words)
    }


def test_nested_name_placeholders_produce_one_template_at_any_depth(spark):
    rng = random.Random(5)

    def make_random_path(depth: int) -> str:
        names = ("".join(rng.choices("klmnopqrstuvwxyz", k=7)) for _ in range(depth))
        return "".join(f"/in/{name}" for name in names)

    records = [
        record(host=f"{n}.org", path=make_random_path(n))
        for n in (1, 3, 5)
        for _ in range(100)
    ]
    templates_df = routes.discover_route_templates(make_traffic_df(spark, records))
    assert collect_sorted_rows(
        templates_df.select("host", "template", "request_count")
    ) == [(f"{depth}.org", "/in/{name}" * depth, 100) for depth in (1, 3, 5)]


def test_route_templates_preserve_totals_and_reduce_cardinality(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    query = "SELECT count(*), count(DISTINCT (host, path)) FROM traffic WHERE path IS NOT NULL"
    [(request_count, path_count)] = fetch_sql_rows(query, data_dir)
    route_rows = queries.path_template_discovery(spark, data_dir).collect()
    assert sum(route.request_count for route in route_rows) == request_count
    assert sum(route.path_count for route in route_rows) == path_count
    assert len(route_rows) < path_count / 2


def test_anomaly_scores_use_per_host_baseline(spark):
    # The path traversal probe is synthetic test data.
    probe = record(path="/../../etc/passwd", method="TRACE", status=400)
    records = [probe, record(method="DELETE")]
    records += [record(), record(host="api.org", method="DELETE")] * 300
    ranked_rows = sorted(
        oddities.rank_unusual_requests(make_traffic_df(spark, records)).collect()
    )
    assert [(row.host, row.rank, row.method, row.score > 0) for row in ranked_rows] == [
        ("api.org", 1, "DELETE", False),
        ("www.example.org", 1, "TRACE", True),
        ("www.example.org", 2, "DELETE", True),
        ("www.example.org", 3, "GET", False),
    ]
    assert ranked_rows[2].reason == "method"


def test_probe_ranks_first_with_smoothed_score_for_any_host_size(spark):
    sizes = (3, 48, 49, 50, 51, 2000)
    records = [
        record(host=f"{size:04}.org", path="/a.html")
        for size in sizes
        for _ in range(size)
    ]
    records += [record(host=f"{size:04}.org", path="/a.bak") for size in sizes]
    top_rows = sorted(
        oddities.rank_unusual_requests(
            make_traffic_df(spark, records), size=1
        ).collect()
    )
    assert [(row.path, row.reason) for row in top_rows] == [
        ("/a.bak", "file_type")
    ] * len(sizes)
    probe_share = len(sizes) / len(records)
    expected = [
        math.log2((size + 10 * (1 - probe_share)) / (1 + 10 * probe_share))
        for size in sizes
    ]
    assert [row.score for row in top_rows] == pytest.approx(expected)


def test_all_rare_file_extensions_score_as_anomalies(spark):
    records = [record(path="/a.html")] * 100 + [
        record(path=f"/a.x{n}") for n in range(300)
    ]
    ranked_df = oddities.rank_unusual_requests(
        make_traffic_df(spark, records), size=400
    )
    assert ranked_df.filter("score > 6 AND reason = 'file_type'").count() == 300
