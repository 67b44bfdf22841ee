"""Tests that compare operators with brute-force results on random data with key skew."""

import itertools
import random
from collections import Counter, defaultdict
from ipaddress import IPv4Address, IPv4Network

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, struct

from logtally.operators import graph, timeline
from logtally.operators.address_blocks import with_cidr_block
from logtally.operators.neighbours import count_transitions
from logtally.operators.overlap import find_overlapping_sets
from logtally.operators.sampling import sample_per_group
from logtally.operators.sessions import merge_spans, aggregate_to_spans
from tests.builders import after_noon, make_df
from tests.compare import collect_sorted_rows

EVENTS_SCHEMA = "key string, timestamp timestamp_ntz, second bigint, value bigint"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture
def events(chance) -> list[tuple]:
    """Generate events unique by key and second, with gaps near the window and bucket sizes."""
    rows = []
    for key, size in (("hot", 400), ("cold", 30), ("single", 1), (None, 30)):
        gaps = chance.choices(
            (1, 1, 2, 59, 60, 61, 300, 599, 600, 601, 4096, 20_000), k=size
        )
        for second in itertools.accumulate(gaps):
            rows.append(
                (key, after_noon(second), second, chance.choice((None, -3, 1, 2, 7)))
            )
    return chance.sample(rows, len(rows))


def collect_by_event(df) -> dict[tuple, object]:
    return {
        (key, second): result for key, _, second, _, result in collect_sorted_rows(df)
    }


def brute_force_window_aggregate(events, aggregate, in_window) -> dict[tuple, object]:
    """For each event, aggregate its key's non-null values whose offset in seconds is in the window."""
    results = {}
    for key, _, current_second, _ in events:
        values = [
            v
            for k, _, s, v in events
            if k == key and in_window(s - current_second) and v is not None
        ]
        results[key, current_second] = aggregate(values) if values else None
    return results


def test_running_total(spark, events):
    events_df = make_df(spark, EVENTS_SCHEMA, events)
    result_df = timeline.with_running_total(
        events_df, ["key"], col("second"), col("value"), "result"
    )
    assert collect_by_event(result_df) == brute_force_window_aggregate(
        events, sum, lambda offset: offset <= 0
    )


@pytest.mark.parametrize("seconds", [1, 60, 5000])
def test_rolling_total(spark, events, seconds):
    events_df = make_df(spark, EVENTS_SCHEMA, events)
    result_df = timeline.with_rolling_total(
        events_df, ["key"], col("value"), seconds, "result"
    )
    assert collect_by_event(result_df) == brute_force_window_aggregate(
        events, sum, lambda offset: -seconds < offset <= 0
    )


def test_preceding_max_and_following_min(spark, events):
    sparse_events = [
        (key, timestamp, s, s if value == 7 else None)
        for key, timestamp, s, value in events
    ]
    events_df = make_df(spark, EVENTS_SCHEMA, sparse_events)
    preceding_max_df = timeline.with_preceding_max(
        events_df, ["key"], col("value"), "result"
    )
    following_min_df = timeline.with_following_min(
        events_df, ["key"], col("value"), "result"
    )
    assert collect_by_event(preceding_max_df) == brute_force_window_aggregate(
        sparse_events, max, lambda offset: offset < 0
    )
    assert collect_by_event(following_min_df) == brute_force_window_aggregate(
        sparse_events, min, lambda offset: offset >= 0
    )


@pytest.mark.parametrize("ranges", ["1", "40"])
def test_transitions_are_counted_across_range_partitions(
    spark, events, configure, ranges
):
    def make_transition(previous: Column, current: Column) -> Column:
        return struct(
            previous["key"], previous["second"].alias("a"), current["second"].alias("b")
        )

    configure({"spark.sql.shuffle.partitions": ranges})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    transitions_df = count_transitions(
        make_df(spark, EVENTS_SCHEMA, events * 2),
        ["key"],
        ["timestamp", "second"],
        make_transition,
    )
    expected = {
        (key, *pair, 1)
        for key in {row[0] for row in events}
        for pair in itertools.pairwise(sorted(s for k, _, s, _ in events if k == key))
    }
    assert Counter(
        collect_sorted_rows(transitions_df.select("step.*", "count"))
    ) == Counter(expected)


def test_sessionization(spark, events):
    spans_df = aggregate_to_spans(
        make_df(spark, EVENTS_SCHEMA, events), ["key"], 600, F.count("*").alias("size")
    )
    sessions = []
    for key, timestamp, _, _ in sorted(events, key=lambda row: (str(row[0]), row[1])):
        if (
            sessions
            and sessions[-1][0] == key
            and (timestamp - sessions[-1][2]).total_seconds() <= 600
        ):
            sessions[-1] = (key, sessions[-1][1], timestamp, sessions[-1][3] + 1)
        else:
            sessions.append((key, timestamp, timestamp, 1))
    assert Counter(
        collect_sorted_rows(merge_spans(spans_df, ["key"], 600, F.sum("size")))
    ) == Counter(sessions)


def bfs_distances(start: int, edges: list[tuple]) -> dict[int, int]:
    distances = {start: 0}
    for hops in itertools.count(1):
        reached = {
            node for edge in edges if set(edge) & distances.keys() for node in edge
        }
        if reached <= distances.keys():
            return distances
        distances = dict.fromkeys(reached, hops) | distances


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    node_ids = chance.sample(range(1000), 400)
    edges = list(itertools.pairwise(node_ids[:100])) + [
        (node_ids[100], node_id) for node_id in node_ids[100:300]
    ]
    edges += [tuple(chance.choices(node_ids[300:], k=2)) for _ in range(60)]
    expected = {}
    for node in sorted(set(itertools.chain(*edges))):
        if node not in expected:
            expected |= dict.fromkeys(bfs_distances(node, edges), node)
    components_df = graph.connected_components(
        make_df(spark, "source int, target int", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_hop_distances_in_a_graph_with_cycles(spark, chance):
    edges = [(0, 1), *(tuple(chance.choices(range(90), k=2)) for _ in range(130))]
    undirected_edges_df = make_df(
        spark, "source int, target int", edges + [edge[::-1] for edge in edges]
    )
    distances_df = graph.compute_hop_distances(
        undirected_edges_df, make_df(spark, "node int", [(0,)]), 4
    )
    expected_distances = bfs_distances(0, edges)
    assert max(expected_distances.values()) > 4
    assert collect_sorted_rows(distances_df) == sorted(
        item for item in expected_distances.items() if item[1] <= 4
    )


def test_page_rank_with_dangling_nodes_and_edgeless_graphs(spark, chance):
    graph_sizes = {"site": 25, "unlinked": 3, "single": 1}
    edges = {
        (chance.choice((0, chance.randrange(15))), chance.randrange(20))
        for _ in range(60)
    }
    weights = {edge: chance.randint(1, 9) for edge in sorted(edges)}
    scores = [1 / 25] * 25
    for _ in range(7):
        contributions = [0.0] * 25
        for source, target in itertools.product(range(25), repeat=2):
            out_weight = sum(
                weight for edge, weight in weights.items() if edge[0] == source
            )
            transition_prob = (
                weights.get((source, target), 0) / out_weight if out_weight else 1 / 25
            )
            contributions[target] += scores[source] * transition_prob
        scores = [0.2 / 25 + 0.8 * contribution for contribution in contributions]

    nodes = [(name, node) for name, size in graph_sizes.items() for node in range(size)]
    weighted_edges = [("site", *edge, weight) for edge, weight in weights.items()]
    ranks_df = graph.page_rank(
        make_df(spark, "graph string, node int", nodes),
        make_df(
            spark, "graph string, source int, target int, weight int", weighted_edges
        ),
        iterations=7,
        damping=0.8,
        lane_steps=4,
    )
    assert [score for *_, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        [1, *scores, *[1 / 3] * 3]
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlapping_sets(spark, chance, min_shared):
    sets = defaultdict(set)
    for member, frequency in enumerate(
        (40, 40, 25, *chance.choices((1, 2, 3, 6), k=60))
    ):
        for set_id in chance.sample(range(40), frequency):
            sets[set_id].add(member)
    memberships = [(set_id, member) for set_id in sets for member in sets[set_id]] * 2
    overlaps_df = find_overlapping_sets(
        make_df(spark, "set_id int, member int", memberships), min_shared, 8
    )
    assert collect_sorted_rows(overlaps_df) == [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]


def test_sets_with_identical_shared_members_are_all_paired(spark):
    small_set_rows = [
        (set_id, member)
        for set_id in range(0, 60, 2)
        for member in (-1, -2, -3, set_id)
    ]
    large_set_rows = [
        (set_id, member) for set_id in (15, 99) for member in range(-5, 0)
    ]
    overlaps_df = find_overlapping_sets(
        make_df(spark, "set_id int, member int", small_set_rows + large_set_rows), 3, 8
    )
    set_sizes = Counter(set_id for set_id, _ in small_set_rows + large_set_rows)
    assert collect_sorted_rows(overlaps_df) == [
        (a, b, set_sizes[a], set_sizes[b], 5 if (a, b) == (15, 99) else 3)
        for a, b in itertools.combinations(sorted(set_sizes), 2)
    ]


def test_members_shared_by_all_sets_do_not_cause_join_explosion(spark):
    """A self-join on the two members shared by every set would produce nearly a billion rows."""
    member_col = explode(array(lit(-1), lit(-2), floor(col("id") / 2)))
    memberships_df = (
        spark.range(30_000).select("id", member_col).toDF("set_id", "member")
    )
    assert find_overlapping_sets(memberships_df, 3).count() == 15_000


def test_cidr_lookup_uses_longest_prefix_match(spark, chance):
    def make_random_address() -> IPv4Address:
        return IPv4Address(chance.choice((10, 200)) << 24 | chance.getrandbits(10))

    prefix_lengths = (0, 8, *chance.choices(range(22, 33), k=80))
    blocks = [
        (block_id, f"{make_random_address()}/{length}", None)
        for block_id, length in enumerate(prefix_lengths)
    ]
    networks = {
        block_id: IPv4Network(cidr, strict=False) for block_id, cidr, _ in blocks
    }
    expected = {
        str(ip): min((-net.prefixlen, n) for n, net in networks.items() if ip in net)[1]
        for ip in (make_random_address() for _ in range(300))
    } | {"::1": None, None: None}
    addresses_df = make_df(
        spark, "remote_ip string", [(remote_ip,) for remote_ip in expected]
    )
    result_df = with_cidr_block(addresses_df, make_df(spark, "address_blocks", blocks))
    assert (
        dict(collect_sorted_rows(result_df.select("remote_ip", "block.block_id")))
        == expected
    )


@pytest.mark.parametrize("buckets", [3, 2048])
def test_sample_is_uniform_over_rows_including_duplicates(spark, buckets):
    value_counts = {0: 20, 1: 3, **dict.fromkeys(range(2, 9), 1)}
    rows = [
        (key, value)
        for key in range(2000)
        for value in Counter(value_counts).elements()
    ]
    df = make_df(spark, "key int, value int", rows)
    sampled_rows = collect_sorted_rows(
        sample_per_group(df, ["key"], size=6, seed=1, buckets=buckets)
    )
    assert Counter((key, size) for key, _, size in sampled_rows) == {
        (key, 30): 6 for key in range(2000)
    }
    assert Counter(row[:2] for row in sampled_rows) <= Counter(rows)
    expected = {value: 2000 * 6 * count / 30 for value, count in value_counts.items()}
    assert Counter(value for _, value, _ in sampled_rows) == pytest.approx(
        expected, rel=0.02, abs=75
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    df = make_df(
        spark,
        "key int, value int",
        [(1, None), (1, None), *((2, n) for n in range(99))],
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(sample_per_group(input_df, ["key"], 5, seed))
        for input_df, seed in ((df, 1), (df.repartition(5), 1), (df, 2))
    )
    assert baseline[:2] == [(1, None, 2)] * 2 and len(baseline) == 7
    assert baseline == repartitioned != reseeded
