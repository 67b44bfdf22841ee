"""Graph algorithms on edge tables. No step collects a node's full adjacency list."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from logtally.operators.joins import join_lookup, with_group_aggregates
from logtally.session import get_shuffle_partitions
from logtally.workspace import Store, intermediate_tables, materialized

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame, store: Store = materialized) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    The minimum nodes themselves are omitted from the result.

    ``edges`` has ``source`` and ``target`` and is undirected. Large-star and small-star steps
    alternate (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so even a
    long chain converges to a star in a logarithmic number of iterations.
    """
    endpoints = "source", "target"
    links = edges.select(
        greatest(*endpoints).alias("child"), least(*endpoints).alias("parent")
    )
    with intermediate_tables(edges.sparkSession) as checkpoint:
        links = checkpoint(links.filter(col("child") != col("parent")).distinct())
        while not _is_star_forest(links):
            links = checkpoint(_small_star(_large_star(links)))
        return store(links.toDF("node", "component"))


def compute_hop_distances(
    edges: DataFrame, start_nodes: DataFrame, max_hops: int
) -> DataFrame:
    """Return each ``node`` within ``max_hops`` of ``start_nodes``, with its distance in ``hops``.

    ``edges`` has ``source`` and ``target`` and lists every edge in both directions. The search
    is breadth-first. While a frontier is small, Spark broadcasts it and shuffles no edges.
    """
    with intermediate_tables(edges.sparkSession) as store:
        edges = store(edges)
        levels = [store(start_nodes)]
        while len(levels) <= max_hops and not levels[-1].isEmpty():
            frontier_edges = edges.join(
                levels[-1], col("source") == col("node"), "left_semi"
            )
            neighbours = frontier_edges.select(col("target").alias("node")).distinct()
            visited = reduce(DataFrame.union, levels[-2:])
            levels.append(store(neighbours.join(visited, "node", "left_anti")))
        distances = (
            level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)
        )
        return materialized(reduce(DataFrame.union, distances))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    lane_steps: int = 1_000_000,
) -> DataFrame:
    """Compute weighted PageRank for many graphs at once, as ``graph``, ``node`` and ``score``.

    ``nodes`` has ``graph`` and ``node``. ``edges`` has ``graph``, ``source``, ``target`` and
    ``weight``. Nodes get numeric IDs first, so the iterations do not shuffle strings.

    Uniformly distributed mass (initial scores, teleportation and dangling-node mass) is held in
    one virtual node per graph, the ``pool``, whose transitions are the average over all nodes.
    An iteration is then one join and one sum, with no extra pass for dangling nodes.

    Transitions never change, so they are bucketed once and only scores are shuffled. A node with
    more than ``lane_steps`` transitions gets several salted keys (``lane``) in different buckets.
    """
    with intermediate_tables(nodes.sparkSession) as store:
        nodes = store(nodes.withColumn("id", monotonically_increasing_id()))
        nodes = store(
            with_group_aggregates(
                nodes, ["graph"], pool=-1 - F.min("id"), size=count("*")
            )
        )
        transitions = store(_compute_transition_rates(nodes, edges, damping, store))
        salt_count = ceil(count("*") / lane_steps).alias("lanes")
        salt_counts = store(transitions.groupBy("source").agg(salt_count))
        buckets = min(
            transitions.count() // lane_steps + 1,
            get_shuffle_partitions(nodes.sparkSession),
        )
        transitions = store(
            _salt_transitions(transitions, salt_counts).repartition(buckets, "lane"),
            "lane",
            buckets,
        )

        mass = salt_counts.filter(col("source") < 0).withColumn("mass", lit(1.0))
        for iteration in range(1, iterations + 1):
            mass = _propagate_mass(mass, transitions)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                mass = store(mass)

        mass = mass.drop("lanes")
        scored = join_lookup(nodes, mass.toDF("id", "received"), ["id"])
        scored = join_lookup(
            scored, mass.filter(col("source") < 0).toDF("pool", "pooled"), ["pool"]
        )
        score = coalesce("received", lit(0)) + col("pooled") / col("size")
        return materialized(scored.select("graph", "node", score.alias("score")))


def _salt_transitions(transitions: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Add each transition's salted join key (``lane``) and its target's salt count (``lanes``)."""
    salt = pmod(xxhash64("target"), "lanes").alias("number")
    salted = join_lookup(transitions, salt_counts, ["source"]).withColumn(
        "lane", struct("source", salt)
    )
    return join_lookup(
        salted.drop("source", "lanes"), salt_counts.toDF("target", "lanes"), ["target"]
    )


def _propagate_mass(mass: DataFrame, transitions: DataFrame) -> DataFrame:
    """Replicate each ``source``'s ``mass`` across its salts and sum contributions per target."""
    replicated = mass.withColumn("number", explode(sequence(lit(0), col("lanes") - 1)))
    return (
        transitions.join(
            replicated.select(struct("source", "number").alias("lane"), "mass"), "lane"
        )
        .groupBy(col("target").alias("source"), "lanes")
        .agg(F.sum(col("rate") * col("mass")).alias("mass"))
    )


def _compute_transition_rates(
    nodes: DataFrame, edges: DataFrame, damping: float, store: Store
) -> DataFrame:
    """Compute the transition ``rate`` from each ``source`` node ID to each ``target`` node ID."""
    for endpoint in ("source", "target"):
        node_ids = nodes.select("graph", col("node").alias(endpoint), "id")
        edges = (
            join_lookup(edges, node_ids, ["graph", endpoint])
            .withColumn(endpoint, col("id"))
            .drop("id")
        )
    edges = store(edges.drop("graph"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_rates = join_lookup(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("rate")
    )

    incoming_rates = edge_rates.groupBy("target").sum("rate").toDF("id", "arriving")
    nodes = nodes.join(out_weights.toDF("id", "outgoing"), "id", "left")
    node = col("id")
    pool = col("pool")
    size = col("size")
    teleport_rate = when(isnull("outgoing"), 1.0).otherwise(1 - damping)
    pool_self_loops = nodes.groupBy(pool, pool.alias("target")).agg(
        F.sum(teleport_rate / size)
    )
    # A node with no incoming edges never holds mass outside the pool, so it needs no transitions.
    pool_transitions = nodes.join(incoming_rates, "id").select(
        stack(lit(2), node, pool, teleport_rate, pool, node, col("arriving") / size)
    )
    return edge_rates.union(pool_self_loops).union(pool_transitions)


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    min_parents = links.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return join_lookup(links, min_parents, ["parent"]).select(
        "child", coalesce("least", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each child and its other parents to the child's minimum parent."""
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    return (
        with_group_aggregates(links, ["child"], least=F.min("parent"))
        .select(new_child.alias("child"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = links.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()
