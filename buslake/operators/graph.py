"""Connected components and shortest paths using iterative joins, checkpointed at each iteration."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from buslake.operators.skew import broadcast_if_small, join_with_aggregate
from buslake.session import checkpoint, materialize


def _materialize_and_count(
    df: DataFrame, condition: Column, materialize_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        materialize_fn(df.observe(observation, F.count_if(condition).alias("rows"))),
        observation.get["rows"],
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a `leader`: the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = F.explode(F.array("a", "b"))
    candidates = edges.withColumn("node", endpoints).withColumn("leader", endpoints)
    min_hash_leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed)))
    return candidates.groupBy("node").agg(min_hash_leader.alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in the undirected `(a, b)` edges a `label` unique to its component.

    Uses randomised contraction: in each iteration, every node takes two hops via the lowest-hash
    neighbour and is merged into the node it reaches. The graph shrinks by a constant factor in
    expectation, so even a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    leader_mappings = []
    for iteration in count():
        edges, num_edges = _materialize_and_count(
            edges.distinct(), F.lit(True), materialize
        )
        if leader_mappings and not num_edges:
            break
        first_hop = _min_hash_neighbours(edges, iteration)
        second_hop = broadcast_if_small(first_hop.toDF("leader", "top"), 2 * num_edges)
        leaders = broadcast_if_small(
            join_with_aggregate(first_hop, second_hop, "leader").drop("leader"),
            2 * num_edges,
        )
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = join_with_aggregate(
                edges, leaders.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        edges = edges.filter("new_a != new_b").select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )

    labels = leader_mappings[0].toDF("node", "label")
    for leaders in leader_mappings[1:]:
        joined = join_with_aggregate(
            labels, leaders.toDF("label", "leader"), "label", "left"
        )
        labels = joined.select("node", F.coalesce("leader", "label").alias("label"))
    return labels


def shortest_paths(
    sources: DataFrame, expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum `cost` from any source `node` to each reachable node.

    `expand` maps `(node, cost)` rows to the `(node, cost)` rows one hop away; edge costs must be
    non-negative. Each iteration expands only the nodes whose cost just improved, until convergence.
    """
    candidates = sources.select("node", F.lit(0).cast("bigint").alias("cost"))
    previous_costs = candidates.withColumn("before", F.col("cost")).filter(F.lit(False))
    is_improved = ~F.col("cost").eqNullSafe(F.col("before"))
    min_aggs = [F.min("cost").alias("cost"), F.min("before").alias("before")]
    while True:
        merged = (
            previous_costs.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(*min_aggs)
        )
        best_costs, num_improved = _materialize_and_count(
            merged, is_improved, checkpoint
        )
        if not num_improved:
            return best_costs.drop("before")
        previous_costs = best_costs.withColumn("before", F.col("cost"))
        candidates = expand(
            broadcast_if_small(
                best_costs.filter(is_improved).drop("before"), num_improved
            )
        )
