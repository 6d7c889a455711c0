"""Graph analytics for the bus network.

The network is modelled as a bipartite graph of stops and lines, so a line with n stops needs
n edges instead of n squared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.analytics.stops import get_served_stops
from buslake.operators.arrivals import get_upcoming_arrivals
from buslake.operators.graph import connected_components, shortest_paths
from buslake.operators.ranking import percentiles
from buslake.operators.similarity import find_similar_sets
from buslake.operators.skew import broadcast_if_small, salted_join, join_with_aggregate
from buslake.session import materialize

DAMPING_FACTOR = 0.85
CENTRALITY_ITERATIONS = 20

_ITERATIONS_PER_CHECKPOINT = 4


def find_connected_components(line_stops: DataFrame) -> DataFrame:
    """Label each stop with its connected component, identified by the component's lowest stop ID."""
    served_stops = materialize(get_served_stops(line_stops))
    line_anchors = materialize(
        served_stops.groupBy("codigo_linha").agg(F.min("codigo_parada").alias("node"))
    )
    edges = served_stops.join(line_anchors, "codigo_linha").select(
        F.col("codigo_parada").alias("a"), F.col("node").alias("b")
    )
    lines_per_anchor = line_anchors.groupBy("node").agg(F.count("*").alias("lines"))
    labelled_stops = materialize(
        connected_components(edges).join(lines_per_anchor, "node", "left")
    )
    components = labelled_stops.groupBy("label").agg(
        F.min("node").alias("component"),
        F.count("*").alias("component_stops"),
        F.sum("lines").alias("component_lines"),
    )
    members = labelled_stops.select("label", F.col("node").alias("codigo_parada"))
    return join_with_aggregate(members, components, "label").drop("label")


def count_rides_from_hub(line_stops: DataFrame) -> DataFrame:
    """Compute the minimum rides to each stop from the stop with the most lines; null if unreachable."""
    served_stops = materialize(
        get_served_stops(line_stops).withColumnRenamed("codigo_parada", "node")
    )
    stop_degrees = served_stops.groupBy("node").count()
    hub = materialize(
        stop_degrees.orderBy(F.desc("count"), "node").limit(1).select("node")
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        frontier_by_line = served_stops.join(frontier, "node").groupBy("codigo_linha")
        line_costs = frontier_by_line.agg((F.min("cost") + 1).alias("cost"))
        return join_with_aggregate(served_stops, line_costs, "codigo_linha").select(
            "node", "cost"
        )

    return stop_degrees.join(
        shortest_paths(hub, expand_frontier), "node", "left"
    ).select(
        F.col("node").alias("codigo_parada"),
        hub.scalar().alias("hub"),
        F.col("cost").cast("int").alias("rides"),
    )


def compute_centrality(
    line_stops: DataFrame, iterations: int = CENTRALITY_ITERATIONS
) -> DataFrame:
    """Compute each stop's PageRank, using a random walk that alternates between stops and lines."""
    served_stops = materialize(get_served_stops(line_stops))
    edge_count, stop_count = served_stops.agg(
        F.count("*"), F.count_distinct("codigo_parada")
    ).first()
    edges = broadcast_if_small(served_stops, edge_count)
    uniform_score = 1 / max(stop_count, 1)
    line_count = F.count("*").alias("lines")
    # Each line propagates the mean of its stops' contributions back to each of those stops.
    share = F.avg(F.col("score") / F.col("lines")).alias("share")
    score = (
        (1 - DAMPING_FACTOR) * uniform_score + DAMPING_FACTOR * F.sum("share")
    ).alias("score")
    scores = served_stops.groupBy("codigo_parada").agg(
        line_count, F.lit(uniform_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        line_shares = (
            join_with_aggregate(edges, scores, "codigo_parada")
            .groupBy("codigo_linha")
            .agg(share)
        )
        contributions = join_with_aggregate(edges, line_shares, "codigo_linha")
        scores = contributions.groupBy("codigo_parada").agg(line_count, score)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores


def find_similar_lines(line_stops: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find pairs of lines whose stop sets have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        materialize(get_served_stops(line_stops).toDF("set", "item")), threshold
    )
    return pairs.toDF("line_a", "line_b", "shared_stops", "similarity")


def compute_travel_times(predictions: DataFrame) -> DataFrame:
    """Compute the median travel time (`minutes`) from a stop (`node`) to each downstream `next_stop`.

    A forecast (one vehicle's upcoming stops in one poll) gives one observation per pair of stops.
    Observations are aggregated directly into a histogram per edge and are never materialized.
    """
    forecast_keys = ["captured_at", "codigo_linha", "prefixo_veiculo"]
    arrivals = materialize(
        get_upcoming_arrivals(predictions, *forecast_keys, "codigo_parada")
        .groupBy(*forecast_keys, "codigo_parada")
        .agg(F.min("wait").alias("wait"))
    )
    origins = arrivals.toDF(*forecast_keys, "node", "wait")
    destinations = arrivals.toDF(*forecast_keys, "next_stop", "next_wait")
    observations = (
        salted_join(origins, destinations, forecast_keys)
        .filter("next_wait > wait")
        .withColumn("ride", F.col("next_wait") - F.col("wait"))
    )
    return percentiles(
        observations, ["node", "next_stop"], "ride", {"minutes": 50}
    ).drop("total")


def compute_minutes_from_terminal(
    predictions: DataFrame, bus_stops: DataFrame
) -> DataFrame:
    """Compute the shortest in-vehicle travel time from any terminal to each reachable stop."""
    edges = materialize(compute_travel_times(predictions))
    terminals = bus_stops.filter(
        F.isnotnull("cp") & F.col("np").rlike("(?i)^ *terminal")
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return edges.join(frontier, "node").select(
            F.col("next_stop").alias("node"),
            (F.col("cost") + F.col("minutes")).alias("cost"),
        )

    min_costs = shortest_paths(
        terminals.select(F.col("cp").alias("node")), expand_frontier
    )
    return min_costs.toDF("codigo_parada", "minutes")
