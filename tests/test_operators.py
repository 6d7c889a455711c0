"""Check the generic operators against brute-force results, and their query plans under skew."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from buslake.analytics import fleet
from buslake.functions.geo import Point
from buslake.operators.graph import connected_components, shortest_paths
from buslake.operators.proximity import count_with_neighbour, salted_join_within_radius
from buslake.operators.ranking import high_cardinality_percentiles
from buslake.operators.sequences import with_next_event, with_previous
from buslake.operators.similarity import find_similar_sets
from buslake.operators.skew import salted_join, join_with_aggregate
from buslake.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    after_noon,
    get_data_dir,
    make_df,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def chance():
    return random.Random(5)


def test_with_previous_matches_across_time_bucket_boundaries(spark, chance):
    seconds = sorted(chance.sample(range(-2000, 2000), 500))
    df = make_df(
        spark,
        "key int, t timestamp, s int",
        [(None, after_noon(s), s) for s in seconds],
    )
    expected = [
        (current, previous if current - previous <= 10 else None)
        for previous, current in zip([-math.inf, *seconds], seconds)
    ]
    assert_rows_equal(
        with_previous(df, ["key"], "t", 10, ["s"]).select("s", "previous_s"), expected
    )


def test_with_next_event_matches_across_time_bucket_boundaries(spark, chance):
    events = chance.choices(range(-500, 500), k=90)
    probes_df = make_df(
        spark,
        "key int, t timestamp, s int",
        [(1, after_noon(s), s) for s in range(-500, 500)],
    )
    events_df = make_df(
        spark,
        "key int, t timestamp",
        [(2, after_noon(0)), *((1, after_noon(s)) for s in events)],
    )
    expected = [
        (
            s,
            min(
                (float(event - s) for event in events if 0 <= event - s <= 10),
                default=None,
            ),
        )
        for s in range(-500, 500)
    ]
    assert_rows_equal(
        with_next_event(probes_df, events_df, ["key"], "t", 10).drop("key", "t"),
        expected,
    )


def test_high_cardinality_percentiles_are_exact(spark, chance):
    values = {
        None: [chance.gauss(0, 1e3) for _ in range(999)],
        1: [5.0] * 20 + [5.001],
        2: [-1.0],
    }
    df = make_df(
        spark, "key int, x double", [(k, x) for k in values for x in [*values[k], None]]
    )
    assert_rows_equal(
        high_cardinality_percentiles(df, ["key"], "x", {"a": 50, "b": 96}),
        [
            (
                key,
                *(
                    sorted(xs)[math.ceil(len(xs) * percent / 100) - 1]
                    for percent in (50, 96)
                ),
            )
            for key, xs in values.items()
        ],
    )


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 50)]
        + [(999, 999)]
    )
    nodes_by_component = {}
    for node, label in collect_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component.setdefault(label, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(-49, 0)],
        [*range(301)],
        [999],
    ]


def test_shortest_paths_prefers_lower_cost_over_fewer_hops(spark):
    edges = [
        (1, 4, 10),
        (1, 2, 1),
        (2, 3, 1),
        (3, 4, 1),
        (4, 5, 1),
        (4, 1, 1),
        (9, 1, 1),
    ]
    edges_df = make_df(spark, "node bigint, target bigint, minutes bigint", edges)

    def expand(frontier_df):
        return edges_df.join(frontier_df, "node").selectExpr(
            "target AS node", "cost + minutes AS cost"
        )

    costs_df = shortest_paths(make_df(spark, "node bigint", [(1,), (1,)]), expand)
    assert collect_rows(costs_df) == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_find_similar_sets_matches_brute_force_jaccard(spark, chance, threshold):
    sets = {n: {0, *chance.sample(range(14), chance.randrange(10))} for n in range(120)}
    members_df = make_df(
        spark, "set int, item int", [(n, item) for n in sets for item in sets[n]]
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert_rows_equal(
        find_similar_sets(members_df, threshold),
        [pair for pair in pairs if pair[3] >= threshold],
    )


def test_salted_join_matches_inner_join(spark):
    left_df = spark.range(40).selectExpr("id % 7 % 4 AS key", "id DIV 2 AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    assert collect_rows(salted_join(left_df, right_df, ["key"], 3)) == collect_rows(
        left_df.join(right_df, "key")
    )


def test_count_with_neighbour_avoids_pairwise_join_on_dense_cluster(spark):
    # Comparing all pairs of these 300,000 vehicles would take hours.
    dense_df = spark.range(300_000).selectExpr(
        "1 AS poll", "-23.5D + id * 1e-12 AS y", "-46.6D AS x"
    )
    sparse_rows = [(1, -23.5017, -46.6), (1, -23.51, -46.6), (2, -23.5, -46.6)]
    points_df = dense_df.union(
        make_df(spark, "poll int, y double, x double", sparse_rows)
    )
    counts_df = count_with_neighbour(points_df, Point("y", "x"), 200, ["poll"])
    totals_df = counts_df.groupBy("poll").sum("members", "with_neighbour")
    assert collect_rows(totals_df) == [(1, 300_002, 300_001), (2, 1, 0)]


def test_join_with_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 9 < 8, 0, id) AS key", "id"
    )
    joined_df = join_with_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_sessionize_trips_uses_column_pruning_and_predicate_pushdown(spark):
    plan = get_physical_plan(
        fleet.sessionize_trips(
            read_table(spark, get_data_dir("sf0.001"), "vehicle_positions")
        )
    )
    assert "PushedFilters: [IsNotNull(" in plan
    assert "latitude_veiculo" not in plan


def test_salted_radius_join_spreads_dense_cell_across_partitions(spark):
    dense_df = spark.range(2_000).select(
        *(F.lit(-23.5) + F.col("id") * 1e-9 for _ in range(2))
    )
    left_point = Point("y", "x")
    right_point = Point("to_y", "to_x")
    pairs_df = salted_join_within_radius(
        dense_df.toDF(*left_point),
        left_point,
        dense_df.toDF(*right_point),
        right_point,
        300,
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000**2 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )
