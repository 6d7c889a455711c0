"""Grouping routes by the shape of their week, such as commuter, all-week and leisure routes."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.operators.gtfs import WEEKDAYS
from buslake.session import materialize, side_by_side
from buslake.storage.lake import Lake

CLUSTERS = 4

_SEEDS = 3
_SETTLED = 1e-9


class _Grouping(NamedTuple):
    cluster: Column
    centres: list[list[float]]
    spread: float


def weekly_shapes(weekday_means: DataFrame) -> DataFrame:
    """Each weekday's share of the week, for the routes that carry passengers on all seven."""
    week = sum(map(F.col, WEEKDAYS))
    return (
        weekday_means.dropna(subset=WEEKDAYS)
        .filter(F.least(*WEEKDAYS) > 0)
        .select("letreiro", *[(F.col(day) / week).alias(day) for day in WEEKDAYS])
        .withColumn("weekend_share", F.col("saturday") + F.col("sunday"))
    )


def _profiles(shapes: DataFrame, cluster: Column) -> DataFrame:
    """Each cluster's mean shape, its routes, and their summed squared distance from that mean."""
    spread = sum(map(F.var_pop, WEEKDAYS)) * F.count("*")
    return shapes.groupBy(cluster.alias("cluster_id")).agg(
        *[F.avg(day).alias(day) for day in WEEKDAYS],
        F.count("*").alias("routes"),
        spread.alias("spread"),
    )


def _grouped(shapes: DataFrame, cluster: Column) -> _Grouping:
    profiles = sorted(_profiles(shapes, cluster).collect())
    centres = [[profile[day] for day in WEEKDAYS] for profile in profiles]
    return _Grouping(cluster, centres, sum(profile.spread for profile in profiles))


def _nearest(centres: list[list[float]]) -> Column:
    def squared_distance(centre: Column) -> Column:
        gaps = F.zip_with(
            centre, F.array(*WEEKDAYS), lambda mean, share: F.pow(mean - share, 2)
        )
        return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)

    by_weekend_share = sorted(centres, key=lambda centre: sum(centre[-2:]))
    distances = F.transform(F.lit(by_weekend_share), squared_distance)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _starts(shapes: DataFrame, clusters: int) -> list[_Grouping]:
    """Equal groups by weekend share, and the outcomes of k-means from random seeds."""
    cuts = shapes.approxQuantile(
        "weekend_share", [n / clusters for n in range(1, clusters)], 1e-4
    )
    by_share = sum(
        ((F.col("weekend_share") > cut).cast("int") for cut in cuts), F.lit(0)
    )
    features = shapes.select(array_to_vector(F.array(*WEEKDAYS)).alias("features"))

    def from_seed(seed: int) -> _Grouping:
        model = KMeans(k=clusters, seed=seed, maxIter=5).fit(features)
        return _grouped(
            shapes, _nearest([centre.tolist() for centre in model.clusterCenters()])
        )

    seeded = [partial(from_seed, seed) for seed in range(_SEEDS)] if cuts else []
    return side_by_side(
        shapes.sparkSession, [partial(_grouped, shapes, by_share), *seeded]
    )


def cluster_routes(
    weekday_means: DataFrame, lake: Lake, clusters: int = CLUSTERS
) -> DataFrame:
    """Give each route a `cluster_id`, rising with weekend share, and store the clusters' profiles.

    A single run of k-means often stops in a poor grouping. The tightest of several starts is
    therefore taken, and refined until reassigning the routes gains nothing more.
    """
    shapes = materialize(weekly_shapes(weekday_means))
    best = min(_starts(shapes, clusters), key=lambda grouping: grouping.spread)
    gain = math.inf
    while best.centres and gain > _SETTLED * best.spread:
        refined = _grouped(shapes, _nearest(best.centres))
        best, gain = refined, best.spread - refined.spread
    lake.publish("demand-clusters", _profiles(shapes, best.cluster))
    return shapes.select("letreiro", "weekend_share", best.cluster.alias("cluster_id"))
