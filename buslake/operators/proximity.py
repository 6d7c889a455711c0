"""Spatial radius joins, implemented as equi-joins on grid cells."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from buslake.functions import geo
from buslake.functions.geo import Point
from buslake.operators.skew import salted_join, salt_hot_keys, estimate_num_tasks

# Cell ID offsets of a 2 x 2 x 2 block, relative to its lowest corner.
_BLOCK = [
    sum(steps) for steps in product(*((0, stride) for stride in geo.AXIS_STRIDES))
]

# Tolerance for floating-point error at cell boundaries.
_MARGIN = 1.0001

# `group_within_radius` salts keys with more rows than this to spread them across tasks.
ROWS_PER_BLOCK = 100_000


def _replicate_to_nearby_cells(
    places: DataFrame, place: Point, radius_m: float, side_m: float
) -> DataFrame:
    """Replicate each place to the grid cells within its radius (at most eight)."""
    radius_cells = radius_m * _MARGIN / side_m
    corners = {
        "_cell": geo.grid_cell_id(place, side_m, -radius_cells),
        "_far": geo.grid_cell_id(place, side_m, radius_cells),
    }
    offset = F.col("_offset")
    span = F.col("_far") - F.col("_cell")
    return (
        places.withColumns(corners)
        .withColumn("_offset", F.explode(F.lit(_BLOCK)))
        .filter(offset.bitwiseAND(span) == offset)
        .withColumn("_cell", F.col("_cell") + offset)
        .drop("_offset", "_far")
    )


def join_within_radius(
    rows: DataFrame,
    point: Point,
    places: DataFrame,
    place: Point,
    radius_m: float,
    on: Sequence[str] = (),
    how: str = "inner",
    cell_m: float = geo.MIN_CELL_SIZE_M,
    only_if: Sequence[Column] = (),
) -> DataFrame:
    """Join each row to the places within `radius_m` that match on the `on` keys; add `distance_m`.

    Rows and places with invalid coordinates are dropped. With `how="left"`, rows with no nearby
    place are kept. `places` should be the smaller side, as it is replicated to up to eight cells;
    a `cell_m` of several radii reduces replication but compares more candidates. `only_if` holds
    additional join conditions.
    """
    pairs = _join_on_grid_cells(
        rows, point, places, place, radius_m, on, how, cell_m, only_if
    )
    return pairs.drop("_cell")


def group_within_radius(
    rows: DataFrame,
    point: Point,
    places: DataFrame,
    place: Point,
    radius_m: float,
    on: Sequence[str],
    how: str = "inner",
    cell_m: float = geo.MIN_CELL_SIZE_M,
) -> GroupedData:
    """Join as in `join_within_radius` and group the pairs by distinct row, in the same stage.

    Simple numeric aggregates then stream over the pairs without buffering, sorting or shuffling
    them, however many places match a row. The grouping keys also include `_block` and `_cell`.
    """
    salted, replicated = salt_hot_keys(rows, places, on, ROWS_PER_BLOCK)
    join_keys = [*on, "_block"]
    tasks = estimate_num_tasks(rows)
    pairs = _join_on_grid_cells(
        salted, point, replicated, place, radius_m, join_keys, how, cell_m, tasks=tasks
    )
    return pairs.groupBy(*salted.columns, "_cell")


def _join_on_grid_cells(
    rows: DataFrame,
    point: Point,
    places: DataFrame,
    place: Point,
    radius_m: float,
    on: Sequence[str],
    how: str,
    cell_m: float,
    only_if: Sequence[Column] = (),
    tasks: int | None = None,
) -> DataFrame:
    side_m = max(cell_m, 2 * radius_m * _MARGIN**2)
    key_aliases = {name: f"_place_{name}" for name in [*on, "_cell"]}
    keys_match = [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    in_radius = geo.is_within_radius(point, place, radius_m)
    replicated = _replicate_to_nearby_cells(
        places.filter(geo.has_valid_coordinates(place)), place, radius_m, side_m
    )
    indexed = rows.filter(geo.has_valid_coordinates(point)).withColumn(
        "_cell", geo.grid_cell_id(point, side_m)
    )
    if tasks:
        indexed, replicated = (
            df.repartition(tasks, *key_aliases) for df in (indexed, replicated)
        )
    return (
        indexed.join(
            replicated.withColumnsRenamed(key_aliases),
            [*keys_match, in_radius, *only_if],
            how,
        )
        .withColumn("distance_m", geo.distance_m(point, place))
        .drop(*key_aliases.values())
    )


def salted_join_within_radius(
    rows: DataFrame,
    point: Point,
    places: DataFrame,
    place: Point,
    radius_m: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Run an inner `join_within_radius` with salting, for inputs skewed towards the same cells."""
    side_m = max(geo.MIN_CELL_SIZE_M, 2 * radius_m * _MARGIN**2)
    indexed = rows.filter(geo.has_valid_coordinates(point)).withColumn(
        "_cell", geo.grid_cell_id(point, side_m)
    )
    replicated = _replicate_to_nearby_cells(
        places.filter(geo.has_valid_coordinates(place)), place, radius_m, side_m
    )
    return (
        salted_join(indexed, replicated, [*on, "_cell"])
        .filter(geo.is_within_radius(point, place, radius_m))
        .withColumn("distance_m", geo.distance_m(point, place))
        .drop("_cell")
    )


def count_with_neighbour(
    rows: DataFrame, point: Point, radius_m: float, keys: Sequence[str]
) -> DataFrame:
    """Count each key's rows with valid coordinates, and those with a neighbour within the radius.

    Returns partial counts, `members` and `with_neighbour`, for the caller to sum by key.
    The cost is linear even if all rows share one location. Rows in the same cell, whose diagonal
    is shorter than the radius, are neighbours without a distance check. Only single-row cells
    need a radius join, and only a bounded number of those fit near any row.
    """
    keys = list(keys)
    other_point = Point("_other_latitude", "_other_longitude")
    # A cube's diagonal is less than 1.75 times its side length.
    indexed = rows.filter(geo.has_valid_coordinates(point)).withColumn(
        "_spot", geo.grid_cell_id(point, radius_m / 1.75)
    )
    cells = indexed.groupBy(*keys, "_spot").agg(
        F.count("*").alias("members"), *[F.min(name).alias(name) for name in point]
    )
    singletons = cells.filter(F.col("members") == 1).select(*keys, "_spot", *point)
    candidates = indexed.select(*keys, "_spot", *point).toDF(
        *keys, "_other_spot", *other_point
    )
    matched_singletons = (
        join_within_radius(
            candidates,
            other_point,
            singletons,
            point,
            radius_m,
            keys,
            cell_m=8 * radius_m,
        )
        .filter(F.col("_spot") != F.col("_other_spot"))
        .select(*keys, "_spot")
        .distinct()
    )
    same_cell_count = F.when(F.col("members") > 1, F.col("members")).otherwise(0)
    return cells.select(
        *keys, "members", same_cell_count.alias("with_neighbour")
    ).union(matched_singletons.select(*keys, F.lit(0), F.lit(1)))
