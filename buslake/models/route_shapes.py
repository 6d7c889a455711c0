"""Infer each line's path from its vehicles' GPS fixes and detect off-route vehicles.

A path connects the line's anchor points, mostly stops, in the order that vehicles pass them.
Waypoints between anchors are placed at the median of nearby fixes, which is robust to outliers.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from buslake.functions import clock, geo
from buslake.functions.geo import Point
from buslake.models.stop_order import (
    LINE_STOP_KEY,
    infer_calls_from_fixes,
    get_stop_locations,
    infer_travel_order,
)
from buslake.operators.arrivals import CATALOGUE_STOP as VERTEX
from buslake.operators.fixes import FIX_KEY, VEHICLE_LOCATION
from buslake.operators.proximity import group_within_radius, join_within_radius
from buslake.operators.ranking import rounded_median
from buslake.operators.skew import broadcast_if_small, estimate_num_tasks
from buslake.session import materialize

OFF_ROUTE_M = 150

# Off-route fixes per day required to flag a vehicle; a single one is usually a GPS jump.
MIN_OFF_ROUTE_FIXES = 3

_WAYPOINT_SPACING_M = 100
_CORRIDOR_M = 250
_CELL_SIZE_M = 1500
_MIN_FIXES = 3
_HOTSPOT_SIZE_M = 500
_MIN_STOP_DISTANCE_M = 1000
_MIN_VISITS = 2

# Exceeds the number of points in a segment spanning half the Earth's circumference.
_MAX_POINTS_PER_SEGMENT = 1 << 18

_SEGMENT_START = Point("start_latitude", "start_longitude")
_SEGMENT_END = Point("next_latitude", "next_longitude")


def _median_location(output_point: Point) -> list[Column]:
    """Return a group's median fix coordinates, rounded to about 1 m and aliased to `output_point`."""
    return [
        rounded_median(F.col(axis), 5).alias(name)
        for axis, name in zip(VEHICLE_LOCATION, output_point)
    ]


def _find_anchor_points(fixes: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Return each line's stops, plus the hotspots far from any stop that its vehicles revisit."""
    stops = get_stop_locations(line_stops).withColumn("is_stop", F.lit(True))
    hour = F.floor(F.unix_seconds("horario_localizacao") / 3600)
    visits = fixes.groupBy(
        "codigo_linha",
        geo.grid_cell_id(VEHICLE_LOCATION, _HOTSPOT_SIZE_M).alias("spot"),
        "prefixo_veiculo",
        hour,
    ).agg(*[F.avg(axis).alias(axis) for axis in VEHICLE_LOCATION])
    hotspots = (
        visits.groupBy("codigo_linha", "spot")
        .agg(*_median_location(VEHICLE_LOCATION), F.count("*").alias("visits"))
        .filter(F.col("visits") >= _MIN_VISITS)
    )
    joined = join_within_radius(
        hotspots,
        VEHICLE_LOCATION,
        stops,
        VERTEX,
        _MIN_STOP_DISTANCE_M,
        ["codigo_linha"],
        "left",
    )
    return stops.union(
        joined.filter(F.isnull("is_stop")).select(
            "codigo_linha", "spot", *VEHICLE_LOCATION, F.lit(False)
        )
    )


def _interpolate_segments(
    vertices: DataFrame, order_col: str, close_loops: bool = False
) -> DataFrame:
    """Return evenly spaced points from each vertex (`piece` 0) to the next, with segment endpoints."""
    line_window = Window.partitionBy("codigo_linha")
    ordered_window = line_window.orderBy(order_col)
    next_vertex_cols = {
        name: F.coalesce(
            F.lead(axis).over(ordered_window), F.first(axis).over(ordered_window)
        )
        for name, axis in zip(_SEGMENT_END, VERTEX)
    }
    segments = vertices.withColumns(
        {**next_vertex_cols, "is_last": F.lead(order_col).over(ordered_window).isNull()}
    )
    segments = segments.withColumn("leg_m", geo.distance_m(VERTEX, _SEGMENT_END))
    # A line is circular if its closing segment is at most 10% longer than its longest other segment.
    max_segment_m = F.max(F.when(~F.col("is_last"), F.col("leg_m"))).over(line_window)
    is_circular = (
        (F.col("leg_m") <= 1.1 * max_segment_m)
        & (F.count("*").over(line_window) > 3)
        & close_loops
    )
    num_pieces = F.greatest(F.ceil(F.col("leg_m") / _WAYPOINT_SPACING_M), F.lit(1))
    last_piece = (
        F.when(~F.col("is_last"), num_pieces - 1)
        .when(is_circular, num_pieces)
        .otherwise(0)
    )
    interpolated_cols = dict(
        zip(VERTEX, geo.between(VERTEX, _SEGMENT_END, F.col("piece") / num_pieces))
    )
    return (
        segments.withColumns(
            {"last_piece": last_piece, **dict(zip(_SEGMENT_START, map(F.col, VERTEX)))}
        )
        .withColumn("piece", F.explode(F.sequence(F.lit(0), "last_piece")))
        .withColumns(
            {**interpolated_cols, "is_end": F.col("piece").isin(0, num_pieces)}
        )
        .select(*vertices.columns, "piece", "is_end", *_SEGMENT_START, *_SEGMENT_END)
    )


def _group_nearby_path_points(
    fixes: DataFrame, points: DataFrame, radius_m: float, how: str
) -> GroupedData:
    """Group nearby same-line path points by fix. Paths are sparse, so large grid cells are cheap."""
    return group_within_radius(
        fixes,
        VEHICLE_LOCATION,
        points,
        VERTEX,
        radius_m,
        ["codigo_linha"],
        how,
        _CELL_SIZE_M,
    )


def _nearest_point_number(number_col: str) -> Column:
    """Return the `number_col` value of the nearest point, choosing the lowest on ties.

    `distance_m` must be under 512. The distance and number are packed into one decimal, since Spark
    would sort all pairs to find the minimum struct.
    """
    multiplier = F.lit(10**16).cast("decimal(17)")
    scaled_distance = F.floor(F.col("distance_m") * 2**54).cast("decimal(19)")
    return (F.min(scaled_distance * multiplier + F.col(number_col)) % multiplier).cast(
        "bigint"
    )


def learn_paths(fixes: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Infer the vertices of each line's path, in travel order, from its deduplicated fixes."""
    anchors = materialize(_find_anchor_points(fixes, line_stops))
    ordered_anchors = infer_travel_order(
        infer_calls_from_fixes(fixes, anchors), estimate_num_tasks(fixes)
    ).join(anchors, LINE_STOP_KEY)
    segment_offset = F.col("stop_no").cast("bigint") * _MAX_POINTS_PER_SEGMENT
    interpolated_points = materialize(
        _interpolate_segments(ordered_anchors, "stop_no", close_loops=True)
    )
    interpolated_points = interpolated_points.withColumn(
        "guide_no", F.col("piece") + segment_offset
    )
    point_key = ["codigo_linha", "guide_no"]
    observed_location = Point("driven_latitude", "driven_longitude")
    waypoints = (
        _group_nearby_path_points(fixes, interpolated_points, _CORRIDOR_M, "inner")
        .agg(_nearest_point_number("guide_no").alias("guide_no"))
        .groupBy(point_key)
        .agg(*_median_location(observed_location), F.count("*").alias("fixes"))
    )
    is_endpoint = F.col("is_end")
    vertex_cols = {
        axis: F.when(is_endpoint, F.col(axis)).otherwise(F.col(observed_axis))
        for axis, observed_axis in zip(VERTEX, observed_location)
    }
    ordered_window = Window.partitionBy("codigo_linha").orderBy("stop_no", "piece")
    is_at_stop = F.col("is_stop") & (F.col("piece") == 0)
    return (
        interpolated_points.join(waypoints, point_key, "left")
        .filter(is_endpoint | (F.col("fixes") >= _MIN_FIXES))
        .withColumns(vertex_cols)
        .select(
            "codigo_linha",
            F.row_number().over(ordered_window).alias("vertex_no"),
            *VERTEX,
            F.when(is_at_stop, F.col("codigo_parada")).alias("codigo_parada"),
            F.coalesce("fixes", F.lit(0)).alias("fixes"),
        )
    )


def flag_off_route_fixes(fixes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the fixes of lines that have a path, with an `off_route` flag.

    Interpolated points only select candidate segments; distance is measured to the segments.
    """
    points = _interpolate_segments(
        paths.select("codigo_linha", "vertex_no", *VERTEX), "vertex_no"
    )
    lines_with_path = paths.filter(F.col("vertex_no") == 2).select("codigo_linha")
    lines_with_path = broadcast_if_small(lines_with_path, lines_with_path.count())
    fixes_with_path = fixes.join(lines_with_path, "codigo_linha", "left_semi")
    is_near_segment = (
        geo.segment_distance_m(VEHICLE_LOCATION, _SEGMENT_START, _SEGMENT_END)
        <= OFF_ROUTE_M
    )
    return (
        _group_nearby_path_points(
            fixes_with_path, points, OFF_ROUTE_M + _WAYPOINT_SPACING_M, "left"
        )
        .agg((F.count_if(is_near_segment) == 0).alias("off_route"))
        .select(*fixes.columns, "off_route")
    )


def build_map_points(fixes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the points for a route map: each line's `path` vertices and the `off_route` fixes."""
    off_route_fixes = (
        flag_off_route_fixes(fixes, paths)
        .filter("off_route")
        .withColumnsRenamed(dict(zip(VEHICLE_LOCATION, VERTEX)))
        .select(F.lit("off_route").alias("kind"), "codigo_linha", *VERTEX, *FIX_KEY)
    )
    vertices = paths.select(F.lit("path").alias("kind"), "*")
    return vertices.unionByName(off_route_fixes, allowMissingColumns=True)


def find_off_route_vehicles(fixes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the vehicles that were repeatedly off route, per line and local date."""
    off_route_time = F.when(F.col("off_route"), F.col("horario_localizacao"))
    service_date = clock.local_date("horario_localizacao").alias("service_date")
    return (
        flag_off_route_fixes(fixes, paths)
        .groupBy("codigo_linha", "prefixo_veiculo", service_date)
        .agg(
            F.count("*").alias("fixes"),
            F.count(off_route_time).alias("off_route_fixes"),
            F.min(off_route_time).alias("first_off_route"),
            F.max(off_route_time).alias("last_off_route"),
        )
        .filter(F.col("off_route_fixes") >= MIN_OFF_ROUTE_FIXES)
    )
