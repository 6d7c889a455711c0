"""Fleet activity metrics computed from data in the `vehicle_positions` schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslake.functions import clock, geo
from buslake.operators.fixes import (
    MAX_SPEED_KMH,
    PREVIOUS_LOCATION,
    VEHICLE_LOCATION,
    deduplicate_fixes,
    get_line_fixes,
    get_line_steps,
    with_step_metrics,
)
from buslake.operators.graph import connected_components
from buslake.operators.proximity import count_with_neighbour
from buslake.operators.skew import join_with_aggregate
from buslake.operators.trips import get_trip_fixes
from buslake.session import materialize

BUNCHING_DISTANCE_M = 200
SLOW_SPEED_KMH = 10
DENSITY_CELLS_PER_DEGREE = 100
CONGESTION_CELLS_PER_DEGREE = 250

# Theta sketches are exact up to 2**14 vehicles, with about 1% error beyond that.
_SKETCH_PRECISION_BITS = 14

# A grid cell's ID is `cell_y * _CELL_ROW_STRIDE + cell_x`, which sorts cells in row-major order.
_CELL_ROW_STRIDE = 1 << 32


def _filter_in_service(positions: DataFrame) -> DataFrame:
    return positions.filter(
        F.isnotnull("codigo_linha") & F.isnotnull("prefixo_veiculo")
    )


def _service_date(timestamp_col: str = "captured_at") -> Column:
    return clock.local_date(timestamp_col).alias("service_date")


def _local_hour(timestamp_col: str = "captured_at") -> Column:
    return clock.local_hour(timestamp_col).alias("local_hour")


def _grid_cell_columns(point: geo.Point, cells_per_degree: int) -> list[Column]:
    return [
        F.floor(F.col(coord_col) * cells_per_degree).cast("int").alias(name)
        for coord_col, name in zip(point, ("cell_y", "cell_x"))
    ]


def summarize_line_activity(positions: DataFrame) -> DataFrame:
    """Count readings, distinct vehicles and accessible readings per line."""
    return positions.groupBy("codigo_linha").agg(
        F.count("*").alias("readings"),
        F.count_distinct("prefixo_veiculo").alias("vehicles"),
        F.count_if("acessivel").alias("accessible_readings"),
    )


def count_fleet_by_hour(positions: DataFrame) -> DataFrame:
    """Count total, peak (busiest poll) and accessible vehicles per line, date and local hour."""
    group_keys = ["codigo_linha", "service_date", "local_hour"]
    observations = (
        _filter_in_service(positions)
        .groupBy(
            "codigo_linha",
            _service_date(),
            _local_hour(),
            "nome_arquivo",
            "prefixo_veiculo",
        )
        .agg(F.max("acessivel").alias("acessivel"))
    )
    # Grouping sets yield a row per poll (null vehicle) and per vehicle (null poll) in one pass.
    subtotals = observations.groupingSets(
        [[*group_keys, "nome_arquivo"], [*group_keys, "prefixo_veiculo"]],
        *group_keys,
        "nome_arquivo",
        "prefixo_veiculo",
    ).agg(F.count("*").alias("sightings"), F.max("acessivel").alias("acessivel"))
    is_poll = F.isnull("prefixo_veiculo")
    return (
        subtotals.groupBy(group_keys)
        .agg(
            F.count_if(is_poll).alias("polls"),
            F.count_if(~is_poll).alias("vehicles"),
            F.max(F.when(is_poll, F.col("sightings"))).alias("peak_vehicles"),
            F.count_if(~is_poll & F.col("acessivel")).alias("accessible_vehicles"),
        )
        .withColumn(
            "accessible_share", F.col("accessible_vehicles") / F.col("vehicles")
        )
    )


def compute_daily_distance(positions: DataFrame) -> DataFrame:
    """Sum kilometres and hours per vehicle and local date, excluding signal gaps and GPS jumps."""
    is_valid_step = F.col("speed_kmh") <= MAX_SPEED_KMH
    daily_totals = (
        with_step_metrics(deduplicate_fixes(positions))
        .groupBy("prefixo_veiculo", _service_date("horario_localizacao"))
        .agg(
            F.count("*").alias("fixes"),
            F.count_if(is_valid_step).alias("good_steps"),
            F.sum(F.when(is_valid_step, F.col("step_km")).otherwise(0)).alias("km"),
            (F.sum(F.when(is_valid_step, F.col("gap_s")).otherwise(0)) / 3600).alias(
                "hours"
            ),
        )
    )
    # Every GPS fix except the vehicle's first ends a step, regardless of the time gap.
    first_date = F.min("service_date").over(Window.partitionBy("prefixo_veiculo"))
    step_count = F.col("fixes") - (F.col("service_date") == first_date).cast("int")
    dropped_steps = (F.col("steps") - F.col("good_steps")).alias("dropped_steps")
    return (
        daily_totals.withColumn("steps", step_count)
        .filter(F.col("steps") > 0)
        .select(
            "prefixo_veiculo",
            "service_date",
            "good_steps",
            dropped_steps,
            "km",
            "hours",
        )
    )


def compute_speed_by_hour(positions: DataFrame) -> DataFrame:
    """Compute each line's average speed per local hour of day and across all hours."""
    hourly_totals = (
        get_line_steps(get_line_fixes(positions))
        .groupBy("codigo_linha", _local_hour("horario_localizacao"))
        .agg(
            F.count("*").alias("steps"),
            F.sum("step_km").alias("km"),
            (F.sum("gap_s") / 3600).alias("hours"),
        )
    )
    line_window = Window.partitionBy("codigo_linha")
    return hourly_totals.withColumns(
        {
            "speed_kmh": F.col("km") / F.col("hours"),
            "line_speed_kmh": F.sum("km").over(line_window)
            / F.sum("hours").over(line_window),
        }
    ).drop("km", "hours")


def sessionize_trips(positions: DataFrame) -> DataFrame:
    """Group each vehicle's fixes into continuous trips on a line, with the pause before each trip."""
    pause_seconds = clock.seconds_between(
        F.min("previous_fix_at"), F.min("horario_localizacao")
    )
    return (
        get_trip_fixes(positions)
        .groupBy("prefixo_veiculo", "trip_no", "codigo_linha")
        .agg(
            F.min("horario_localizacao").alias("started_at"),
            F.max("horario_localizacao").alias("ended_at"),
            F.count("*").alias("fixes"),
            F.when(F.col("trip_no") > 1, pause_seconds).alias("pause_seconds"),
        )
    )


def compute_bunching(positions: DataFrame) -> DataFrame:
    """Compute, per line and day, how often a bus was near another of its line in the same poll."""
    poll_keys = ["codigo_linha", "captured_at"]
    observations = (
        _filter_in_service(positions)
        .filter(
            geo.has_valid_coordinates(VEHICLE_LOCATION) & F.isnotnull("captured_at")
        )
        .groupBy(*poll_keys, "prefixo_veiculo")
        .agg(F.min(F.struct(*VEHICLE_LOCATION)).alias("place"))
        .select(*poll_keys, "place.*")
    )
    return (
        count_with_neighbour(
            observations, VEHICLE_LOCATION, BUNCHING_DISTANCE_M, poll_keys
        )
        .groupBy("codigo_linha", _service_date())
        .agg(
            F.sum("members").alias("sightings"),
            F.sum("with_neighbour").alias("bunched"),
        )
        .withColumn("bunched_share", F.col("bunched") / F.col("sightings"))
    )


def build_density_grid(positions: DataFrame) -> DataFrame:
    """Build a heat map of readings per ~1 km grid cell and hour of day, with the busiest line."""
    group_keys = ["cell_y", "cell_x", "local_hour"]
    reading_counts = (
        positions.filter(geo.has_valid_coordinates(VEHICLE_LOCATION))
        .groupBy(
            *_grid_cell_columns(VEHICLE_LOCATION, DENSITY_CELLS_PER_DEGREE),
            _local_hour(),
            "codigo_linha",
            "prefixo_veiculo",
        )
        .count()
    )
    subtotals = reading_counts.groupingSets(
        [[*group_keys, "codigo_linha"], [*group_keys, "prefixo_veiculo"]],
        *group_keys,
        "codigo_linha",
        "prefixo_veiculo",
    ).agg(
        F.sum("count").alias("count"),
        (F.grouping("codigo_linha") == 0).alias("by_line"),
    )
    line_sort_key = F.struct(-F.col("count"), "codigo_linha")
    return subtotals.groupBy(group_keys).agg(
        F.sum(F.when(F.col("by_line"), F.col("count"))).alias("readings"),
        F.count("prefixo_veiculo").alias("vehicles"),
        F.count("codigo_linha").alias("lines"),
        F.min(F.when(F.isnotnull("codigo_linha"), line_sort_key))["codigo_linha"].alias(
            "top_line"
        ),
    )


def find_slow_cells(positions: DataFrame) -> DataFrame:
    """Return grid cells where at least three, and at least half, of the steps starting there are slow."""
    return (
        with_step_metrics(deduplicate_fixes(positions))
        .filter(F.isnotnull("gap_s"))
        .groupBy(_grid_cell_columns(PREVIOUS_LOCATION, CONGESTION_CELLS_PER_DEGREE))
        .agg(
            F.count("*").alias("timed_fixes"),
            F.count_if(F.col("speed_kmh") < SLOW_SPEED_KMH).alias("slow_fixes"),
        )
        .filter("slow_fixes >= 3 AND 2 * slow_fixes >= timed_fixes")
        .drop("timed_fixes")
    )


def find_congestion_zones(positions: DataFrame) -> DataFrame:
    """Cluster slow cells that share a side or corner into zones, each identified by its minimum cell."""
    cell_id = F.col("cell_y").cast("bigint") * _CELL_ROW_STRIDE + F.col("cell_x")
    cells = materialize(find_slow_cells(positions).withColumn("node", cell_id))
    # A self-loop keeps isolated cells in the graph. Edges are undirected, so the other four
    # offsets cover all eight neighbours.
    offset = F.explode(
        F.lit([0, 1, _CELL_ROW_STRIDE - 1, _CELL_ROW_STRIDE, _CELL_ROW_STRIDE + 1])
    )
    edges = (
        cells.select(F.col("node").alias("a"), offset.alias("step"))
        .select("a", (F.col("a") + F.col("step")).alias("b"))
        .join(cells.select(F.col("node").alias("b")), "b", "left_semi")
    )
    labelled_cells = materialize(cells.join(connected_components(edges), "node"))
    zones = labelled_cells.groupBy("label").agg(
        F.min_by("cell_y", "node").alias("zone_y"),
        F.min_by("cell_x", "node").alias("zone_x"),
        F.count("*").alias("zone_cells"),
    )
    return join_with_aggregate(labelled_cells, zones, "label").drop("label", "node")


def build_vehicle_sketches(positions: DataFrame) -> DataFrame:
    """Build a reading count and a mergeable theta sketch of distinct vehicles per line and day."""
    return (
        _filter_in_service(positions)
        .groupBy("codigo_linha", _service_date(), "prefixo_veiculo")
        .count()
        .groupBy("codigo_linha", "service_date")
        .agg(
            F.sum("count").alias("readings"),
            F.theta_sketch_agg("prefixo_veiculo", _SKETCH_PRECISION_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_active_vehicles(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct vehicles per line and day, per line, per day and overall."""
    scope = F.lit(["line_day", "line", "day", "all"])[F.grouping_id().cast("int")]
    vehicle_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _SKETCH_PRECISION_BITS)
    )
    return (
        sketches.cube("codigo_linha", "service_date")
        .agg(
            scope.alias("scope"),
            F.sum("readings").alias("readings"),
            vehicle_count.alias("vehicles"),
        )
        .select("scope", "codigo_linha", "service_date", "readings", "vehicles")
    )
