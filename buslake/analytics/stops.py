"""Stop-level analytics: nearest-stop matching, headways, service coverage and walking transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions import geo, names, text
from buslake.functions.geo import Point
from buslake.operators.arrivals import STOP_RADIUS_M, detect_stop_arrivals
from buslake.operators.fixes import FIX_KEY, VEHICLE_LOCATION, deduplicate_fixes
from buslake.operators.proximity import join_within_radius, salted_join_within_radius
from buslake.operators.sequences import with_previous

CATALOGUE_STOP_POINT = Point("py", "px")
MAX_HEADWAY_S = 3600
MAX_WALK_DISTANCE_M = 300


def get_served_stops(line_stops: DataFrame) -> DataFrame:
    """Return the distinct (line, stop) pairs, dropping rows where either key is null."""
    pairs = line_stops.select("codigo_linha", "codigo_parada")
    return pairs.filter(
        F.isnotnull("codigo_linha") & F.isnotnull("codigo_parada")
    ).distinct()


def match_nearest_stops(positions: DataFrame, bus_stops: DataFrame) -> DataFrame:
    """Match each deduplicated GPS fix to the nearest catalogue stop within `STOP_RADIUS_M`, if any."""
    stop_locations = (
        bus_stops.filter(F.isnotnull("cp"))
        .groupBy(*CATALOGUE_STOP_POINT)
        .agg(F.min("cp").alias("codigo_parada"))
    )
    candidates = join_within_radius(
        deduplicate_fixes(positions),
        VEHICLE_LOCATION,
        stop_locations,
        CATALOGUE_STOP_POINT,
        STOP_RADIUS_M,
        how="left",
    )
    nearest = F.min(F.struct("distance_m", "codigo_parada")).alias("nearest")
    return (
        candidates.groupBy(FIX_KEY)
        .agg(nearest)
        .select(*FIX_KEY, "nearest.codigo_parada", "nearest.distance_m")
    )


def compute_headways(positions: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Compute observed headways (time between consecutive buses) per line and stop."""
    group_keys = ["codigo_linha", "codigo_parada"]
    arrivals_with_gaps = with_previous(
        detect_stop_arrivals(positions, line_stops),
        group_keys,
        "horario_localizacao",
        MAX_HEADWAY_S,
    )
    return arrivals_with_gaps.groupBy(group_keys).agg(
        F.count("*").alias("passages"),
        F.count("gap_s").alias("headways"),
        F.avg("gap_s").alias("mean_seconds"),
        F.max("gap_s").alias("max_seconds"),
    )


def summarize_stop_service(
    bus_stops: DataFrame, line_stops: DataFrame, bus_lines: DataFrame
) -> DataFrame:
    """Return line counts and route signs for every catalogue stop, including unserved stops."""
    stops = (
        bus_stops.filter(F.isnotnull("cp"))
        .groupBy(F.col("cp").alias("codigo_parada"))
        .agg(F.min(text.empty_to_null(F.col("np"))).alias("nome_parada"))
    )
    sign = text.empty_to_null(names.route_sign(F.col("lt"), F.col("tl")))
    line_signs = bus_lines.select(
        F.col("cl").alias("codigo_linha"),
        sign.alias("sign"),
        F.lit(True).alias("known"),
    ).distinct()
    all_signs = F.array_join(F.sort_array(F.collect_set("sign")), "|")
    service_by_stop = (
        get_served_stops(line_stops)
        .join(line_signs, "codigo_linha", "left")
        .groupBy("codigo_parada")
        .agg(
            F.count_distinct("codigo_linha").alias("lines"),
            F.count_if(F.isnull("known")).alias("unknown_lines"),
            text.empty_to_null(all_signs).alias("letreiros"),
        )
    )
    return stops.join(service_by_stop, "codigo_parada", "left").fillna(
        0, ["lines", "unknown_lines"]
    )


def find_walking_transfers(bus_stops: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Find ordered stop pairs within walking distance and count lines serving only the second stop.

    Shared lines come from a second proximity join keyed by line. This avoids the row explosion of
    joining a terminal's many lines to each of its neighbouring stops.
    """
    stop_locations = (
        bus_stops.filter(
            F.isnotnull("cp") & geo.has_valid_coordinates(CATALOGUE_STOP_POINT)
        )
        .groupBy(F.col("cp").alias("codigo_parada"))
        .agg(F.min(F.struct(*CATALOGUE_STOP_POINT)).alias("place"))
        .select("codigo_parada", "place.*")
    )
    served_stops = get_served_stops(line_stops)

    def find_walkable_pairs(stops: DataFrame, *join_keys: str) -> DataFrame:
        target_point = Point("to_py", "to_px")
        projected = stops.select(*join_keys, "codigo_parada", *CATALOGUE_STOP_POINT)
        origins = projected.toDF(*join_keys, "from_stop", *CATALOGUE_STOP_POINT)
        targets = projected.toDF(*join_keys, "to_stop", *target_point)
        pairs = salted_join_within_radius(
            origins,
            CATALOGUE_STOP_POINT,
            targets,
            target_point,
            MAX_WALK_DISTANCE_M,
            join_keys,
        )
        return pairs.filter("from_stop != to_stop")

    pair_keys = ["from_stop", "to_stop"]
    same_line_pairs = find_walkable_pairs(
        served_stops.join(stop_locations, "codigo_parada"), "codigo_linha"
    )
    shared_line_counts = same_line_pairs.groupBy(pair_keys).agg(
        F.count("*").alias("shared")
    )
    target_line_counts = (
        served_stops.groupBy("codigo_parada").count().toDF("to_stop", "lines")
    )
    return (
        find_walkable_pairs(stop_locations)
        .join(shared_line_counts, pair_keys, "left")
        .join(target_line_counts, "to_stop", "left")
        .fillna(0, ["shared", "lines"])
        .select(
            *pair_keys,
            "distance_m",
            (F.col("lines") - F.col("shared")).alias("new_lines")
        )
    )
