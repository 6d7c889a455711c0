"""Deduplicate vehicle GPS fixes and compute the steps between consecutive fixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions import geo
from buslake.functions.geo import Point
from buslake.operators.columns import with_columns_evaluated_once
from buslake.operators.sequences import with_previous

VEHICLE_LOCATION = Point("latitude_veiculo", "longitude_veiculo")
PREVIOUS_LOCATION = Point("previous_latitude_veiculo", "previous_longitude_veiculo")
FIX_KEY = ["prefixo_veiculo", "horario_localizacao"]

# Steps that exceed these thresholds are treated as signal gaps and GPS jumps, respectively.
MAX_GAP_S = 600
MAX_SPEED_KMH = 120


def filter_valid_fixes(positions: DataFrame) -> DataFrame:
    """Keep position rows with valid coordinates and a non-null vehicle ID and timestamp."""
    return positions.filter(
        geo.has_valid_coordinates(VEHICLE_LOCATION)
        & F.isnotnull("prefixo_veiculo")
        & F.isnotnull("horario_localizacao")
    )


def deduplicate_fixes(positions: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep one valid fix per vehicle and timestamp: the lowest by latitude, longitude, then `extra_cols`."""
    min_fix = F.min(F.struct(*VEHICLE_LOCATION, *extra_cols)).alias("fix")
    return (
        filter_valid_fixes(positions)
        .groupBy(FIX_KEY)
        .agg(min_fix)
        .select(*FIX_KEY, "fix.*")
    )


def with_step_metrics(fixes: DataFrame, *lag_cols: str) -> DataFrame:
    """Add `gap_s`, `step_km` and `speed_kmh` to deduplicated fixes, measured from the previous fix.

    The metrics are null for a vehicle's first fix and after a signal gap.
    """
    lagged = with_previous(
        fixes,
        ["prefixo_veiculo"],
        "horario_localizacao",
        MAX_GAP_S,
        [*VEHICLE_LOCATION, *lag_cols],
    )
    steps = with_columns_evaluated_once(
        lagged, step_km=geo.distance_m(PREVIOUS_LOCATION, VEHICLE_LOCATION) / 1000
    )
    return steps.withColumn("speed_kmh", F.try_divide(F.col("step_km") * 3600, "gap_s"))


def get_line_fixes(positions: DataFrame) -> DataFrame:
    """Return deduplicated fixes that have a line code, including the `codigo_linha` column."""
    return deduplicate_fixes(
        positions.filter(F.isnotnull("codigo_linha")), "codigo_linha"
    )


def get_line_steps(fixes: DataFrame) -> DataFrame:
    """Return same-line steps from `get_line_fixes` output, excluding signal gaps and GPS jumps."""
    is_same_line = F.col("codigo_linha") == F.col("previous_codigo_linha")
    has_plausible_speed = F.col("speed_kmh") <= MAX_SPEED_KMH
    return with_step_metrics(fixes, "codigo_linha").filter(
        is_same_line & has_plausible_speed
    )
