"""Compute predicted wait times and detect actual arrivals from the position feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions import clock
from buslake.functions.geo import Point
from buslake.operators.columns import with_columns_evaluated_once
from buslake.operators.fixes import MAX_GAP_S, VEHICLE_LOCATION, filter_valid_fixes
from buslake.operators.proximity import join_within_radius
from buslake.operators.sequences import with_next_event, with_previous

CATALOGUE_STOP = Point("latitude", "longitude")
PREDICTED_STOP = Point("latitude_parada", "longitude_parada")

# A vehicle within this radius of a stop is considered to be at the stop.
STOP_RADIUS_M = 100


def get_upcoming_arrivals(predictions: DataFrame, *required_cols: str) -> DataFrame:
    """Return predictions of upcoming arrivals, with their `wait` in minutes.

    Rows with a null in any of `required_cols` are dropped.
    """
    wait = clock.wait_minutes(F.col("captured_at"), F.col("horario_chegada"))
    df = with_columns_evaluated_once(predictions, wait=wait)
    for col_name in (*required_cols, "wait"):
        df = df.filter(F.isnotnull(col_name))
    return df


def with_actual_arrival(
    predictions: DataFrame, positions: DataFrame, within_s: int
) -> DataFrame:
    """Add `seconds_ahead`, the time from each prediction's poll to the observed arrival at its stop.

    The vehicle must be on the predicted line. The value is null if no arrival is observed within
    `within_s` seconds.
    """
    stops = predictions.select("codigo_linha", *PREDICTED_STOP).distinct()
    join_keys = ["codigo_linha", "prefixo_veiculo", *PREDICTED_STOP]
    fixes_at_stops = join_within_radius(
        filter_valid_fixes(positions),
        VEHICLE_LOCATION,
        stops,
        PREDICTED_STOP,
        STOP_RADIUS_M,
        ["codigo_linha"],
    ).select(*join_keys, F.col("horario_localizacao").alias("captured_at"))
    return with_next_event(
        predictions, fixes_at_stops.distinct(), join_keys, "captured_at", within_s
    )


def detect_stop_arrivals(positions: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Return one row per vehicle arrival at a stop on its line, ignoring later fixes while it dwells."""
    stops = (
        line_stops.select("codigo_linha", "codigo_parada", *CATALOGUE_STOP)
        .dropna()
        .distinct()
    )
    visit_keys = ["codigo_linha", "codigo_parada", "prefixo_veiculo"]
    fixes_at_stops = join_within_radius(
        filter_valid_fixes(positions),
        VEHICLE_LOCATION,
        stops,
        CATALOGUE_STOP,
        STOP_RADIUS_M,
        ["codigo_linha"],
    ).select(*visit_keys, "horario_localizacao")
    lagged = with_previous(
        fixes_at_stops.distinct(), visit_keys, "horario_localizacao", MAX_GAP_S
    )
    return lagged.filter(F.isnull("gap_s")).select(fixes_at_stops.columns)
