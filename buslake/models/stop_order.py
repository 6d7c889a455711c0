"""Infer the stop sequence of each line, which the catalogue does not record.

The position and prediction feeds both yield *calls*: timestamped observations that link a vehicle
to a stop, with the distance or wait to that stop. Within each run (a vehicle's continuous sequence
of calls), stops are ranked by their first call, which also works on circular lines. A run may start
mid-route, so ranks are aligned across runs using a per-run offset. Stops are then ordered by the
weighted median of their aligned ranks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslake.analytics.stops import get_served_stops
from buslake.functions import clock, geo
from buslake.functions.geo import Point
from buslake.operators.arrivals import CATALOGUE_STOP, get_upcoming_arrivals
from buslake.operators.columns import with_columns_evaluated_once
from buslake.operators.fixes import (
    MAX_GAP_S,
    PREVIOUS_LOCATION,
    VEHICLE_LOCATION,
    get_line_fixes,
    get_line_steps,
)
from buslake.operators.proximity import join_within_radius
from buslake.operators.skew import join_with_aggregate
from buslake.session import materialize

LINE_STOP_KEY = ["codigo_linha", "codigo_parada"]

# A step matches a stop if the detour via that stop is at most _DETOUR_M metres. To allow for
# corners, up to _DETOUR_RATIO of the step length is also tolerated, but flagged as `doubtful`.
_DETOUR_M = 30
_DETOUR_RATIO = 0.4

# Search for stops around probe points interpolated along each step. Skip near-stationary steps.
_PROBE_SPACING_M = 1200
_PROBE_RADIUS_M = 900
_PROBE_CELL_SIZE_M = 3600
_STATIONARY_KM = 0.05

_PREDICTION_WEIGHT = 3
_ALIGNMENT_ITERATIONS = 2

_CALL_COLUMNS = [
    *LINE_STOP_KEY,
    "prefixo_veiculo",
    "called_at",
    "ahead",
    "doubtful",
    "feed",
]


def get_stop_locations(line_stops: DataFrame) -> DataFrame:
    """Return one location per line and stop, excluding null keys and invalid coordinates."""
    return (
        line_stops.dropna(subset=LINE_STOP_KEY)
        .filter(geo.has_valid_coordinates(CATALOGUE_STOP))
        .groupBy(LINE_STOP_KEY)
        .agg(F.min(F.struct(*CATALOGUE_STOP)).alias("place"))
        .select(*LINE_STOP_KEY, "place.*")
    )


def infer_calls_from_fixes(fixes: DataFrame, stop_locations: DataFrame) -> DataFrame:
    """Infer the stops passed between consecutive GPS fixes, even if neither fix was at the stop.

    Probes that match no stop produce calls with a null stop, so a long leg does not split a run.
    A long step can produce duplicate calls, which do not affect the ranking.
    """
    probe = Point("probe_latitude", "probe_longitude")
    num_probes = F.col("probes")
    steps = (
        get_line_steps(fixes)
        .filter(F.col("step_km") > _STATIONARY_KM)
        .withColumn("probes", F.ceil(F.col("step_km") * 1000 / _PROBE_SPACING_M))
        .withColumn("probe", F.explode(F.sequence(F.lit(1), num_probes)))
    )
    fraction = (F.col("probe") - 0.5) / num_probes
    probes = with_columns_evaluated_once(
        steps,
        **dict(zip(probe, geo.between(PREVIOUS_LOCATION, VEHICLE_LOCATION, fraction))),
    )
    step_m = F.col("step_km") * 1000
    stop_distance_m = geo.chord_distance_m(PREVIOUS_LOCATION, CATALOGUE_STOP)
    detour_m = (
        stop_distance_m
        + geo.chord_distance_m(CATALOGUE_STOP, VEHICLE_LOCATION)
        - step_m
    )
    passes_stop = detour_m <= _DETOUR_M + step_m * _DETOUR_RATIO
    join_options = {
        "on": ["codigo_linha"],
        "how": "left",
        "cell_m": _PROBE_CELL_SIZE_M,
        "only_if": [passes_stop],
    }
    return (
        join_within_radius(
            probes,
            probe,
            stop_locations,
            CATALOGUE_STOP,
            _PROBE_RADIUS_M,
            **join_options,
        )
        .withColumns({"ahead": stop_distance_m, "doubtful": detour_m > _DETOUR_M})
        .withColumns(
            {"called_at": F.col("horario_localizacao"), "feed": F.lit("positions")}
        )
        .select(_CALL_COLUMNS)
    )


def infer_calls_from_predictions(predictions: DataFrame) -> DataFrame:
    """Return one call per line, stop, vehicle and poll from the upcoming arrival predictions."""
    return (
        get_upcoming_arrivals(predictions, *LINE_STOP_KEY, "prefixo_veiculo")
        .groupBy(
            *LINE_STOP_KEY, "prefixo_veiculo", F.col("captured_at").alias("called_at")
        )
        .agg(F.min("wait").cast("double").alias("ahead"))
        .withColumns({"doubtful": F.lit(False), "feed": F.lit("predictions")})
        .select(_CALL_COLUMNS)
    )


def _rank_stops_within_runs(calls: DataFrame, num_partitions: int | None) -> DataFrame:
    """Sessionize calls into runs and rank the stops in each `run`. Ties get their average `rank`.

    A run's `weight` is its stop count, scaled up for the prediction feed because the API reports
    those stops explicitly.
    """
    partition_cols = ["feed", "codigo_linha", "prefixo_veiculo", "day"]
    time_window = Window.partitionBy(partition_cols).orderBy("called_at")
    is_new_run = (
        clock.seconds_between(F.lag("called_at").over(time_window), "called_at")
        > MAX_GAP_S
    )
    preferred_call = F.min(F.struct("doubtful", "called_at", "ahead"))
    feed_weight = F.when(F.col("feed") == "predictions", _PREDICTION_WEIGHT).otherwise(
        1
    )
    run_window = Window.partitionBy(*partition_cols, "run")
    rank_window = run_window.orderBy("first_call")
    dated_calls = calls.withColumn("day", clock.local_date("called_at"))
    return (
        (
            dated_calls.repartition(num_partitions, *partition_cols)
            if num_partitions
            else dated_calls
        )
        .withColumn("breaks", is_new_run)
        .withColumn("run", F.count_if("breaks").over(time_window))
        .filter(F.isnotnull("codigo_parada"))
        .groupBy(*partition_cols, "run", "codigo_parada")
        .agg(preferred_call.dropFields("doubtful").alias("first_call"))
        .select(
            *LINE_STOP_KEY,
            F.xxhash64(*partition_cols, "run").alias("run"),
            ((F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2).alias(
                "rank"
            ),
            (F.count("*").over(run_window) * feed_weight).alias("weight"),
        )
    )


def infer_travel_order(
    calls: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return each observed stop's 1-based `stop_no` on its line and its count of supporting `runs`.

    Set `num_partitions` for large inputs: calls have a small shuffle size but are sorted repeatedly.
    """
    run_ranks = materialize(_rank_stops_within_runs(calls, num_partitions))

    def aggregate_ranks(ranks: DataFrame) -> DataFrame:
        # The median is robust to runs that start partway around a circular line.
        weighted_median = F.percentile("rank", 0.5, F.col("weight"))
        return ranks.groupBy(LINE_STOP_KEY).agg(
            weighted_median.alias("place"),
            F.avg("rank").alias("mean_rank"),
            F.count("*").alias("runs"),
        )

    stop_ranks = aggregate_ranks(run_ranks)
    offset = F.median(F.col("place") - F.col("rank")).over(Window.partitionBy("run"))
    for _ in range(_ALIGNMENT_ITERATIONS):
        aligned = join_with_aggregate(run_ranks, stop_ranks, LINE_STOP_KEY).withColumn(
            "rank", F.col("rank") + offset
        )
        stop_ranks = aggregate_ranks(aligned)
    line_window = Window.partitionBy("codigo_linha").orderBy(
        "place", "mean_rank", "codigo_parada"
    )
    return stop_ranks.select(
        *LINE_STOP_KEY, F.row_number().over(line_window).alias("stop_no"), "runs"
    )


def infer_line_stop_order(
    line_stops: DataFrame, predictions: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return every line's catalogue stops with their `stop_no`, which is null for unobserved stops."""
    served_stops = materialize(get_served_stops(line_stops))
    position_calls = infer_calls_from_fixes(
        get_line_fixes(positions), get_stop_locations(line_stops)
    )
    prediction_calls = infer_calls_from_predictions(predictions).join(
        served_stops, LINE_STOP_KEY, "left_semi"
    )
    return served_stops.join(
        infer_travel_order(position_calls.union(prediction_calls)),
        LINE_STOP_KEY,
        "left",
    ).fillna({"runs": 0})
