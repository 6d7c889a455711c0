"""Wait time, prediction accuracy and drift metrics computed from `arrival_predictions` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions import clock
from buslake.operators.arrivals import (
    PREDICTED_STOP,
    get_upcoming_arrivals,
    with_actual_arrival,
)
from buslake.operators.ranking import percentiles, top_n_per_key
from buslake.operators.sequences import with_previous
from buslake.operators.skew import join_with_aggregate

ARRIVALS_PER_STOP = 3
ARRIVAL_MATCH_WINDOW_S = 3600
MAX_REVISION_GAP_S = 300
HORIZON_BUCKET_MINUTES = 5
MAX_HORIZON_MINUTES = 30

_PREDICTION_KEYS = ("codigo_linha", "codigo_parada", "prefixo_veiculo")


def _with_arrival_time(df: DataFrame) -> DataFrame:
    arrival_minute = clock.epoch_minute("captured_at") + F.col("wait")
    return df.withColumn("arrives_at", F.timestamp_seconds(arrival_minute * 60))


def compute_wait_times(predictions: DataFrame) -> DataFrame:
    """Summarize predicted waits for the next bus and next accessible bus per line and stop."""
    group_keys = ["codigo_linha", "codigo_parada"]
    waits_per_poll = (
        get_upcoming_arrivals(predictions, *group_keys)
        .groupBy(*group_keys, "captured_at")
        .agg(
            F.min("wait").alias("wait"),
            F.min(F.when(F.col("acessivel"), F.col("wait"))).alias("accessible_wait"),
        )
    )
    return waits_per_poll.groupBy(group_keys).agg(
        F.count("*").alias("polls"),
        F.avg("wait").alias("mean_wait"),
        F.max("wait").alias("max_wait"),
        F.count("accessible_wait").alias("accessible_polls"),
        F.avg("accessible_wait").alias("mean_accessible_wait"),
    )


def compute_wait_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 of predicted waits by line and local hour.

    Waits have at most 720 distinct values, so an exact histogram is as compact as a sketch.
    """
    group_keys = ["codigo_linha", "local_hour"]
    arrivals = get_upcoming_arrivals(predictions, "codigo_linha").withColumn(
        "local_hour", clock.local_hour("captured_at")
    )
    quantiles = percentiles(
        arrivals, group_keys, "wait", {"p50": 50, "p90": 90, "p99": 99}
    )
    return quantiles.withColumnRenamed("total", "predictions")


def build_arrivals_board(predictions: DataFrame) -> DataFrame:
    """Return each stop's next buses as of its latest poll, handling arrivals after midnight."""
    arrivals = get_upcoming_arrivals(predictions, *_PREDICTION_KEYS)
    latest_polls = arrivals.groupBy("codigo_parada").agg(
        F.max("captured_at").alias("captured_at")
    )
    latest_arrivals = (
        join_with_aggregate(
            arrivals, latest_polls, ["codigo_parada", "captured_at"], "left_semi"
        )
        .groupBy(*_PREDICTION_KEYS, "captured_at")
        .agg(F.min("wait").alias("wait"))
    )
    sort_keys = ["wait", "codigo_linha", "prefixo_veiculo"]
    return _with_arrival_time(
        top_n_per_key(latest_arrivals, ["codigo_parada"], sort_keys, ARRIVALS_PER_STOP)
    ).select(
        "codigo_parada",
        "place",
        "codigo_linha",
        "prefixo_veiculo",
        "captured_at",
        F.col("wait").alias("wait_minutes"),
        "arrives_at",
    )


def compute_prediction_accuracy(
    predictions: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute arrival error in seconds (observed minus predicted) by line and forecast horizon."""
    distinct_predictions = (
        get_upcoming_arrivals(predictions, "codigo_linha", "prefixo_veiculo")
        .groupBy(
            "codigo_linha", "prefixo_veiculo", *PREDICTED_STOP, "captured_at", "wait"
        )
        .agg(F.count("*").alias("copies"))
    )
    with_actuals = _with_arrival_time(
        with_actual_arrival(distinct_predictions, positions, ARRIVAL_MATCH_WINDOW_S)
    )
    error = F.col("seconds_ahead") - clock.seconds_between("captured_at", "arrives_at")
    horizon = F.least(
        F.col("wait") - F.col("wait") % HORIZON_BUCKET_MINUTES,
        F.lit(MAX_HORIZON_MINUTES),
    )
    weight = F.col("copies")
    matched_count = F.sum(F.when(F.isnotnull("seconds_ahead"), weight).otherwise(0))
    return with_actuals.groupBy("codigo_linha", horizon.alias("horizon")).agg(
        F.sum(weight).alias("predictions"),
        matched_count.alias("matched"),
        F.try_divide(F.sum(error * weight), matched_count).alias("mean_error"),
        F.try_divide(F.sum(F.abs(error) * weight), matched_count).alias(
            "mean_abs_error"
        ),
    )


def compute_prediction_drift(predictions: DataFrame) -> DataFrame:
    """Summarize, per line, how many minutes predicted arrivals shift between consecutive polls."""
    arrivals_per_poll = (
        get_upcoming_arrivals(predictions, *_PREDICTION_KEYS)
        .groupBy(*_PREDICTION_KEYS, "captured_at")
        .agg((clock.epoch_minute("captured_at") + F.min("wait")).alias("minute"))
    )
    revisions = with_previous(
        arrivals_per_poll,
        _PREDICTION_KEYS,
        "captured_at",
        MAX_REVISION_GAP_S,
        ["minute"],
    )
    drift_minutes = (F.col("minute") - F.col("previous_minute")).cast("int")
    return (
        revisions.filter(F.isnotnull("gap_s"))
        .groupBy("codigo_linha")
        .agg(
            F.count("*").alias("revisions"),
            F.count_if(drift_minutes > 0).alias("later"),
            F.count_if(drift_minutes < 0).alias("earlier"),
            F.avg(F.abs(drift_minutes)).alias("mean_abs_drift"),
            F.max(F.abs(drift_minutes)).alias("max_abs_drift"),
        )
    )
