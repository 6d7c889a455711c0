"""Predict the actual time a bus takes to reach a stop.

The model is a sum of lookup tables, each fitted to the median residual of the previous ones. This
minimises absolute error, is robust to outlier predictions and GPS jumps, and takes one aggregation
per table regardless of the number of examples.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions import clock, geo
from buslake.models.evaluation import report_mae
from buslake.operators.arrivals import PREDICTED_STOP, with_actual_arrival
from buslake.operators.fixes import VEHICLE_LOCATION
from buslake.operators.ranking import rounded_median
from buslake.session import materialize
from buslake.storage.lake import Lake

EXAMPLE_KEY = ["captured_at", "codigo_linha", "codigo_parada", "prefixo_veiculo"]
MAX_ARRIVAL_HORIZON_S = 1200

# Each table's keys and shrinkage constant (the example count at which a correction is halved).
_CORRECTION_TABLE_SPECS = (
    (["wait"], 1),
    (["horizon", "distance_band"], 5),
    (["horizon", "local_hour"], 10),
    (["horizon", "codigo_linha"], 10),
)
_UNKNOWN_FEATURE_VALUE = -1


def build_examples(predictions: DataFrame, positions: DataFrame) -> DataFrame:
    """Build labelled examples for observed arrivals, with features from their own poll only."""
    distance = F.when(
        geo.has_valid_coordinates(VEHICLE_LOCATION),
        geo.distance_m(VEHICLE_LOCATION, PREDICTED_STOP),
    )
    wait = clock.wait_minutes(F.col("captured_at"), F.col("horario_chegada"))
    approaches = (
        predictions.dropna(subset=EXAMPLE_KEY)
        .filter(geo.has_valid_coordinates(PREDICTED_STOP))
        .groupBy(*EXAMPLE_KEY, *PREDICTED_STOP)
        .agg(F.min(wait).alias("wait"), F.min(distance).alias("distance_m"))
    )
    labelled = (
        with_actual_arrival(approaches, positions, MAX_ARRIVAL_HORIZON_S)
        .groupBy(EXAMPLE_KEY)
        .agg(
            F.min("seconds_ahead").alias("actual_seconds"),
            F.min("wait").alias("wait"),
            F.floor(F.sqrt(F.min("distance_m") / 50)).alias("distance_band"),
        )
    )
    return (
        labelled.filter(F.isnotnull("actual_seconds"))
        .withColumn("horizon", F.floor(F.col("wait") / 3))
        .withColumn("local_hour", clock.local_hour("captured_at"))
        .fillna(_UNKNOWN_FEATURE_VALUE, ["wait", "horizon", "distance_band"])
    )


def predict(
    df: DataFrame, baseline: float, correction_tables: Sequence[DataFrame]
) -> DataFrame:
    """Add `predicted_seconds`: the baseline plus each table's matching correction, if any."""
    df = df.withColumn("predicted_seconds", F.lit(baseline))
    for table in correction_tables:
        corrected = F.col("predicted_seconds") + F.coalesce("seconds", F.lit(0.0))
        joined = df.join(table, table.columns[:-1], "left")
        df = joined.withColumn("predicted_seconds", corrected).drop("seconds")
    return df.withColumn(
        "predicted_seconds", F.greatest("predicted_seconds", F.lit(0.0))
    )


def fit(train_df: DataFrame, lake: Lake) -> tuple[float, list[DataFrame]]:
    """Fit and publish the global median baseline and its correction tables."""
    median_df = train_df.agg(
        rounded_median(F.col("actual_seconds"), 0).alias("seconds")
    )
    baseline = lake.publish("arrival-model/baseline", median_df).first().seconds or 0.0
    median_residual = rounded_median(
        F.col("actual_seconds") - F.col("predicted_seconds"), 0
    )
    correction_tables = []
    for keys, shrinkage in _CORRECTION_TABLE_SPECS:
        correction = median_residual * F.count("*") / (F.count("*") + shrinkage)
        table = (
            predict(train_df, baseline, correction_tables)
            .groupBy(keys)
            .agg(correction.alias("seconds"))
        )
        correction_tables.append(lake.publish(f"arrival-model/{'-'.join(keys)}", table))
    return baseline, correction_tables


def train_and_predict(
    predictions: DataFrame, positions: DataFrame, split_time: datetime, lake: Lake
) -> DataFrame:
    """Train on polls before `split_time` and return predictions and actuals for the rest."""
    examples = materialize(build_examples(predictions, positions))
    baseline, correction_tables = fit(
        examples.filter(F.col("captured_at") < split_time), lake
    )
    holdout_df = predict(
        examples.filter(F.col("captured_at") >= split_time), baseline, correction_tables
    )
    eval_df = holdout_df.withColumn("baseline", F.lit(baseline))
    report_mae("arrival-model", eval_df, "actual_seconds", "predicted_seconds", lake)
    return holdout_df.select(*EXAMPLE_KEY, "actual_seconds", "predicted_seconds")
